"""Jobs that update or serve stored data: loads, merges, archiving and the dashboard."""
