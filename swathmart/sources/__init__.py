"""Data sources and sinks: source tables, versioned stores, exports and scratch storage."""
