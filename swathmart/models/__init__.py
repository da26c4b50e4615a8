"""Models for failure prediction, run time prediction, volume forecasting and error clustering."""
