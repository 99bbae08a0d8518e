"""Average bill reports: time series, breakdowns and comparisons."""
