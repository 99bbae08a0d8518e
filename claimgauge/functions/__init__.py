"""Column expressions for dates, monetary amounts and classifying claims into slices."""
