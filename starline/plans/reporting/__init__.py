"""Reports and chart data built from the stored tables."""
