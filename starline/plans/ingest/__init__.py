"""Apply JSON insert requests to the stored tables."""
