"""Validation and loading of CSV extracts from a legacy system."""
