"""Bulk table maintenance: appends, merges, deletes, id management and storage layout."""
