"""Structured Streaming jobs that keep tables and reports current as files arrive."""
