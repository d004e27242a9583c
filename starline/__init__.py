"""Load, validate, report on and back up a hiring star schema with Spark."""
