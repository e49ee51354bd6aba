"""Batch jobs and reports. Each public job takes a SparkSession and locations."""
