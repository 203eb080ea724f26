"""Batch reports and jobs. Each public query takes a SparkSession and the table directory."""
