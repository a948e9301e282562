"""Jobs: each function takes a SparkSession and a data folder holding the
passenger tables as parquet, and returns the job's result DataFrame."""
