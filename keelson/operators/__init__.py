"""Operators: fitted stages (pyspark.ml Estimators and Models) and DataFrame analyses."""
