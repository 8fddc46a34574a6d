"""Jobs that bind the operators to the raw tables: each takes
``(spark, data_dir)`` and returns a DataFrame, writing its tables where the
job requires it."""
