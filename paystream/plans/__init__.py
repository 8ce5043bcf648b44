"""Jobs wired to a folder of input tables: each function takes
``(spark, root)`` and returns the job's result as a DataFrame."""
