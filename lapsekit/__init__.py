"""lapsekit: customer churn and retention analytics for wholesale order data on Spark.

Every analysis is a function from DataFrames to a DataFrame built only from Spark's
DataFrame API, so the same code runs on a laptop and on a cluster. ``lapsekit.jobs``
binds each analysis to the six source tables stored as Parquet under one folder.
"""

__version__ = "0.1.0"
