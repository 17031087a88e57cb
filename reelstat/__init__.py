"""reelstat: movie-catalogue and user-rating analytics on Spark.

Every query is a function from DataFrames to a DataFrame, built from Spark SQL
expressions so Catalyst can prune, push down and plan it.  Jobs in
``reelstat.plans.jobs`` read the typed tables from a directory (Parquet or
headerless CSV) and return the result DataFrame without collecting it.
"""

__all__ = ["schemas"]
