"""The warehouse, marts, reports and whole jobs, as DataFrame plans.

Each plan is a function of input DataFrames.  Functions ending in ``_at``
take a Spark session and a data root holding the raw ``<table>.parquet``
files, read what they need and return the plan's DataFrame.
"""
