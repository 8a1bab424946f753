"""stayscope: short-term rental market analytics on Spark.

The package turns raw listing snapshots, nightly availability calendars, guest
reviews and daily weather into a small warehouse, data marts and statistical
reports.  Every step is a DataFrame transformation that Spark plans and runs,
so the same code serves a laptop and a large cluster.

Layout:

* ``sources``   - reading the raw tables and writing tables, CSV and JDBC.
* ``functions`` - column expressions: money and day parsing, text clean-up.
* ``operators`` - reusable operators: dimension joins, top-k, quantiles,
  connected components, least squares, sentiment scoring, near duplicates.
* ``plans``     - the warehouse, marts, reports and whole jobs.
* ``streaming`` - the same results kept current over streamed input.
"""

__all__ = ["config"]
