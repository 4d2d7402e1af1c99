"""forecastflow: delivery time series and forecast scoring on Apache Spark.

The package turns raw material receival records, purchase orders, truck
weighings and forecast submissions into curated tables, reports and scores.
Everything is expressed with DataFrame operations so that Catalyst and
adaptive query execution plan the work for any cluster size.

Subpackages
-----------
functions  column expressions: strict UTC parsing, prediction text parsing,
           pinball loss, name canonicalisation
operators  reusable DataFrame operators: running sums that survive hot keys,
           latest row per key, per-group complement of a key set, top-k
sources    declared schemas, table and CSV readers, CSV writers
plans      the named jobs (one function per job taking ``(spark, root)``)
streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
