"""indexkit: composite indices and periodic time series on Spark.

The package turns raw monthly extent files, yearly cargo reports, route
alternatives and sanction counts into yearly sub-indices and one clipped,
weighted score per corridor, plus the analysis and dashboard views built on
them. Everything is a DataFrame transformation built from Spark's own
functions, so one job scores any number of corridors.

Layout:

* ``functions``: column expressions (logistic curve, savings, clipping,
  bands, labels, number parsing).
* ``operators``: DataFrame operators (scaling, seasonal series, statistics,
  route alternatives, upserts and table checks).
* ``sources``: table specs, the raw extent line parser and versioned writes.
* ``plans``: the jobs, one per query, each taking ``(spark, tables_dir)``.
* ``streaming``: the incremental loaders built on Structured Streaming.
"""

__version__ = "0.1.0"
