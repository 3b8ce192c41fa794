"""quarry: web-server access-log and music-catalogue analytics on Spark.

The package turns raw access-log lines and an untyped track-catalogue CSV into
typed tables and reports.  Everything is a DataFrame transformation built from
native Spark SQL expressions, so Catalyst prunes columns, pushes filters into
the scan and plans partial aggregation for every report.

Layout:

* ``sources``   readers and writers (log tables, raw text, CSV, report export)
* ``functions`` column expressions (log-line fields, time buckets, URL parts,
  numeric cell parsing, header normalisation, range bands)
* ``operators`` reusable DataFrame operators (ranking, top-k per group,
  sessionisation, k-means, PageRank, heavy hitters, nearest neighbours,
  connected components)
* ``plans``     the named queries and batch jobs, each a function of
  ``(spark, data_root)`` plus a composable ``DataFrame -> DataFrame`` core
* ``streaming`` Structured Streaming versions of the log ingest and reports

``python -m quarry`` runs the batch jobs and any named query from the command
line (or ``spark-submit``).
"""

__version__ = "0.1.0"
