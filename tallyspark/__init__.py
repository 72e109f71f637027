"""Usage analytics for software packages on Spark.

Client libraries send one JSON event per package start-up or custom action. This
package turns the raw requests into stored events (parse, validate, authorise,
rate-limit) and computes every dashboard, user, retention and administrative
metric as DataFrame-to-DataFrame operators, in batch and on Structured Streaming.

Layout:
  sources/    table and stream readers with explicit schemas
  functions/  column expressions (versions, calendars, ids, JSON rules)
  operators/  DataFrame -> DataFrame metrics and jobs
  plans/      runnable queries taking (spark, table_dir, **parameters)
  streaming/  continuous ingest, quota, de-duplication, live counters
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
