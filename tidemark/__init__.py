"""tidemark: commerce reporting and landed-API-response ETL as Spark jobs.

Two families of batch work live here:

* commerce reporting over an order database (active sellers per day, week and
  month; category sales, their running totals and week-on-week growth), and
* turning paginated, nested JSON responses of a music catalogue API, landed one
  row per response, into flat, validated tables written as gzip CSV.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
