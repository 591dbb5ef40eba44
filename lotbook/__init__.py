"""lotbook: batch-level stock and order analytics on Spark.

The package keeps stock records per product and production batch for a webshop
warehouse: stock change between snapshot days, sales, inbound and return totals
per product group, a de-duplicated order-line table kept current by reload or
upsert, and traceability lines saying which batch went to which recipient.

Layout:

- ``functions``  column expressions (serial dates, report dates, text keys)
- ``sources``    table scans, landed API responses, CSV and XLSX report files
- ``operators``  DataFrame -> DataFrame building blocks
- ``sinks``      versioned table commits, run-partitioned appends, group exports
- ``plans``      the jobs a user runs, each ``(spark, data_dir, ...) -> DataFrame``
- ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
