"""learnlake: Spark-native warehouse and metrics jobs for an online-learning site.

The package turns raw landing data (JSON feed lines, delimited logs and
message-queue records) into typed detail tables, wide dimension tables,
daily reports, clickstream analyses and continuously updated learning
metrics.  Every step is a function from DataFrames to DataFrames, so the
same logic runs as a batch job, inside a Structured Streaming
``foreachBatch`` sink, or in a test.

Subpackages
-----------
``sources``    feed, log and message parsing; file, table and JDBC I/O
``functions``  column expressions (masking, code decoding, exact rounding)
``operators``  reusable relational building blocks (salted joins, range
               joins, interval merging, top-k per group, ...)
``plans``      the warehouse, clickstream and metric pipelines
``streaming``  stream sources, idempotent sinks and stream runners
``jobs``       command-line entry points that read and write tables
``queries``    one callable per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
