"""plateflow: order and delivery event analytics on Apache Spark.

The library turns food-order event streams (placed orders, status updates,
cancellations) and the raw record log they travel on into analytics tables.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code runs on stored tables and, where the
operator is streamable, on Structured Streaming input.

Layout:

* ``sources``   – table and log readers, sinks with exactly-once commits
* ``functions`` – column expressions (price tiers, JSON codec, key hash ...)
* ``operators`` – the analytics and log jobs as DataFrame transformations
* ``plans``     – ready-to-run jobs taking ``(spark, tables_dir)``
* ``streaming`` – long-running streaming forms with checkpoints
"""

__version__ = "0.1.0"
