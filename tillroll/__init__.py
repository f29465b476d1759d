"""tillroll: sales reporting for a chain of shops, built on Spark.

Each shop's till delivers one CSV of order lines per hour into a landing
directory. tillroll reads those lines (in batch or as a stream), derives the
period, shop and net revenue of every line, and answers the chain's reporting
questions: best-selling products, revenue per product and per shop, feed
completeness and lateness, data-quality findings, and basket analytics.

Subpackages:

* ``functions`` -- column expressions: cell parsing, order-id decoding,
  file-name parsing, exact revenue.
* ``sources``   -- readers and writers: landed CSV files, the raw-line table,
  the delivery log, result tables, the partitioned catalog table.
* ``operators`` -- DataFrame -> DataFrame transformations, one module per
  reporting area.
* ``plans``     -- named end-to-end queries ``(spark, tables_dir) -> DataFrame``
  that wire sources and operators together, plus the report job.
* ``streaming`` -- Structured Streaming versions of ingest and reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
