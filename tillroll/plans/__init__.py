"""Named end-to-end queries of the form ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the feed's tables as Parquet files named
``order_lines.parquet``, ``deliveries.parquet``, ``shops.parquet`` and
``report_requests.parquet``.
"""
