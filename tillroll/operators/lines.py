"""Enrichment of raw order lines into the typed line table every report uses.

``enrich_lines`` turns the six text cells plus ``input_file`` into the eleven
columns of the sales store:

* numbers are parsed leniently: surrounding spaces, '2.0', '35000.0', signs and
  exponents are accepted; anything else becomes null instead of failing the job;
* ``order_ym`` / ``order_year`` are the first 6 / 4 characters of the order id
  (time lives in the id, not in the file name);
* ``ShopID`` is the shop number of the file name, as text with leading zeros;
* ``Revenue`` is Amount x Price x (100 - Discount) / 100 computed as an exact
  decimal, converted to double last.

Everything is a narrow projection: no shuffle, and Catalyst prunes the columns
a downstream report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.cells import integer_cell, line_revenue, number_cell
from tillroll.functions.names import shop_id_from_name
from tillroll.functions.order_id import with_decoded

ENRICHED_COLUMNS = ["OrderID", "ProductID", "ProductName", "Amount", "Price", "Discount",
                    "order_ym", "order_year", "input_file", "ShopID", "Revenue"]


def enrich_lines(raw: DataFrame) -> DataFrame:
    """Typed, enriched lines from raw text lines (one output row per input row)."""
    typed = raw.select(
        F.col("OrderID").cast("string").alias("OrderID"),
        integer_cell("ProductID").alias("ProductID"),
        F.col("ProductName").cast("string").alias("ProductName"),
        integer_cell("Amount").alias("Amount"),
        number_cell("Price").alias("Price"),
        number_cell("Discount").alias("Discount"),
        F.col("input_file"),
    )
    return typed.select(
        "OrderID", "ProductID", "ProductName", "Amount", "Price", "Discount",
        F.substring("OrderID", 1, 6).alias("order_ym"),
        F.substring("OrderID", 1, 4).alias("order_year"),
        "input_file",
        shop_id_from_name("input_file").alias("ShopID"),
        line_revenue().alias("Revenue"),
    )


def with_order_time(lines: DataFrame) -> DataFrame:
    """Add the decoded ``order_ts``, ``order_shop`` and ``order_seq`` of each line."""
    return with_decoded(lines, "OrderID")


def with_order_day(lines: DataFrame) -> DataFrame:
    """Add ``order_day``, the first 8 characters of the order id."""
    return lines.withColumn("order_day", F.substring("OrderID", 1, 8))
