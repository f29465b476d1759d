"""Shared loaders for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.lines import enrich_lines
from tillroll.sources.lines import read_raw_lines, read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched order lines from the raw-line table of ``tables_dir``."""
    return enrich_lines(read_raw_lines(spark, tables_dir))


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing directory's arrival log."""
    return read_table(spark, tables_dir, "deliveries")


def shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster of shops expected to deliver hourly files."""
    return read_table(spark, tables_dir, "shops")


def report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged requests to run the report job."""
    return read_table(spark, tables_dir, "report_requests")


# DuckDB SQL for the enriched line table, as a CTE named ``lines`` over the
# view ``order_lines``; used by tests to state what the queries return.
_NUM = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _num_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END"


def _int_sql(c: str) -> str:
    d = _num_sql(c)
    return (f"CASE WHEN trunc({d}) BETWEEN -2147483648 AND 2147483647 "
            f"THEN trunc({d})::INTEGER END")


ENRICHED_LINES_CTE = f"""lines AS (
  SELECT OrderID, ProductID, ProductName, Amount, Price, Discount,
         substr(OrderID, 1, 6) AS order_ym, substr(OrderID, 1, 4) AS order_year,
         input_file,
         regexp_extract(regexp_extract(input_file, '[^/]*$'), 'Shop-([0-9]+)-', 1) AS ShopID,
         Amount::DECIMAL(10,0) * Price::DECIMAL(14,4) * (100 - Discount::DECIMAL(7,4)) * 0.01 AS RevenueExact,
         (Amount::DECIMAL(10,0) * Price::DECIMAL(14,4) * (100 - Discount::DECIMAL(7,4)) * 0.01)::DOUBLE AS Revenue
  FROM (SELECT input_file, OrderID, {_int_sql('ProductID')} AS ProductID, ProductName,
               {_int_sql('Amount')} AS Amount, {_num_sql('Price')} AS Price,
               {_num_sql('Discount')} AS Discount
        FROM order_lines))"""
