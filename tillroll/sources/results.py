"""Result sinks: report CSV directories and served result tables.

Reports are small (one row per product or shop), so they are written as a
single ordered CSV part file. The served tables hold the four standard reports
with their 1-based ``position`` so rank order survives storage; readers sort
on it again, because a table scan promises no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The names of the four served result tables.
SERVED_TABLES = ("top_k_products", "top_k_products_202101",
                 "revenue_per_product_2021", "revenue_per_shop_202101")


def write_result_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one CSV file with header, rows in ``df``'s order.

    ``coalesce(1)`` keeps a sorted input's order and adds no shuffle; it is
    meant for report-sized results only, never for the line table.
    """
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)


def with_position(ranked: DataFrame, order_cols) -> DataFrame:
    """Add the 1-based ``position`` of each row in the given order.

    Uses a range-partitioned ranking, so a report with very many rows (every
    shop of a large chain) is not ranked by a single task.
    """
    from tillroll.operators.ranking import positions
    return positions(ranked, [], list(order_cols), "position")


class ResultStore:
    """Where served tables live: a JDBC database or the Spark catalog.

    ``ResultStore.jdbc(url, properties)`` writes and reads over JDBC (for
    example MySQL for the read endpoint); ``ResultStore.catalog(database,
    location=...)`` uses ``saveAsTable`` / ``spark.table``, keeping each
    table's files under ``location`` (shared storage) when given.
    """

    def __init__(self, kind: str, url: str | None = None, properties: dict | None = None,
                 database: str | None = None, allowed: tuple[str, ...] = SERVED_TABLES,
                 location: str | None = None):
        if kind not in ("jdbc", "catalog"):
            raise ValueError(f"unknown store kind {kind!r}")
        self.kind, self.url, self.properties = kind, url, dict(properties or {})
        self.database, self.allowed = database, tuple(allowed)
        self.location = location.rstrip("/") if location else None

    @classmethod
    def jdbc(cls, url: str, properties: dict | None = None, **kw) -> "ResultStore":
        return cls("jdbc", url=url, properties=properties, **kw)

    @classmethod
    def catalog(cls, database: str | None = None, **kw) -> "ResultStore":
        return cls("catalog", database=database, **kw)

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def check_name(self, name: str) -> str:
        """The name itself if allow-listed (exact text); ValueError otherwise."""
        if not isinstance(name, str) or name not in self.allowed:
            raise ValueError(f"table {name!r} is not a served result table")
        return name

    def write(self, df: DataFrame, name: str) -> None:
        """Replace the named table's content with ``df``."""
        self.check_name(name)
        if self.kind == "jdbc":
            df.write.jdbc(self.url, name, mode="overwrite", properties=dict(self.properties))
        else:
            writer = df.write.mode("overwrite")
            if self.location:
                writer = writer.option("path", f"{self.location}/{name}")
            writer.saveAsTable(self._qualified(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows of an allow-listed table, sorted by ``position``.

        The name is checked before any connection or read is made.
        """
        self.check_name(name)
        if self.kind == "jdbc":
            df = spark.read.jdbc(self.url, name, properties=self.properties)
        else:
            df = spark.table(self._qualified(name))
        return df.orderBy("position")


def records_json(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each row as a JSON object with the given keys in order, beside position."""
    return df.select("position", F.to_json(F.struct(*columns)).alias("record"))
