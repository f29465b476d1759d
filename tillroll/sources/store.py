"""The sales store: enriched lines as partitioned Parquet tables.

Two layouts:

* ``write_catalog_table`` -- partitioned by ``order_year`` / ``order_ym`` and
  registered in the Spark catalog, so SQL over one month reads only that
  month's partition;
* ``FileKeyedStore`` -- partitioned by a key derived from each line's source
  file (the month in the file's name plus a hash bucket of its path; choose
  ``buckets`` so a partition holds a few GB), so re-delivered files can be
  replaced: only the partitions holding those files are written anew, as their
  next version, and a rerun produces the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.lines import ENRICHED_COLUMNS, enrich_lines


def write_lines_table(lines: DataFrame, path: str) -> None:
    """Write enriched lines as a Parquet table at ``path``, replacing it."""
    lines.select(*ENRICHED_COLUMNS).write.mode("overwrite").parquet(path)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_lines_table``, in the enriched-line column order."""
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


# Upper bound on rows per written file, so a partition that holds a large
# share of the data is written as many files rather than one huge one.
MAX_RECORDS_PER_FILE = 5_000_000

# Into how many shares, by source file, a partition's lines are dealt before a write.
MONTH_SHARES = 256
PART_SHARES = 16


def spread(lines: DataFrame, partition: str, shares: int) -> DataFrame:
    """Lines dealt over tasks by the partition they belong to and a share of its files."""
    return lines.repartition(partition, F.pmod(F.xxhash64("input_file", F.lit("share")), F.lit(shares)))


def write_catalog_table(lines: DataFrame, name: str, path: str) -> None:
    """Store enriched lines as an external catalog table partitioned by year and month.

    Each month is dealt over many tasks by source file. So no task sorts a large
    share of the lines, neither one month's nor those of one well compressed
    input file. Writing again replaces the whole table.
    """
    (spread(lines.select(*ENRICHED_COLUMNS), "order_ym", MONTH_SHARES)
     .write.mode("overwrite").partitionBy("order_year", "order_ym")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .option("path", path).saveAsTable(name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """The catalog table in the enriched-line column order.

    A partition cannot be named by an empty text, so lines with an empty order
    id lie among those without one; their periods are taken from the id again.
    """
    table = spark.table(name)
    unnamed = (table.where(F.col("order_ym").isNull())
               .withColumn("order_ym", F.substring("OrderID", 1, 6))
               .withColumn("order_year", F.substring("OrderID", 1, 4)))
    return (table.where(F.col("order_ym").isNotNull()).select(*ENRICHED_COLUMNS)
            .unionByName(unnamed.select(*ENRICHED_COLUMNS)))


class FileKeyedStore:
    """Enriched lines keyed by source file, supporting per-file replacement."""

    PART = "file_part"

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _part(self) -> F.Column:
        day = F.regexp_extract(F.substring_index("input_file", "/", -1),
                               r"-([0-9]{6})[0-9]{2}-", 1)
        bucket = F.pmod(F.xxhash64("input_file"), F.lit(self.buckets))
        return F.concat(F.when(day == "", "none").otherwise(day), F.lit("-"),
                        bucket.cast("string"))

    def _write(self, lines: DataFrame, version: int, parts: DataFrame | None) -> None:
        """Write a version of ``parts`` (null: of the whole store), then make it the current one."""
        keyed = lines.select(*ENRICHED_COLUMNS).withColumn(self.PART, self._part())
        if parts is None:
            keyed = spread(keyed, self.PART, PART_SHARES)
        mode = "overwrite" if parts is None else "append"
        (keyed.withColumn("version", F.lit(version)).write.mode(mode).partitionBy("version", self.PART)
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{self.path}/lines"))
        written = self._lines().select(self.PART).distinct() if parts is None else parts
        written.withColumn("version", F.lit(version)).write.mode(mode).parquet(f"{self.path}/versions")

    def _lines(self) -> DataFrame:
        """The lines of all versions, with their partition and version."""
        stored = self.spark.read.parquet(f"{self.path}/lines").schema
        keys = T.StructType([T.StructField("version", T.IntegerType()), T.StructField(self.PART, T.StringType())])
        columns = [f for f in stored.fields if f.name in ENRICHED_COLUMNS]
        return self.spark.read.schema(T.StructType([*columns, *keys])).parquet(f"{self.path}/lines")

    def _versions(self) -> DataFrame:
        return (self.spark.read.parquet(f"{self.path}/versions").groupBy(self.PART)
                .agg(F.max("version").alias("version")))

    def _current(self) -> DataFrame:
        return self._lines().join(F.broadcast(self._versions()), [self.PART, "version"], "left_semi")

    def load(self, raw_lines: DataFrame) -> None:
        """Replace the whole store, earlier versions included, with the enriched raw lines."""
        self._write(enrich_lines(raw_lines), 0, None)

    def read(self) -> DataFrame:
        """The store's lines."""
        return self._current().select(*ENRICHED_COLUMNS)

    def replace_files(self, raw_lines: DataFrame, paths: DataFrame) -> None:
        """Replace every line of the given files by their new content.

        ``paths`` has one column ``input_file``; a listed file with no new
        lines ends up with none. Only partitions holding listed files are
        written, as a new version that readers see once it is complete. Earlier
        versions stay on disk until the next ``load``.
        """
        version = self._versions().agg(F.max("version")).first()[0] + 1
        # Once written, the list has a known size, so a short one is sent to the tasks and no line is shuffled.
        listed = f"{self.path}/replaced/version={version}"
        paths.select("input_file").distinct().write.mode("overwrite").parquet(listed)
        targets = self.spark.read.parquet(listed)
        touched = targets.select(self._part().alias(self.PART)).distinct()
        rest = (self._current().join(F.broadcast(touched), self.PART, "left_semi")
                .join(targets, "input_file", "left_anti").select(*ENRICHED_COLUMNS))
        new_lines = enrich_lines(raw_lines.join(targets, "input_file", "left_semi"))
        self._write(rest.unionByName(new_lines.select(*ENRICHED_COLUMNS)), version, touched)
