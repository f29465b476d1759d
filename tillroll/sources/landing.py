"""Listing of a landing directory as a table of files, empty ones included.

Folders on storage that every machine has mounted are listed by the tasks, which
write what they find to the shared folder piece by piece. So no process holds a
large directory. For other storage the ``binaryFile`` source gives sizes and times
of files with content, and its file index, which the driver holds, the paths of all.
No file's content is read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.feed import feed_manifest
from tillroll.session import shared_dir

FILES_AT_ONCE = 10_000
ENTRY = pa.schema([("path", pa.string()), ("is_folder", pa.bool_()), ("length", pa.int64()),
                   ("modified_at", pa.timestamp("us", "UTC"))])
ENTRY_TYPE = "path string, is_folder boolean, length long, modified_at timestamp"


def _seen(folder: str) -> Iterator[tuple]:
    """The entries of a mounted folder, without hidden ones and those that go meanwhile."""
    with os.scandir(folder.removeprefix("file:")) as entries:
        for entry in entries:
            name = entry.name
            if name.startswith(".") or name.startswith("_") and "=" not in name or name.endswith("._COPYING_"):
                continue
            try:
                found = entry.stat()
                yield (f"{folder.rstrip('/')}/{name}", entry.is_dir(), found.st_size,
                       found.st_mtime_ns // 1_000_000 * 1000)   # to the millisecond, as Spark's sources have it
            except FileNotFoundError:
                continue


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            seen = _seen(folder)
            while rows := list(islice(seen, FILES_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ENTRY.types)], schema=ENTRY)


def _mounted_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """The files below a mounted folder: level by level, each level's folders dealt over tasks."""
    shared_dir(spark)   # sets a checkpoint folder where there is none
    folders, levels = spark.range(1).select(F.lit(root).alias("path")), []
    while not levels or not folders.isEmpty():
        dealt = folders.repartition(spark.sparkContext.defaultParallelism) if levels else folders
        levels.append(dealt.mapInArrow(_entries, ENTRY_TYPE).checkpoint())
        folders = levels[-1].where("is_folder").select("path")
    pattern = spark._jvm.org.apache.hadoop.fs.GlobPattern(glob).compiled().pattern()
    name = F.substring_index("path", "/", -1)
    return (reduce(DataFrame.unionByName, levels).where(~F.col("is_folder") & name.rlike(rf"(?s)^(?:{pattern})\z"))
            .select("path", name.alias("file_name"), "length", F.when(F.col("length") > 0, F.col("modified_at")).alias("modified_at")))


def _plain_path(encoded: str) -> Column:
    """A path as the other sources write it: not URL-encoded, and local ones with a single slash."""
    path = F.url_decode(F.replace(F.col(encoded), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "^file:/+", "file:/")


def list_landing(spark: SparkSession, landing: str, glob: str = "*") -> DataFrame:
    """One row per file under ``landing``: path, file_name, length, modified_at.

    ``length`` is 0 and ``modified_at`` null for zero-byte files. Names that begin
    with ``_`` or ``.`` are hidden, as everywhere in Spark.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(landing)
    storage = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    root = storage.makeQualified(folder).toString()
    if root.startswith("file:") and storage.isDirectory(folder):
        return _mounted_files(spark, root, glob)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(landing))
    # Spark's planning holds these paths, and nothing else about the files, in any case.
    paths = spark.createDataFrame(pa.table({"value": pa.array(files.inputFiles(), pa.string())}))
    sizes = files.select("path", "length", F.col("modificationTime").alias("modified_at"))
    return (paths.select(_plain_path("value").alias("path")).join(sizes, "path", "left")
            .select("path", F.substring_index("path", "/", -1).alias("file_name"),
                    F.coalesce("length", F.lit(0)).alias("length"), "modified_at"))


def landed_manifest(spark: SparkSession, landing: str) -> DataFrame:
    """The shop files really present under ``landing``, with the shop and hour of their names.

    The columns of ``feed_manifest`` and ``is_empty``; ``path`` is below ``landing``.
    """
    listing = list_landing(spark, landing, "Shop-*-*.csv")
    root = spark._jvm.org.apache.hadoop.fs.Path(landing)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toString().rstrip("/")
    below = listing.select(F.col("path").substr(len(root) + 1, 1 << 30).alias("path"), (F.col("length") == 0).alias("is_empty"))
    return feed_manifest(below, ordered=False).join(below, "path").select(
        "path", "file_name", "is_empty", "shop", "hour_ts", "is_valid")


def listing_as_arrivals(listing: DataFrame) -> DataFrame:
    """A listing in the shape of the arrival log: each file arrived once, when last modified.

    Lets the feed operators (manifest, hourly batches, lateness) run on a
    directory listing when no arrival log is kept.
    """
    return listing.select(F.monotonically_increasing_id().alias("delivery_id"), "path",
                          "file_name", "length", "modified_at",
                          F.col("modified_at").alias("arrived_at"))
