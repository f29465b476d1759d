"""Order lines as they land: hourly CSV files, or the raw-line table.

The landed CSVs follow the usual dialect: commas, line breaks and doubled quotes
stand inside quotes. Tills write a small file for each hour, so files are read
whole and each is taken apart by its own header. Spark's CSV source is not used,
because it turns the line breaks inside cells into others. The source file of each
line comes from the scan's ``_metadata`` column.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six columns of a till's CSV, in file order.
RAW_COLUMNS = ["OrderID", "ProductID", "ProductName", "Amount", "Price", "Discount"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

LONGEST_CELL = 1 << 30
LONGEST_HEADER = 1 << 16

# The raw-line table: every landed line, as text, with the path of its file.
RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("input_file", T.StringType(), False)] + list(RAW_SCHEMA.fields))


def csv_rows(text: str) -> Iterator[list[str]]:
    """The rows of a CSV file's text, header first, with every cell as written."""
    csv.field_size_limit(LONGEST_CELL)
    return csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))


def checked_header(header: list[str]) -> list[str]:
    """The header itself; ValueError when one of the six order-line columns is missing."""
    missing = [c for c in RAW_COLUMNS if c not in header]
    if missing:
        raise ValueError(f"a landed file lacks the columns {missing}; its header is {header}")
    return header


def csv_lines(text: str, shared: list[str] | None = None) -> list[list[str | None]]:
    """The order-line cells of one CSV file's text, taken by the names in its header.

    Empty cells, and cells that a short line lacks, are null. Raises ValueError
    when the header lacks one of the six columns or differs from the ``shared`` one.
    """
    rows = csv_rows(text)
    header = next(rows, None)
    if header is None:
        return []
    places = [checked_header(header).index(c) for c in RAW_COLUMNS]
    if shared and header != shared:
        raise ValueError(f"a landed file has the header {header}, another one {shared}")
    return [[row[i] or None if i < len(row) else None for i in places] for row in rows if row]


def parsed_files(files: DataFrame, shared: list[str] | None = None) -> DataFrame:
    """Raw lines of whole CSV files (a text source's ``value``) with their source file."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(batch.column("path").to_pylist(), batch.column("value").to_pylist()):
                lines = csv_lines(text or "", shared)
                cells = zip(*lines) if lines else [[] for _ in RAW_COLUMNS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(lines), pa.string()), *(pa.array(c, pa.string()) for c in cells)],
                    names=RAW_LINE_SCHEMA.names)

    return files.select(F.col("_metadata.file_path").alias("path"), "value").mapInArrow(parse, RAW_LINE_SCHEMA)


def read_landed_csv(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Read every landed CSV under ``path``, subfolders included, as raw lines with their source file.

    Columns are taken by header name, so a layout that every file shares (reordered
    or with extra columns) reads correctly, while a file whose header differs fails
    the read. Empty cells are null, quoted or not. Files without lines, or without
    any content, add nothing.
    """
    files = spark.read.text(path, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
    start = files.where(F.length("value") > 0).select(F.substring("value", 1, LONGEST_HEADER)).first()
    return parsed_files(files, checked_header(next(csv_rows(start[0]))) if start else None)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the feed's Parquet tables from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-line table (``order_lines``): landed lines as text."""
    return read_table(spark, tables_dir, "order_lines").select("input_file", *RAW_COLUMNS)
