"""Whitening of embeddings with an exact covariance from bit planes.

Entries become integers, and the cross-products of integers are sums over their
bits: each dimension's bit planes are packed across rows into 64-bit words, and
the ones that two planes share, weighted by both bits, add up to the exact
product. Vectors get a leading 1, so their number and sums are products too.
Spark adds up the products of all tasks; the driver sees one number for each
pair of dimensions, centres them as integers and only then leaves exact arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import read_table

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16
ROWS_AT_ONCE = 4096
LARGEST_ENTRY = float(1 << 40)   # larger ones are not embeddings, and their products have no exact type
EXACT = pa.decimal128(38, 0)
PART_FIELDS = [pa.field("component", pa.int32()), pa.field("whitened", pa.float64()),
               pa.field("explained", pa.float64())]


class Whitening(NamedTuple):
    """What centres and scales vectors of one length; sums are over ``entry * SCALE`` rounded down."""
    count: int
    sums: np.ndarray        # Python integers
    axes: np.ndarray        # one column for each component
    spread: np.ndarray      # standard deviation along each component, nan where there is none
    explained: np.ndarray
    identity_error: float


def whole_entries(vectors: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``_whole``, every entry times ``scale`` rounded down.

    Rows are left out where the vector is null or holds null, non-finite or huge entries.
    """
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY))
    return vectors.where(usable).withColumn("_whole", F.transform(entries, lambda c: F.floor(c * scale)))


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    lengths = pc.list_value_length(column).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = np.nonzero(lengths == length)[0]
        yield rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(-1, length)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of a matrix of integers from 0 on, by counting shared bits."""
    count, size = rows.shape
    width = max(1, int(rows.max()).bit_length())
    kind = np.int64 if 2 * width + count.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(width)], kind)
    planes = np.zeros((size, width, -(-count // 64) * 8), np.uint8)
    for bit in range(width):
        planes[:, bit, :-(-count // 8)] = np.packbits(((rows >> bit) & 1).T.astype(bool), axis=1)
    planes = planes.view(np.uint64)
    products = np.zeros((size, size), kind)
    for one in range(size):
        for bit in range(width):
            shared = np.bitwise_count(planes[one:] & planes[one, bit]).sum(axis=2, dtype=np.int64)
            products[one, one:] += shared.astype(kind, copy=False) @ weights * weights[bit]
    return np.triu(products) + np.triu(products, 1).T


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact products of all pairs of entries, with a leading 1, over one task's vectors."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, whole in by_length(batch.column(0)):
            for start in range(0, len(whole), ROWS_AT_ONCE):
                part = np.insert(whole[start:start + ROWS_AT_ONCE], 0, 1, axis=1)
                least = part.min(axis=0)
                least[0] = 0
                shifted, least = part - least, least.astype(object)
                sums = shifted.sum(axis=0).astype(object)
                found = (cross_products(shifted).astype(object) + np.outer(sums, least)
                         + np.outer(least, sums) + len(part) * np.outer(least, least))
                size = whole.shape[1]
                totals[size] = totals[size] + found if size in totals else found
    for size, total in totals.items():
        one, other = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(one), size)), pa.array(one), pa.array(other),
             pa.array(total[one, other].tolist(), EXACT)], names=["size", "one", "other", "total"])


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS,
                  scale: int = SCALE) -> dict[int, Whitening]:
    """The whitening of the vectors of each length, fitted on every distinct one once.

    An empty table gives an empty dictionary. A direction in which the vectors
    do not differ has no spread, which makes its whitened values null.
    """
    distinct = whole_entries(vectors, vector, scale).select("_whole").distinct()
    found = (distinct.mapInArrow(_products, "size long, one long, other long, total decimal(38,0)")
             .groupBy("size", "one", "other").agg(F.sum("total").alias("total")).toArrow())
    sizes, one, other = (found.column(n).to_numpy() for n in ("size", "one", "other"))
    totals = np.array([int(t) for t in found.column("total").to_pylist()], object)
    return {int(size): _solved(one[own], other[own], totals[own], int(size), components)
            for size in np.unique(sizes) for own in [sizes == size]}


def _solved(one: np.ndarray, other: np.ndarray, totals: np.ndarray, size: int,
            components: int) -> Whitening:
    products = np.zeros((size + 1, size + 1), object)
    products[one, other] = products[other, one] = totals
    count, sums = products[0, 0], products[0, 1:]
    centred = count * products[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / (count * count)).astype(float)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = np.trace(centred) / (count * count)
    real = values > trace * size * np.finfo(float).eps
    spread = np.sqrt(np.where(real, values, np.nan))
    scaled = (axes / spread)[:, real]
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0.0)
    return Whitening(count, sums, axes, spread, np.where(real, values, 0) / (trace or 1), float(error))


def whitened(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS,
             scale: int = SCALE) -> DataFrame:
    """``vectors`` with their whitened coordinates along the leading components.

    Adds ``n`` (distinct vectors fitted), ``deviation`` (exact sum of the squared
    differences between n times an entry and the entries' sum), ``parts`` (for each
    component its number from 1, the whitened value and the share of variance it
    explains) and ``identity_error`` (how far the whitened covariance is from the
    identity). Rows without a usable vector are left out (``whole_entries``), as are
    vectors without entries. Repeated rows and null ids stay. Vectors of another
    length have a whitening of their own.
    """
    models = fit_whitening(vectors, vector, components, scale)
    part = T.StructType([T.StructField("component", T.IntegerType()),
                         T.StructField("whitened", T.DoubleType()),
                         T.StructField("explained", T.DoubleType())])
    added = [T.StructField("n", T.LongType()), T.StructField("deviation", T.DecimalType(38, 0)),
             T.StructField("parts", T.ArrayType(part)), T.StructField("identity_error", T.DoubleType())]
    old = [c for c in vectors.columns if c not in {f.name for f in added}]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, whole in by_length(batch.column("_whole")):
                model = models[whole.shape[1]]
                count, shown = model.count, len(model.spread)
                values = (whole - (model.sums / count).astype(float)) @ model.axes / model.spread
                flat = pa.StructArray.from_arrays(
                    [pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(rows))),
                     pa.array(values.ravel(), from_pandas=True),
                     pa.array(np.tile(model.explained, len(rows)))], fields=PART_FIELDS)
                parts = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * shown),
                                                 flat)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(taken.column(c) for c in old), pa.array([count] * len(rows), pa.int64()),
                     pa.array(deviations(whole, model), EXACT), parts,
                     pa.array([model.identity_error] * len(rows))],
                    names=[*old, *(f.name for f in added)])

    schema = T.StructType([*(vectors.schema[c] for c in old), *added])
    return whole_entries(vectors, vector, scale).select(*old, "_whole").mapInArrow(project, schema)


def deviations(whole: np.ndarray, model: Whitening) -> list[int]:
    """Sum over the dimensions of (count * entry - sum) squared, exactly, for each row."""
    count, sums = model.count, model.sums
    most = max(int(np.abs(whole).max(initial=0)), *map(abs, sums), 1)
    kind = np.int64 if most * most * len(sums) < 1 << 63 else object
    rows, sums = whole.astype(kind), sums.astype(kind)
    squares, mixed = (rows * rows).sum(axis=1), (rows * sums).sum(axis=1)
    own = sum(int(s) * int(s) for s in sums)
    return [count * count * int(s) - 2 * count * int(m) + own for s, m in zip(squares, mixed)]


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings whitened along their 16 leading components, one row for each of them.

    ``deviation`` is null where it is beyond the range of a long.
    """
    rows = whitened(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return rows.select("vec_id", "n", "deviation", "identity_error", F.inline("parts")).select(
        "vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", "explained", "identity_error")
