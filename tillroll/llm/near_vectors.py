"""All pairs of near vectors, by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each other.
They are sorted by the cells of a grid of that width over their leading
principal components and cut into blocks, each with its bounding box, which are
stored once. Every task reads two runs of blocks from there and compares their
pairs, so no vector is shuffled or written again for each block it is compared
with. A pair of blocks, or of intervals in them, farther apart than the distance
is skipped; the cosines of any other are computed exactly. Only counts and the
links that connect vectors leave a task, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import kept, read_table
from tillroll.llm.components import components, forest

LEAST_COSINE = 0.95
BLOCK_ROWS = 1024
RUN_BLOCKS = 16   # blocks that a task reads of each side
PART_ROWS = 128
GRID_DIMENSIONS = 6
MARGIN = 1e-6
BLOCK_TYPE = ("part int, place int, ids array<long>, copies array<long>, vectors binary,"
              " low array<double>, high array<double>")


def _unit(lists: pa.Array, size: int) -> np.ndarray:
    rows = np.asarray(lists.flatten(), np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _moments(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = _unit(batch.column("vector"), size)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         names=["cell", "value"])
    return run


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading principal components of unit vectors, as columns."""
    sums = (vectors.mapInArrow(_moments(size), "cell long, value double")
            .groupBy("cell").agg(F.sum("value")).orderBy("cell").collect())
    total = np.array([r[1] for r in sums]).reshape(size + 1, size + 1)
    count, mean = total[-1, -1], total[-1, :-1] / total[-1, -1]
    _, axes = np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))
    return axes[:, ::-1][:, :GRID_DIMENSIONS]


def _cells(size: int, axes: np.ndarray, width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_unit(batch.column("vector"), size) @ axes / width).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))],
                names=[*batch.schema.names, "cell"])
    return run


def _blocks(size: int, axes: np.ndarray):
    """Cut each task's sorted rows into blocks with bounding boxes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows = _unit(part.column("vector"), size)
                spots = rows @ axes
                yield pa.RecordBatch.from_pylist([{
                    "part": part.column("part")[0].as_py(), "place": place,
                    "ids": part.column("id").to_pylist(), "copies": part.column("copies").to_pylist(),
                    "vectors": rows.tobytes(), "low": spots.min(axis=0).tolist(),
                    "high": spots.max(axis=0).tolist()}], schema=BLOCK_SCHEMA)
                place += 1
    return run


BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("place", pa.int32()), ("ids", pa.list_(pa.int64())),
                          ("copies", pa.list_(pa.int64())), ("vectors", pa.binary()),
                          ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))])


COMPARED = [f"{c}{side}" for side in ("", "_b") for c in ("part", "place", "ids", "copies", "vectors")]


def _apart(low_a: str, high_a: str, low_b: str, high_b: str):
    """Squared distance of two boxes, as a column."""
    gaps = [F.greatest(F.col(low_a)[i] - F.col(high_b)[i], F.col(low_b)[i] - F.col(high_a)[i], F.lit(0.0))
            for i in range(GRID_DIMENSIONS)]
    return reduce(lambda x, y: x + y, [g * g for g in gaps])


def block_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Every pair of blocks, each with itself too, whose boxes lie within ``reach``.

    The second block's columns end in ``_b``. The product of the stored partitions
    needs no shuffle: a task reads one partition of each side.
    """
    others = blocks.toDF(*[f"{c}_b" for c in blocks.columns])
    once = F.struct("part", "place") <= F.struct("part_b", "place_b")
    return blocks.hint("shuffle_replicate_nl").join(others, once & (_apart("low", "high", "low_b", "high_b") <= reach))


def _intervals(rows: np.ndarray, axes: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    spots = rows @ axes
    return [(i, min(i + PART_ROWS, len(rows)), spots[i:i + PART_ROWS].min(axis=0),
             spots[i:i + PART_ROWS].max(axis=0)) for i in range(0, len(rows), PART_ROWS)]


def _compare(size: int, axes: np.ndarray, cosine: float, reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {n: batch.column(n)[row] for n in batch.schema.names}
                same = all(one[n].as_py() == one[f"{n}_b"].as_py() for n in ("part", "place"))
                sides = []
                for side in ("", "_b"):
                    vectors = np.frombuffer(one[f"vectors{side}"].as_buffer()).reshape(-1, size)
                    ids, copies = (np.asarray(one[n + side].values) for n in ("ids", "copies"))
                    sides.append((vectors, ids, copies, _intervals(vectors, axes)))
                (left, ids_a, copies_a, parts_a), (right, ids_b, copies_b, parts_b) = sides
                found_a, found_b = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
                links = [np.zeros((2, 0), np.int64)]
                for i, end_i, low_i, high_i in parts_a:
                    for j, end_j, low_j, high_j in parts_b:
                        gap = np.maximum(np.maximum(low_i - high_j, low_j - high_i), 0)
                        if same and j < i or (gap ** 2).sum() > reach:
                            continue
                        near = left[i:end_i] @ right[j:end_j].T >= cosine
                        if same and i == j:
                            np.fill_diagonal(near, False)
                        if not near.any():
                            continue
                        found_a[i:end_i] += near @ copies_b[j:end_j]
                        if not (same and i == j):
                            found_b[j:end_j] += copies_a[i:end_i] @ near
                        x, y = np.nonzero(near)
                        node, root = forest(ids_a[i + x], ids_b[j + y])
                        links.append(np.array([node, root]))
                node, root = forest(*np.concatenate(links, axis=1))
                roots = dict(zip(node.tolist(), root.tolist()))
                for ids, found in ((ids_a, found_a), (ids_b, found_b)):
                    hit = np.nonzero(found)[0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[hit]), pa.array(found[hit]),
                         pa.array([roots[i] for i in ids[hit].tolist()], pa.int64())],
                        names=["id", "n", "root"])
    return run


def link_near(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
              cosine: float = LEAST_COSINE) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``,
    equal vectors included; ``component_id`` is the smallest key that links
    reach, and a row is kept when it is its own. Rows whose vector is null,
    zero, of another length than most, or holds a null or non-finite component
    link with nothing. Keys are whole numbers; a row with a null key has null
    results, and rows that repeat a key count as one by their first vector.
    Other columns are ignored.
    """
    rows = table.select(F.col(key).cast("long").alias("id"),
                        F.col(vector).cast("array<double>").alias("vector"))
    sound = rows.where(F.col("id").isNotNull() & F.expr(
        "exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x)"
        " and abs(x) <= 1.7976931348623157e308D)"))
    alone = table.select(F.col(key))
    sizes = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return alone.select(key, F.when(F.col(key).isNotNull(), 0).cast("long").alias("n_links"),
                            F.col(key).cast("long").alias("component_id"),
                            F.col(key).isNotNull().alias("kept"))
    size, reach = sizes.n, 2 - 2 * cosine + MARGIN
    single = (sound.where(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector")))
    owners = kept(single.withColumn("_same", F.sha2(F.to_json("vector"), 256)))
    classes = kept(owners.groupBy("_same").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                               F.first("vector").alias("vector")))
    axes = principal_axes(classes, size)
    runs = max(1, -(-classes.count() // (RUN_BLOCKS * BLOCK_ROWS)))
    celled = classes.select("id", "copies", "vector").mapInArrow(
        _cells(size, axes, reach ** 0.5), "id long, copies long, vector array<double>, cell array<int>")
    blocks = kept(celled.repartitionByRange(runs, "cell", "id").coalesce(runs).sortWithinPartitions("cell", "id")
                  .withColumn("part", F.spark_partition_id()).select("id", "copies", "vector", "part")
                  .mapInArrow(_blocks(size, axes), BLOCK_TYPE))
    found = kept(block_pairs(blocks, reach).select(*COMPARED).mapInArrow(
        _compare(size, axes, cosine, reach), "id long, n long, root long"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(found.select("id", "root"))
    joined = (classes.select("_same", "id", "copies").join(counts, "id", "left")
              .join(roots, F.col("id") == F.col("node"), "left")
              .select("_same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("_n"),
                      F.coalesce("root", "id").alias("_root")))
    results = owners.select("id", "_same").join(joined, "_same").drop("_same")
    own = F.col(key).cast("long")
    return (alone.join(results, own == F.col("id"), "left")
            .select(key, F.when(own.isNotNull(), F.coalesce("_n", F.lit(0))).alias("n_links"),
                    F.coalesce("_root", own).alias("component_id"))
            .withColumn("kept", F.coalesce(own == F.col("component_id"), F.lit(False))))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return link_near(read_table(spark, tables_dir, "embeddings"))
