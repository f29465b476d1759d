"""All documents with similar sets of word runs, by a grouped prefix join.

A document is the set of its runs of five words. All runs have one global
order, rarest first; if two sets have a Jaccard similarity of at least 3/4,
the first quarters of both in that order (their prefixes) share a run.
Documents with an identical prefix and size are one group, and only groups are
joined on shared runs; pairs of groups that cannot reach the similarity are
dropped, the others are expanded to their members and verified exactly.

Large groups of near copies would make the join list all pairs inside them.
So each document is first compared with one representative per band of minimum
hashes. These links connect such groups, and the join then seeks only pairs
that they leave unconnected, which is what components need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import byte_slices, kept, possible_members, read_table
from tillroll.llm.components import components
from tillroll.llm.text_bytes import joined, mixed, shingle_hashes

BINS, BAND_BINS = 32, 4
COUNTER_BITS, CHUNK_BITS = 20, 16
EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(59)
FACTORS = mixed(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)
SET_TYPE = "id long, n long, set long, bands array<long>, chunk int, counts binary"


def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of some texts with the sorted distinct run hashes of each text."""
    for part in byte_slices(batches, "text"):
        hashes, bounds = shingle_hashes(*joined(part.column("text")))
        yield part, [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def _name(runs: np.ndarray) -> int:
    """A number that stands for a whole set."""
    return int((mixed(runs).sum(dtype=np.uint64) + np.uint64(len(runs))).astype(np.int64))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, name and bands of each set; then the task's counts of run hashes, in chunks."""
    counts = np.zeros(1 << COUNTER_BITS, np.uint32)
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("set", pa.int64()),
                        ("bands", pa.list_(pa.int64())), ("chunk", pa.int32()), ("counts", pa.binary())])
    for part, sets in word_sets(batches):
        bands = []
        for runs in sets:
            if len(runs):
                least = runs[np.searchsorted(runs, EDGES) % len(runs)] * FACTORS
                bands.append(mixed(np.add.reduceat(least, np.arange(0, BINS, BAND_BINS))).view(np.int64))
            else:
                bands.append([])
        if sets:
            counts += np.bincount(np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS),
                                  minlength=len(counts)).astype(np.uint32)
        empty = pa.nulls(len(sets))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_name(s) for s in sets], pa.int64()), pa.array(bands, pa.list_(pa.int64())),
             empty.cast(pa.int32()), empty.cast(pa.binary())], schema=schema)
    for chunk, part in enumerate(counts.reshape(-1, 1 << CHUNK_BITS)):
        if part.any():
            yield pa.RecordBatch.from_pylist([{"chunk": chunk, "counts": part.tobytes()}], schema=schema)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = totals.setdefault(chunk, np.zeros(1 << CHUNK_BITS, np.int64))
            own += np.frombuffer(counts.as_buffer(), np.uint32)
    yield pa.RecordBatch.from_pylist([{"chunk": c, "counts": t.tobytes()} for c, t in totals.items()],
                                     schema=pa.schema([("chunk", pa.int32()), ("counts", pa.binary())]))


def rarity(described: DataFrame) -> np.ndarray:
    """For each leading part of a run's hash, how much more frequent it is than usual (0 to 63).

    The counts have a fixed size (a million numbers) and shape only the order
    of runs, so a coarse count makes the join slower but never wrong.
    """
    counts = (described.where("chunk is not null").select("chunk", "counts").repartition("chunk")
              .mapInArrow(_summed, "chunk int, counts binary"))
    total = np.zeros((1 << COUNTER_BITS - CHUNK_BITS, 1 << CHUNK_BITS), np.int64)
    for row in counts.collect():   # 16 rows, 8 MB in all
        total[row.chunk] = np.frombuffer(row.counts, np.int64)
    usual = max(np.median(total), 1)
    return np.clip(4 * np.log2(np.maximum(total.ravel(), 1) / usual), 0, 63).astype(np.uint64)


def _prefixes(order):
    """The group of each set, and each run in the group's prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = order.value
        for _, sets in word_sets(batches):
            runs, groups, names, sizes = [], [], [], []
            for each in sets:
                size = len(each)
                if not size:
                    continue
                ranks = often[each >> np.uint64(64 - COUNTER_BITS)] << np.uint64(58) | each >> np.uint64(6)
                keep = size - -(-3 * size // 4) + 1
                prefix = np.partition(ranks, keep - 1)[:keep]
                runs.append(prefix.view(np.int64))
                groups.append(_name(np.append(prefix, np.uint64(size))))
                names.append(_name(each))
                sizes.append(keep)
            if runs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(runs)), pa.array(np.repeat(groups, sizes)),
                     pa.array(np.repeat(names, sizes))], names=["run", "grp", "set"])
    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, sets in word_sets(batches):
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
            names=["id", "runs"])


def _linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs of sets whose similarity is at least 3/4."""
    pairs = kept(pairs.select("a", "b").where("a <> b").distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = kept(wanted.join(sets.select("set", "id"), "set"))
    runs = (possible_members(texts, "id", wanted.select("id")).join(wanted, "id")
            .select("set", "id", "text"))
    loaded = (runs.select("id", "text").mapInArrow(_runs, "id long, runs array<long>")
              .join(wanted, "id").select("set", "runs"))
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    return (pairs.join(loaded.toDF("a", "runs_a"), "a").join(loaded.toDF("b", "runs_b"), "b")
            .withColumn("_common", common)
            .where(100 * F.col("_common")
                   >= 75 * (F.size("runs_a") + F.size("runs_b") - F.col("_common")))
            .select("a", "b"))


def _open_pairs(texts: DataFrame, sets: DataFrame, roots: DataFrame, order) -> DataFrame:
    """Pairs of sets that may be similar and that ``roots`` does not connect yet."""
    rows = texts.select("id", "text").mapInArrow(_prefixes(order), "run long, grp long, set long")
    every = Window.partitionBy("run")
    shared = kept(rows.withColumn("_least", F.min("set").over(every))
                  .withColumn("_most", F.max("set").over(every))
                  .where("_least <> _most").select("run", "grp", "set"))
    labelled = (sets.select("set", "n").join(roots, F.col("set") == F.col("node"), "left")
                .select("set", "n", F.coalesce("root", "set").alias("root")))
    members = kept(shared.select("grp", "set").distinct().join(labelled, "set"))
    groups = members.groupBy("grp").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                        F.first("n").alias("n"))
    open_runs = (shared.select("run", "grp").distinct().join(groups, "grp")
                 .withColumn("_low", F.min("low").over(every)).withColumn("_high", F.max("high").over(every))
                 .where("_low <> _high").select("run", "grp", "low", "high", "n"))
    open_runs = kept(open_runs)
    left, right = (open_runs.select("run", *[F.col(c).alias(f"{c}_{s}") for c in ("grp", "low", "high", "n")])
                   for s in "ab")
    most, least = F.greatest("n_a", "n_b"), F.least("n_a", "n_b")
    found = (left.join(right, "run")
             .where((F.col("grp_a") < F.col("grp_b")) & (4 * least >= 3 * most)
                    & (F.least("low_a", "low_b") < F.greatest("high_a", "high_b")))
             .groupBy("grp_a", "grp_b", "n_a", "n_b").count()
             # beyond the shared runs of the prefixes, at most the rest of the larger set is common
             .where(7 * (F.col("count") + F.ceil(0.75 * most) - 1) >= 3 * (F.col("n_a") + F.col("n_b"))))
    inside = groups.where("low < high").select(F.col("grp").alias("grp_a"), F.col("grp").alias("grp_b"))
    one, other = (members.select(F.col("grp").alias(f"grp_{s}"), F.col("set").alias(s),
                                 F.col("root").alias(f"root_{s}")) for s in "ab")
    return (found.select("grp_a", "grp_b").unionByName(inside).join(one, "grp_a").join(other, "grp_b")
            .where("root_a <> root_b and (grp_a <> grp_b or a < b)").select("a", "b"))


def near_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row.

    Rows link when the Jaccard similarity of their sets of five-word runs is at
    least 0.75; A-Z count as a-z. A text with fewer words is one run. A text
    that is null or has no word has the empty set and links with nothing.
    ``component_id`` is the smallest key that links reach. Keys are whole
    numbers; a row without one is its text's copy but never names a component.
    Repeated rows are copies of each other; other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    described = kept(texts.mapInArrow(_described, SET_TYPE))
    rows = described.where("chunk is null")
    order = docs.sparkSession.sparkContext.broadcast(rarity(described))
    sets = kept(rows.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"),
                                                       F.first("bands").alias("bands")))
    banded = sets.select("set", F.posexplode("bands").alias("band", "value"))
    hubs = banded.groupBy("band", "value").agg(F.min("set").alias("hub"), F.count("*").alias("m"))
    pairs = (banded.join(hubs.where("m > 1"), ["band", "value"])
             .select(F.col("hub").alias("a"), F.col("set").alias("b")))
    links = kept(_linked(pairs, sets, texts))
    more = _linked(_open_pairs(texts, sets, components(links), order), sets, texts)
    roots = components(links.unionByName(more))
    classes = (sets.select("set", "id").join(roots, F.col("set") == F.col("node"), "left")
               .select("set", "id", F.coalesce("root", "set").alias("root")))
    least = classes.groupBy("root").agg(F.min("id").alias("component_id"))
    named = classes.join(least, "root").select("set", "component_id")
    return (rows.select("id", "n", F.when(F.col("n") > 0, F.col("set")).alias("set"))
            .join(named, "set", "left")
            .select(F.col("id").cast(docs.schema[key].dataType).alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_documents(read_table(spark, tables_dir, "documents"))
