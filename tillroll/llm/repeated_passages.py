"""Removal of long passages that occur more than once, by sorted suffixes.

Sorting every suffix of a corpus would multiply it by the passage length, so
only suffixes at anchors are sorted: positions whose next 100 bytes hash lowest
among 101 neighbours. Any 200-byte string contains an anchor, chosen by its
own bytes alone, so equal strings have it at the same place.

Sampled splitters range-partition the suffixes by their leading 100 bytes, as
a hash; each task sorts its own by that and then by their surroundings, and
neighbours are compared. A suffix whose surroundings (100 bytes before, 200
after) equal a neighbour's is repeated throughout. Where only the leading
bytes agree, one suffix for each different surrounding goes on to a comparison
of the exact 200-byte strings around the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import byte_slices, kept, possible_members, read_table
from tillroll.llm.text_bytes import BASE, RollingHash, joined, mixed

PASSAGE = 200
LEAD = PASSAGE // 2
CHOICES = PASSAGE - LEAD + 1
CORE = 3 * PASSAGE // 4
REST = PASSAGE - CORE
ROWS_AT_ONCE = 20_000
LAST = np.uint32(0xFFFFFFFF)


def _sliding(values: np.ndarray, size: int, least) -> np.ndarray:
    """The minimum or maximum of every ``size`` values in a row."""
    count = len(values)
    padded = np.full(-(-count // size) * size + size, values[-1])
    padded[:count] = values
    blocks = padded.reshape(-1, size)
    ahead = least.accumulate(blocks, axis=1).ravel()
    behind = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(behind[:count - size + 1], ahead[size - 1:count])


def _near_ends(bounds: np.ndarray, reach: int, size: int) -> np.ndarray:
    """Marks the positions fewer than ``reach`` bytes before a text's end."""
    marks = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(marks, np.maximum(bounds[1:] - reach + 1, bounds[:-1]), 1)
    np.add.at(marks, bounds[1:], -1)
    return np.cumsum(marks)[:size] > 0


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of joined texts: text number, position in it, leading hash, surrounding hash."""
    if len(data) < PASSAGE:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    rolling = RollingHash(data)
    leading = rolling.every(LEAD)
    order = (leading >> np.uint64(32)).astype(np.uint32)
    order[_near_ends(bounds, LEAD, len(order))] = LAST
    lowest = _sliding(order, CHOICES, np.minimum)
    lowest[_near_ends(bounds, PASSAGE, len(lowest))] = 0
    edge = np.zeros(CHOICES - 1, np.uint32)
    highest = _sliding(np.concatenate([edge, lowest, edge]), CHOICES, np.maximum)
    place = np.nonzero((highest == order) & (order != LAST) & (order > 0))[0]
    text = np.searchsorted(bounds, place, "right") - 1
    start = np.maximum(place - LEAD, bounds[text])
    end = np.minimum(place + PASSAGE, bounds[text + 1])
    around = mixed(rolling.of(start, end) + (place - start).astype(np.uint64) * np.uint64(BASE))
    return text, place - bounds[text], leading[place], around


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in byte_slices(batches, "text"):
        text, place, leading, around = anchors(*joined(part.column("text")))
        yield pa.RecordBatch.from_arrays(
            [part.column("row").take(pa.array(text)), pa.array(place.astype(np.int32)),
             pa.array(leading.view(np.int64)), pa.array(around.view(np.int64))],
            names=["row", "place", "leading", "around"])


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end) in order, with those that touch or overlap joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.ones(len(spans), bool)
    first[1:] = spans[1:, 0] > reach[:-1]
    return np.column_stack([spans[first, 0], reach[np.append(np.nonzero(first)[0][1:] - 1, len(spans) - 1)]]
                           ) if len(spans) else spans


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor asked for, as two cores of 150 bytes with 50 on either side."""
    for part in byte_slices(batches, "text"):
        for row, asked, text in zip(part.column("row"), part.column("asked"),
                                    part.column("text").cast(pa.large_binary())):
            text, places = text.as_py(), np.asarray(asked.values, np.int64)
            rolling = RollingHash(np.frombuffer(text, np.uint8))
            starts = np.unique(np.concatenate([places, places - CORE + LEAD]))
            starts = starts[(starts >= 0) & (starts + CORE <= len(text))]
            before = [text[max(s - REST, 0):s][::-1] for s in starts.tolist()]
            after = [text[s + CORE:s + PASSAGE] for s in starts.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rolling.of(starts, starts + CORE).view(np.int64)),
                 pa.array([row.as_py()] * len(starts), pa.int64()), pa.array(starts),
                 pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                names=["core", "row", "start", "before", "after"])


def _side(parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first 0 to 50 bytes of each part, and the parts' lengths."""
    parts = parts.to_pylist()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    grid = np.frombuffer(b"".join(p.ljust(REST, b"\0") for p in parts), np.uint8).reshape(-1, REST)
    values = mixed(grid + np.arange(1, REST + 1, dtype=np.uint64) * np.uint64(256))
    hashes = np.zeros((len(parts), REST + 1), np.uint64)
    np.cumsum(values, axis=1, out=hashes[:, 1:])
    return hashes, sizes


def _repeats(cores: pa.Table) -> pa.RecordBatch:
    """The spans of all 200-byte strings that occur twice among complete classes of cores."""
    before, size_before = _side(cores.column("before").combine_chunks())
    after, size_after = _side(cores.column("after").combine_chunks())
    core = cores.column("core").to_numpy().view(np.uint64)
    steps = np.arange(REST + 1)
    strings = mixed(before * np.uint64(BASE) + mixed(after[:, ::-1] + steps.astype(np.uint64))
                    + core[:, None])
    valid = (steps <= size_before[:, None]) & (REST - steps <= size_after[:, None])
    order = np.argsort(strings[valid], kind="stable")
    values = strings[valid][order]
    same = values[1:] == values[:-1]
    twice = np.zeros(len(values), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    found = np.zeros(valid.shape, bool)
    found[valid] = twice
    hit = found.any(axis=1)
    start = cores.column("start").to_numpy()[hit]
    furthest = REST - found[hit, ::-1].argmax(axis=1)
    return pa.RecordBatch.from_arrays(
        [cores.column("row").combine_chunks().filter(pa.array(hit)), pa.array(start - furthest),
         pa.array(start - found[hit].argmax(axis=1) + PASSAGE)], names=["row", "start", "end"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted cores class by class; a class is held whole, 100 bytes for each row."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < ROWS_AT_ONCE:
            continue
        table = pa.Table.from_batches(held)
        core = table.column("core").to_numpy()
        whole = int(np.searchsorted(core, core[-1]))
        if whole:
            yield _repeats(table.slice(0, whole))
        held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield _repeats(pa.Table.from_batches(held))


@F.pandas_udf(T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                            T.StructField("kept_bytes", T.BinaryType())]))
def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """What is left of each text without the spans from ``starts`` to ``ends``."""
    found = []
    for text, start, end in zip(texts, starts, ends):
        text, spans = text.encode(), merged(np.array([start, end], np.int64).T).tolist()
        cuts = [0, *[x for span in spans for x in span], len(text)]
        rest = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
        found.append((len(text) - len(rest), len(spans), rest))
    return pd.DataFrame(found, columns=["n_removed", "n_spans", "kept_bytes"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``row``, ``starts`` and ``ends`` of passages that occur twice; ``texts`` has row and text."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = texts.mapInArrow(_suffixes, "row long, place int, leading long, around long")
    alike, group = Window.partitionBy("leading").orderBy("around"), Window.partitionBy("leading")
    before, after = F.lag("around").over(alike), F.lead("around").over(alike)
    classes = (suffixes.repartitionByRange(parts, "leading")
               .select("row", "place", "around", before.alias("before"), after.alias("after"),
                       (F.min("around").over(group) != F.max("around").over(group)).alias("differ"))
               .where("before is not null or after is not null")
               .select("row", "place", F.expr("coalesce(around = before, false) or"
                                              " coalesce(around = after, false)").alias("settled"),
                       F.expr("differ and not coalesce(around = before, false)").alias("asked")))
    found = kept(classes.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(F.col("settled"), F.col("place")))).alias("places"),
        F.collect_list(F.when(F.col("asked"), F.col("place"))).alias("asked"))
        .mapInArrow(_settled, "row long, starts array<long>, ends array<long>, asked array<int>"))
    asked = found.where(F.size("asked") > 0).select("row", "asked")
    cores = (possible_members(texts, "row", asked.select("row"))
             .join(asked, "row").mapInArrow(_cores, "core long, row long, start long, before binary,"
                                                    " after binary"))
    exact = (cores.repartition("core").sortWithinPartitions("core")
             .mapInArrow(_compared, "row long, start long, end long"))
    spans = (found.select("row", F.explode(F.arrays_zip("starts", "ends")).alias("s"))
             .select("row", F.col("s.starts").alias("start"), F.col("s.ends").alias("end"))
             .unionByName(exact))
    return spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("s")).select(
        "row", F.col("s.start").alias("starts"), F.col("s.end").alias("ends"))


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the surroundings of repeated suffixes to spans; the end may pass the text's."""
    for batch in batches:
        starts, ends = [], []
        for places in batch.column("places"):
            at = np.asarray(places.values, np.int64)
            spans = merged(np.column_stack([np.maximum(at - LEAD, 0), at + PASSAGE]))
            starts.append(spans[:, 0])
            ends.append(spans[:, 1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(starts, pa.list_(pa.int64())),
             pa.array(ends, pa.list_(pa.int64())), batch.column("asked")],
            names=["row", "starts", "ends", "asked"])


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_removed``, ``n_spans`` and ``kept_bytes`` added.

    ``kept_bytes`` is the text as UTF-8 without every byte that lies in a
    200-byte string which starts anywhere else too, in the same text or another;
    it may cut a character. ``n_spans`` counts the removed runs. A null text is
    an empty text. Every row is kept; repeated rows are repeats of each other.
    """
    given = docs.columns
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn("_row", F.xxhash64(*[c for c in given if not isinstance(
        docs.schema[c].dataType, (T.MapType, T.VariantType))], whole))
    texts = rows.select(F.col("_row").alias("row"), whole.alias("text"))
    spans = kept(repeated_spans(texts))
    new = ["n_removed", "n_spans", "kept_bytes"]
    whole_text = [F.lit(0).cast("long"), F.lit(0).cast("long"), whole.cast("binary")]
    clean = possible_members(rows, "_row", spans.select("row"), others=True).select(
        *given, *[value.alias(name) for name, value in zip(new, whole_text)])
    touched = (possible_members(rows, "_row", spans.select("row"))
               .join(spans.toDF("_row", "_starts", "_ends"), "_row", "left")
               .withColumn("_cut", F.when(F.col("_starts").isNotNull(), _without(
                   whole, F.coalesce("_starts", F.array().cast("array<long>")),
                   F.coalesce("_ends", F.array().cast("array<long>"))))))
    return clean.unionByName(touched.select(*given, *[
        F.coalesce(f"_cut.{name}", value).alias(name) for name, value in zip(new, whole_text)]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of 200 bytes or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
