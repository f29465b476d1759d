"""How usual a text's word pieces are in trusted text, and how toxic its worst word.

Words are cut into pieces of four bytes: four Latin letters, two Cyrillic ones,
or one character of a script without spaces. An interpolated model with modified
Kneser-Ney smoothing gives each piece's probability after the class of the piece
before. Its counts are a Spark table with one row per piece, which grows with
the trusted text. The HEAD most frequent pieces are sent to every task; a
document's other pieces are joined to the table. A trusted document's own counts
are taken off first, or its words would look more usual than those of new text.

Toxic words are those that many more toxic than trusted documents hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import BITMAP_BITS, byte_slices
from tillroll.llm.text_bytes import joined, lower_case, mixed, word_hashes
from tillroll.session import work_dir

TRUSTED, TOXIC = 1, 2
PIECE_BYTES = 4
CLASS_BITS = 7
CLASSES = 1 << CLASS_BITS
ROW_SHIFT = np.uint64(40)   # a piece takes 32 bits and one that tells whether it begins a word
HEAD = 1 << 14
SEEN_BITS = 26
LEAST_TOXIC = 3
SUSPECT_ODDS = 4


def discounts(n: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, by how many are 1, 2, 3 and 4."""
    n = [max(x, 1) for x in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *[np.clip(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1, k + 0.9) for k in range(3)]])


def _single_characters(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts written without spaces begin and end."""
    after = np.append(data[1:], np.uint8(0))
    alone = ((data >= 0xE3) | (data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
             | (data == 0xE1) & ((after >= 0x80) & (after <= 0x82) | (after == 0x9E) | (after == 0x9F)))
    start = np.nonzero(alone)[0]
    return np.concatenate([start, start + 3 + (data[start] >= 0xF0)])


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct pieces after each class: row, piece, class and times, in this order."""
    data, bounds = joined(texts)
    inside = np.append((data != 32) & ((data < 9) | (data > 13)), np.zeros(PIECE_BYTES, bool))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = np.concatenate([bounds[1:-1], _single_characters(data)])
    begins[cuts] = inside[cuts]
    place = np.arange(len(inside))
    word = np.maximum.accumulate(np.where(begins, place, 0))
    at = np.nonzero(inside & ((place - word) % PIECE_BYTES == 0))[0]
    lower = np.append(lower_case()[data], np.zeros(PIECE_BYTES, np.uint8))
    piece = begins[at].astype(np.uint64)
    for step in range(PIECE_BYTES):
        own = inside[at + step] & (word[at + step] == word[at])
        piece = piece << np.uint64(8) | np.where(own, lower[at + step], np.uint8(0))
    text = np.searchsorted(bounds, at, "right") - 1
    before = np.zeros(len(at), np.uint64)
    before[1:] = np.where(text[1:] == text[:-1], 1 + mixed(piece[:-1]) % np.uint64(CLASSES - 1), np.uint64(0))
    found, times = np.unique(text.astype(np.uint64) << ROW_SHIFT | piece << np.uint64(CLASS_BITS) | before,
                             return_counts=True)
    entry = (found & np.uint64((1 << 40) - 1)).astype(np.int64)
    return (found >> ROW_SHIFT).astype(np.int64), entry >> CLASS_BITS, entry & CLASSES - 1, times


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words: row and hash."""
    data, bounds = joined(texts)
    _, found, text = word_hashes(data, bounds, _single_characters(data))
    order = np.lexsort((text, found))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return text[new], found[new]


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in byte_slices(batches, "text"):
        _, piece, before, times = pieces(part.column("text"))
        entry, place = np.unique(piece << CLASS_BITS | before, return_inverse=True)
        n = np.bincount(place, times, len(entry)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(n)], names=["entry", "n"])


def _possible(seen: np.ndarray, found: np.ndarray) -> np.ndarray:
    bit = found >> np.uint64(64 - SEEN_BITS)
    return seen[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def _bitmap(table: DataFrame) -> np.ndarray:
    """A bitmap of 8 MB that tells words which may be in the table from those that are not."""
    bit = table.select(F.shiftrightunsigned("word", 64 - SEEN_BITS).alias("bit"))
    rows = (bit.groupBy(F.expr(f"bit div {BITMAP_BITS}").alias("chunk"))
            .agg(F.expr(f"bitmap_construct_agg(bit % {BITMAP_BITS})").alias("bits"))).collect()
    seen = np.zeros((1 << SEEN_BITS) // 8, np.uint8).reshape(-1, BITMAP_BITS // 8)
    for row in rows:
        seen[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return seen.ravel()


def _documents_with(texts: DataFrame, seen: np.ndarray | None = None) -> DataFrame:
    """How many texts hold each word; only words that may be in the bitmap, if there is one."""
    shared = texts.sparkSession.sparkContext.broadcast(seen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            found = words(part.column("text"))[1]
            if shared.value is not None:
                found = found[_possible(shared.value, found)]
            word, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PieceModel:
    """Counts of pieces in trusted texts, by the class of the piece before."""

    def __init__(self, trusted: DataFrame):
        spark = trusted.sparkSession
        path = work_dir(spark, "pieces")
        (trusted.select("text").mapInArrow(_count_pieces, "entry long, n long")
         .groupBy("entry").agg(F.sum("n").alias("n"))
         .groupBy(F.shiftright("entry", CLASS_BITS).alias("piece"))
         .agg(F.sum("n").alias("total"), F.count("*").alias("contexts"), F.map_from_entries(F.collect_list(
             F.struct((F.col("entry") % CLASSES).cast("int"), "n"))).alias("after")).write.parquet(path))
        self.table = spark.read.parquet(path)

        def how_many(column: str) -> list:
            return [F.count_if(F.col(column) == k).alias(f"n{k}") for k in range(1, 5)]

        each = self.table.select(F.explode("after").alias("before", "n"))
        by_class = (each.groupBy("before").agg(F.sum("n").alias("n"), F.count("*").alias("all"), *how_many("n"))
                    .toPandas().set_index("before").reindex(range(CLASSES), fill_value=0))
        self.taken = discounts([int(by_class[f"n{k}"].sum()) for k in range(1, 5)])
        more = by_class["all"] - by_class.n1 - by_class.n2
        self.totals = np.maximum(by_class.n.to_numpy(np.float64), 1)
        spare = (self.taken[1] * by_class.n1 + self.taken[2] * by_class.n2 + self.taken[3] * more).to_numpy()
        self.spare = np.where(by_class.n > 0, spare / self.totals, 1)
        lower = self.table.agg(F.sum("contexts").alias("n"), F.count("*").alias("all"), *how_many("contexts")).first()
        self.lower_taken = discounts([lower[f"n{k}"] for k in range(1, 5)])
        self.contexts = lower.n or 1
        self.unseen = (np.dot(self.lower_taken[1:], [lower.n1, lower.n2, lower["all"] - lower.n1 - lower.n2])
                       / self.contexts if lower.n else 1) / (lower["all"] + 1)
        counts = F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)),
                             lambda k: F.coalesce(F.try_element_at("after", k), F.lit(0)))
        head = (self.table.orderBy(F.desc("total"), "piece").limit(HEAD)
                .select("piece", "total", "contexts", counts.alias("counts")).toArrow().sort_by("piece"))
        self.head, self.head_contexts = (head.column(c).to_numpy() for c in ("piece", "contexts"))
        self.head_counts = head.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, CLASSES)
        self.least = int(head.column("total").to_numpy().min()) if head.num_rows == HEAD else 0

    def tables(self) -> dict:
        """What tasks need to score pieces: at most 17 MB, whatever the corpus."""
        return {k: v for k, v in vars(self).items() if k != "table"}


def piece_logs(model: dict, n: np.ndarray, contexts: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Log probabilities of pieces seen ``n`` times after a class and after so many classes in all."""
    lower = (contexts - model["lower_taken"][np.minimum(contexts, 3)]) / model["contexts"] + model["unseen"]
    return np.log((n - model["taken"][np.minimum(n, 3)]) / model["totals"][before] + model["spare"][before] * lower)


def head_scores(model: dict, texts: pa.Array, role: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Each text's number of pieces, the sum of logs of those in the head, and the others (row, piece, class, times)."""
    text, piece, before, times = pieces(texts)
    at = np.minimum(np.searchsorted(model["head"], piece), max(len(model["head"]) - 1, 0))
    known = model["head"][at] == piece if len(model["head"]) else np.zeros(len(piece), bool)
    total = np.bincount(text, times, len(texts))
    rest = tuple(x[~known] for x in (text, piece, before, times))
    text, piece, before, times, at = (x[known] for x in (text, piece, before, times, at))
    if not len(text):
        return total, np.zeros(len(texts)), rest
    counts = model["head_counts"][at, before]
    n = np.maximum(counts - times * (role[text] == TRUSTED), 0)
    first = np.append(True, (text[1:] != text[:-1]) | (piece[1:] != piece[:-1]))
    lost = np.add.reduceat((counts > 0) & (n == 0), np.nonzero(first)[0], dtype=np.int64)[np.cumsum(first) - 1]
    logs = piece_logs(model, n, model["head_contexts"][at] - lost, before)
    return total, np.bincount(text, times * logs, len(texts)), rest


def rest_scores(model: PieceModel, rest: DataFrame) -> DataFrame:
    """The sum of logs of each ``row``'s pieces (row, role, piece, before, times) outside the head."""
    shared = rest.sparkSession.sparkContext.broadcast(model.tables())

    @F.pandas_udf("double")
    def logs(n: pd.Series, contexts: pd.Series, before: pd.Series) -> pd.Series:
        return pd.Series(piece_logs(shared.value, *(x.to_numpy(np.int64) for x in (n, contexts, before))))

    table = model.table.where(F.col("total") <= model.least).select("piece", "contexts", "after")
    n = F.coalesce(F.col("after")[F.col("before").cast("int")], F.lit(0))
    left = F.greatest(n - F.when(F.col("role") == TRUSTED, F.col("times")).otherwise(0), F.lit(0))
    lost = F.sum(((n > 0) & (left == 0)).cast("long")).over(Window.partitionBy("piece", "row"))
    return (rest.join(table, "piece", "left")
            .select("row", "before", "times", left.alias("n"),
                    (F.coalesce("contexts", F.lit(0)) - lost).alias("contexts"))
            .groupBy("row").agg(F.sum(F.col("times") * logs("n", "contexts", "before")).alias("rest_logs")))


class ToxicWords:
    """Words that are much more frequent in toxic than in trusted texts (columns text and role)."""

    def __init__(self, labelled: DataFrame):
        spark = labelled.sparkSession
        roles = {r.role: r.n for r in labelled.groupBy("role").agg(F.count("*").alias("n")).collect()}
        good, bad = roles.get(TRUSTED, 0), roles.get(TOXIC, 0)
        self.usual = bad / max(good + bad, 1)
        toxic, path = (work_dir(spark, name) for name in ("words-of-toxic", "toxic-words"))
        (_documents_with(labelled.where(F.col("role") == TOXIC)).where(F.col("n") >= LEAST_TOXIC)
         .withColumnRenamed("n", "bad").write.parquet(toxic))
        found = spark.read.schema("word long, bad long").parquet(toxic)
        trusted = _documents_with(labelled.where(F.col("role") == TRUSTED), _bitmap(found))
        (found.join(trusted.withColumnRenamed("n", "good"), "word", "left").fillna(0, ["good"])
         .where(self.odds(F.lit(0)) * (1 - self.usual) > SUSPECT_ODDS * self.usual).write.parquet(path))
        self.table = spark.read.schema("word long, bad long, good long").parquet(path)
        self.seen = _bitmap(self.table)

    def odds(self, role):
        """How many toxic documents hold a word for each trusted one, without the document at hand."""
        return ((F.col("bad") - (role == TOXIC).cast("int") + self.usual)
                / (F.greatest(F.col("good") - (role == TRUSTED).cast("int"), F.lit(0)) + 1 - self.usual))

    def worst(self, rows: DataFrame) -> DataFrame:
        """The highest odds among each ``row``'s words (row, role, word)."""
        return (rows.join(self.table, "word").groupBy("row")
                .agg(F.max(self.odds(F.col("role"))).alias("toxicity")))


def suspects(seen: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text that may be toxic ones: row and hash."""
    text, found = words(texts)
    some = _possible(seen, found)
    return text[some], found[some].view(np.int64)
