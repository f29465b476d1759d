"""Aligns the tokens that two tokenizers give for the same text.

Both tokenizers end a token wherever a space or line feed follows a character that
is not white space, so texts are cut there and common fragments are remembered.
Two tokens are linked when their bytes overlap. How many documents link a pair of
ids is told by an inverted index: for each pair, compressed bitmaps of the
documents that hold it, one for each bit of its number of links there. The
postings then return each pair's score to its documents.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.bpe import Vocabulary
from tillroll.llm.common import byte_slices, kept, read_table, tokenizer_path
from tillroll.session import work_dir

SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
MEMO_ENTRIES = 250_000
LONGEST_KEPT = 200
IDS = 1 << 16
BLOCK_BITS = 12                      # 4096 documents share a block of bitmaps
BLOCK_DOCS = 1 << BLOCK_BITS
DENSE_FROM = BLOCK_DOCS // 16        # from here on, a bit for each document takes less than a list
BITMAP_BYTES = BLOCK_DOCS // 8
LINKS_AT_ONCE = 2_000_000


class Aligner:
    """Aligns texts by a byte-level vocabulary and a sentencepiece model."""

    def __init__(self, first: str, second: str):
        import sentencepiece

        self.first = Vocabulary(first)
        self.first.library.encode_special_tokens = True
        self.second = model = sentencepiece.SentencePieceProcessor(model_file=second)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.second_tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i)
                              else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.sizes = [np.array(list(map(len, tokens))) for tokens in (self.first.tokens, self.second_tokens)]
        self.space = pieces.index("▁")
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(IDS)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def learn(self, fragments: list[str]) -> None:
        """Remember the ids of new fragments, each of which begins with a space or a line feed.

        None stands for a fragment that the tokens' bytes do not give back. The
        sentencepiece model puts a space before what it is given: it takes the
        place of the fragment's own, or is a token of its own before a line feed.
        """
        encoded = self.second.encode([f.removeprefix(" ") for f in fragments], num_threads=1)
        for fragment, second in zip(fragments, encoded):
            if fragment == " ":
                second = [self.space]
            elif fragment[0] != " ":
                second = second[1:]
            first, plain = self.first.fragment_ids(fragment), fragment.encode()
            same = (b"".join(map(self.first.tokens.__getitem__, first)) == plain
                    == b"".join(map(self.second_tokens.__getitem__, second)))
            self.known[fragment] = (array("H", first).tobytes(), array("H", second).tobytes()) if same else None

    def ids(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Both tokenizations of each text, without tokens where its bytes are not given back."""
        if len(self.known) > MEMO_ENTRIES:
            self.known.clear()
        split = [SAFE_CUT.split(" " + text) if text else [] for text in texts]
        new = list(set().union(*split) - self.known.keys())
        self.learn(new)
        first, second = [], []
        for fragments in split:
            parts = list(map(self.known.__getitem__, fragments))
            a, b = zip(*parts) if parts and None not in parts else ((), ())
            first.append(b"".join(a))
            second.append(b"".join(b))
        for fragment in new:
            if len(fragment) > LONGEST_KEPT:
                del self.known[fragment]
        return first, second

    def align(self, texts: list[str]) -> list[list]:
        """Columns of ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``links`` and ``groups``."""
        ids, counts, ends = [], [], []
        for packed, sizes in zip(self.ids(texts), self.sizes):
            ids.append(np.frombuffer(b"".join(packed), np.uint16).astype(np.int64))
            counts.append(np.array([len(p) // 2 for p in packed]))
            ends.append(np.cumsum(sizes[ids[-1]]))
        (a, b), (ends_a, ends_b) = ids, ends
        bounds = np.append(0, ends_a)[np.append(0, np.cumsum(counts[0]))]   # where texts begin and end
        marked = np.zeros(bounds[-1] + 1, np.uint8)
        marked[ends_a] += 1
        marked[ends_b] += 1
        any_end, both_end = np.nonzero(marked)[0], np.nonzero(marked == 2)[0]
        links = np.stack([a[np.searchsorted(ends_a, any_end)], b[np.searchsorted(ends_b, any_end)]],
                         axis=1).astype("<u2")
        n_links, n_groups = (np.searchsorted(cuts, bounds, "right") for cuts in (any_end, both_end))
        # Each token's id with the mark that follows it: all of a group's first tokens, then its second ones.
        groups = [np.searchsorted(both_end, e) for e in ends]
        marks = [np.where(both_end[g] == e, after, 0) for g, e, after in zip(groups, ends, (1, 2))]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        named = (np.concatenate(marks) * IDS + np.concatenate(ids))[order].tolist()
        tokens = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
        return [counts[0], counts[1], np.diff(n_groups), np.diff(n_links),
                [links[i:j].tobytes() for i, j in zip(n_links[:-1], n_links[1:])],
                ["".join(map(self.names.__getitem__, named[i:j]))[:-1] for i, j in zip(tokens, tokens[1:])]]


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """The aligner of a worker process, with what it remembers."""
    return Aligner(first, second)


def aligned_tokens(docs: DataFrame, first: str, second: str, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Both tokenizations of each text, cut into groups at the bytes where tokens of both end.

    ``first`` is a byte-level file of the tokenizers library, ``second`` a
    sentencepiece model that puts a space before a text; the first reads the text
    with that space too. Strings of special tokens are plain text. Returns
    ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``links`` (pairs of
    little-endian unsigned 16-bit ids whose tokens overlap) and ``groups``
    (``a1,a2|b1;a3|b2``). Null and empty texts, and texts that the tokens do not
    give back byte by byte, have no tokens. Null and repeated keys stay as they are.
    """
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           *[T.StructField(name, T.LongType()) for name in counts],
                           T.StructField("links", T.BinaryType()), T.StructField("groups", T.StringType())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            columns = aligner(first, second).align(part.column("text").to_pylist())
            types = [pa.int64()] * len(counts) + [pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *map(pa.array, columns, types)], names=schema.names)

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(align, schema).withColumnRenamed("key", key)


def _postings(links: list[bytes], rows: list[int]) -> Iterator[pa.RecordBatch]:
    """Bitmaps of the documents that hold each pair, for each bit of its number of links there."""
    held = np.frombuffer(b"".join(links), "<u4").astype(np.int64) << 32
    held |= np.repeat(np.arange(len(rows)), [len(packed) // 4 for packed in links])
    held, links = np.unique(held, return_counts=True)
    pairs, rows = held >> 32, np.array(rows)[held & 0xFFFFFFFF]
    for plane in range(int(links.max(initial=0)).bit_length()):
        own = (links >> plane & 1).astype(bool)
        pair, block, docs = pairs[own], rows[own] >> BLOCK_BITS, (rows[own] % BLOCK_DOCS).astype("<u2")
        starts = np.nonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))[0]
        ends = np.append(starts[1:], len(pair))
        # A document counts in the lowest plane that has it: so the planes are OR-merged.
        lowest = (links[own] & -links[own]) == 1 << plane
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[starts]), pa.array(pair[starts]), pa.array(np.full(len(starts), plane)),
             pa.array(np.add.reduceat(lowest, starts, dtype=np.int64)),
             pa.array([pack_documents(docs[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
            names=["block", "pair", "plane", "n_docs", "docs"])


def pack_documents(docs: np.ndarray) -> bytes:
    """A block's document numbers as a list while they are few, else as one bit each."""
    if len(docs) < DENSE_FROM:
        return docs.tobytes()
    bits = np.zeros(BLOCK_DOCS, bool)
    bits[docs] = True
    return np.packbits(bits).tobytes()


def unpack_documents(docs: bytes) -> np.ndarray:
    """The document numbers that ``pack_documents`` packed."""
    if len(docs) < BITMAP_BYTES:
        return np.frombuffer(docs, "<u2")
    return np.nonzero(np.unpackbits(np.frombuffer(docs, np.uint8)))[0]


def pair_postings(aligned: DataFrame, row: str, links: str = "links") -> DataFrame:
    """The inverted index of linked id pairs over documents numbered by ``row``.

    Returns ``block`` (of 4096 row numbers), ``pair``, ``plane``, ``docs`` (bitmap of
    the documents whose number of links of the pair has bit ``plane``) and
    ``n_docs`` (those in no lower plane, so that the sum counts each once).
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[bytes] = []
        rows: list[int] = []
        for part in byte_slices(batches, "links"):
            links += part.column("links").to_pylist()
            rows += part.column("row").to_pylist()
            if sum(map(len, links)) >= 4 * LINKS_AT_ONCE:
                yield from _postings(links, rows)
                links, rows = [], []
        if rows:
            yield from _postings(links, rows)

    return aligned.select(F.col(row).alias("row"), F.col(links).alias("links")).mapInArrow(
        collect, "block long, pair long, plane long, n_docs long, docs binary")


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the links of each document of one block."""
    block, totals = 0, np.zeros((BLOCK_DOCS, 2), np.int64)
    for batch in batches:
        block = batch.column("block")[0].as_py()
        docs = list(map(unpack_documents, batch.column("docs").to_pylist()))
        worth = np.stack([batch.column("is_best").to_numpy(), batch.column("count").to_numpy()], axis=1)
        worth = worth << batch.column("plane").to_numpy()[:, None]
        np.add.at(totals, np.concatenate(docs), np.repeat(worth, list(map(len, docs)), axis=0))
    own = np.nonzero(totals[:, 1])[0]
    yield pa.RecordBatch.from_arrays(
        [pa.array((block << BLOCK_BITS) + own), pa.array(totals[own, 0]), pa.array(totals[own, 1])],
        names=["row", "n_best", "count_sum"])


def link_scores(postings: DataFrame) -> DataFrame:
    """``row``, ``n_best`` and ``count_sum`` of every document that has links.

    A pair counts as many documents as hold it. ``count_sum`` adds this up over a
    document's links; ``n_best`` is the number of its links whose pair counts as
    much as any pair with the same first id. ``postings`` is read twice: pass a
    table that is written or checkpointed.
    """
    counts = postings.groupBy("pair").agg(F.sum("n_docs").alias("count"))
    first = F.col("pair").bitwiseAND(0xFFFF)   # the first id comes first in little-endian pairs
    best = counts.groupBy(first.alias("_first")).agg(F.max("count").alias("_most"))
    # One row for each id of the first vocabulary, which has at most 65536.
    counts = (counts.withColumn("_first", first).join(F.broadcast(best), "_first")
              .select("pair", "count", (F.col("count") == F.col("_most")).cast("long").alias("is_best")))
    return (postings.join(counts, "pair").select("block", "plane", "docs", "count", "is_best")
            .groupBy("block").applyInArrow(_scores, "row long, n_best long, count_sum long"))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level and sentencepiece tokens of all documents aligned, with scores of their links."""
    found = aligned_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                           tokenizer_path("piece_bpe_32k.model"))
    path = work_dir(spark, "aligned")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    (found.withColumn("groups_sha256", digest).drop("groups")
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    scores = link_scores(kept(pair_postings(rows, "_row")))
    zero = F.lit(0).cast("long")
    return (rows.join(scores, rows["_row"] == scores["row"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
                    F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"))
