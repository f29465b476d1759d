"""Exact encoding and decoding of texts with a compiled lexicon of frequent words.

Frequent fragments of the corpus are compiled into a minimal acyclic
automaton, whose states share suffixes. Each transition carries the number of
lexicon entries before it, so that a walk also numbers the word it accepts,
and the number finds the word's token ids. The automaton is one file that
Spark ships to the executors, where worker processes map it into memory.
Fragments that it lacks are merged exactly, so the lexicon affects speed only.
"""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.bpe import Memo, vocabulary
from tillroll.llm.common import byte_slices, read_table, tokenizer_path

LEXICON_WORDS = 50_000
LONGEST_WORD = 48
COUNTED_WORDS = 1_000_000
_folders: list[tempfile.TemporaryDirectory] = []   # shipped files stay while the process lives


def frequent_words(docs: DataFrame, text: str = "text", size: int = LEXICON_WORDS) -> list[str]:
    """The ``size`` most frequent space-separated words of all texts.

    Each task counts its own words and passes on those with at least a
    1 / (4 * size) share of them: a word with that share of the corpus has it
    in some task, so only rarer ones can be missed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for part in byte_slices(batches, "text"):
            for one in part.column("text").to_pylist():
                words = one.split()
                total += len(words)
                counts.update(words)
            if len(counts) > COUNTED_WORDS:
                counts = Counter({w: n for w, n in counts.items() if n > total / (4 * size)})
        common = {w: n for w, n in counts.items()
                  if n > 1 and n >= total / (4 * size) and len(w.encode()) <= LONGEST_WORD}
        yield pa.RecordBatch.from_arrays([pa.array(common.keys(), pa.string()),
                                          pa.array(common.values(), pa.int64())], ["word", "n"])

    counted = (docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
               .mapInArrow(count, "word string, n long"))
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word")
    return [r.word for r in top.limit(size).collect()]


class Automaton:
    """A minimal acyclic automaton that numbers its words in order, with ids for each."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.edges, self.targets, self.before = (arrays[k] for k in ("edges", "targets", "before"))
        self.final, self.bounds, self.ids = (arrays[k] for k in ("final", "bounds", "ids"))

    @staticmethod
    def compiled(words: dict[bytes, bytes]) -> dict[str, np.ndarray]:
        """The arrays of the automaton for words and their packed ids."""
        known: dict[tuple, int] = {}
        sizes, edges, targets, before = [], [], [], []

        def state(final: bool, moves: list[tuple[int, int]]) -> int:
            number = known.setdefault((final, *moves), len(known))
            if number == len(sizes):
                count = int(final)
                for byte, target in moves:
                    edges.append(number << 8 | byte)
                    targets.append(target)
                    before.append(count)
                    count += sizes[target]
                sizes.append(count)
            return number

        path, last = [[False, []]], b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, moves = path.pop()
                path[-1][1].append((last[len(path) - 1], state(final, moves)))

        for word in sorted(words):
            close(len(os.path.commonprefix([word, last])))
            path += [[False, []] for _ in range(len(word) - len(path) + 1)]
            path[-1][0], last = True, word
        close(0)
        state(*path[0])
        ids = [words[w] for w in sorted(words)]
        final = np.zeros(len(known), bool)
        for key, number in known.items():
            final[number] = key[0]
        return {"edges": np.array(edges, np.int64), "targets": np.array(targets, np.int64),
                "before": np.array(before, np.int64), "final": final,
                "bounds": np.cumsum([0, *map(len, ids)]),
                "ids": np.frombuffer(b"".join(ids), np.uint8)}

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word in the lexicon, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        found = np.full(len(words), -1)
        alive = np.nonzero(lengths <= LONGEST_WORD)[0]
        if not len(self.edges) or not len(alive):
            return found
        grid = np.frombuffer(b"".join(words[i].ljust(LONGEST_WORD, b"\0") for i in alive),
                             np.uint8).reshape(-1, LONGEST_WORD)
        state, number = np.full(len(alive), len(self.final) - 1), np.zeros(len(alive), np.int64)
        rows = np.arange(len(alive))
        for step in range(LONGEST_WORD + 1):
            ended = lengths[alive] == step
            accepted = ended & self.final[state]
            found[alive[accepted]] = number[accepted]
            alive, rows, state, number = (x[~ended] for x in (alive, rows, state, number))
            if not len(alive):
                break
            edge = state << 8 | grid[rows, step]
            place = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            hit = self.edges[place] == edge
            alive, rows, place = alive[hit], rows[hit], place[hit]
            state, number = self.targets[place], number[hit] + self.before[place]
        return found

    def packed_ids(self, number: int) -> bytes:
        """The ids of a word by its number."""
        return self.ids[self.bounds[number]:self.bounds[number + 1]].tobytes()


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to one file whose parts can be mapped into memory."""
    head, at = {}, 0
    for name, array in arrays.items():
        head[name] = (array.dtype.str, len(array), at)
        at += -(-array.nbytes // 64) * 64
    with open(path, "wb") as file:
        file.write(json.dumps(head).encode().ljust(1024))
        for name, array in arrays.items():
            file.seek(1024 + head[name][2])
            file.write(array.tobytes())
        file.truncate(1024 + at)


def mapped_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file by ``save_arrays``, mapped into memory."""
    with open(path, "rb") as file:
        head = json.loads(file.read(1024))
    whole = np.memmap(path, np.uint8, "r")
    return {name: whole[1024 + at:1024 + at + size * np.dtype(kind).itemsize].view(kind)
            for name, (kind, size, at) in head.items()}


def ship_lexicon(spark: SparkSession, words: list[str], tokenizer: str) -> str:
    """Compile words and send the file to all executors; returns the file's name."""
    memo = Memo(vocabulary(tokenizer))
    ids = {w.encode(): memo.packed(memo.lead + w) for w in words}
    folder = tempfile.TemporaryDirectory(prefix="lexicon-")
    _folders.append(folder)
    name = f"{os.path.basename(folder.name)}.bin"
    save_arrays(f"{folder.name}/{name}", Automaton.compiled(ids))
    spark.sparkContext.addFile(f"{folder.name}/{name}")
    return name


class LexiconMemo(Memo):
    """A memo that looks fragments up in a lexicon before merging them."""

    def __init__(self, tokenizer: str, automaton: Automaton):
        super().__init__(vocabulary(tokenizer))
        self.automaton = automaton

    def learn(self, texts: list[str]) -> None:
        """Look up the new fragments of some texts together."""
        new = list(set().union(*[text.split() for text in texts]) - self.keys())
        for word, number in zip(new, self.automaton.numbers([w.encode() for w in new]).tolist()):
            if number >= 0:
                self[word] = self.automaton.packed_ids(number)


@lru_cache(maxsize=2)
def _worker_memo(tokenizer: str, name: str) -> LexiconMemo:
    return LexiconMemo(tokenizer, Automaton(mapped_arrays(SparkFiles.get(name))))


def encode_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                  lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``key``, ``n_tokens``, ``ids`` and ``decoded`` for every row.

    ``ids`` are little-endian unsigned 32-bit integers, as the tokenizers
    library gives them without added tokens; ``decoded`` is the text it gives
    back for them, special tokens kept. A null text is an empty text. Null or
    repeated keys are kept and other columns ignored.
    """
    name = ship_lexicon(docs.sparkSession, frequent_words(docs, text, lexicon_words), tokenizer)
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _worker_memo(tokenizer, name)
        for part in byte_slices(batches, "text"):
            texts = part.column("text").to_pylist()
            memo.learn(texts)
            ids = [memo.text_ids(one) for one in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary()),
                 pa.array([memo.vocab.decoded(i) for i in ids], pa.string())], names=schema.names)

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and the decoded text of every document."""
    coded = encode_decode(read_table(spark, tables_dir, "documents"),
                          tokenizer_path("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
