"""A quality classifier: perplexity under an n-gram model of trusted text.

Texts become strings over 32 symbols (letters without case, digits, kinds of
punctuation), in which a word that repeats the one before is a single symbol. Every task
counts the four-symbol sequences of its trusted texts, Spark
sums the counts in shards, and each language's counts give an interpolated
model with modified Kneser-Ney smoothing. A model has 32 ** 4 probabilities
whatever the corpus, so scoring looks them up in place; it tells
layouts and repeats, but not one letter beyond ASCII from another. The model of
word pieces, which grows with the text, tells those. A document is
rejected when a score lies above a high quantile of its language's trusted
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.common import byte_slices, kept, possible_members, read_table
from tillroll.llm.text_bytes import joined, word_hashes
from tillroll.llm.word_model import (TOXIC, TRUSTED, PieceModel, ToxicWords, discounts, head_scores, rest_scores,
                                     suspects)
from tillroll.session import work_dir

SYMBOLS = 32
ORDER = 4
SIZE = SYMBOLS ** ORDER
REPEAT = 31
PAD = "   "
POOLED = "*"
MAX_MODELS = 32
TRUSTED_QUANTILE = 0.995
SLACK = 1.1
LEAST_TRUSTED = 200
LENGTH_BANDS = (100, 400, 1600)


def _symbol_table() -> np.ndarray:
    table = np.full(256, 30, np.uint8)
    table[[32, *range(9, 14)]] = 0
    table[97:123] = table[65:91] = np.arange(1, 27)
    table[48:58] = 27
    table[128:] = 28
    table[[ord(c) for c in ".,;:'-()?\""]] = 29
    return table


SYMBOL_OF = _symbol_table()


def symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of every byte of some joined texts, and which bytes count.

    A word that repeats the one before counts as one symbol of its own, without
    the space between, so that long runs of a word are as odd as they look.
    """
    found = SYMBOL_OF[data]
    upper = (data >= 65) & (data <= 90)
    found[1:][upper[1:] & upper[:-1]] = 30
    start, hashes, text = word_hashes(data, bounds)
    again = np.nonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))[0]
    change = np.zeros(len(data) + 1, np.int8)
    change[start[again + 1] + 1] += 1
    ends = np.append(start[2:], len(data))[again]
    change[np.minimum(ends, bounds[text[again] + 1])] -= 1
    counts = np.cumsum(change[:-1]) == 0
    repeated = start[again + 1]
    found[repeated], counts[repeated] = REPEAT, True
    return found, counts


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the symbol sequences of padded texts, one for each symbol, and each text's bounds."""
    data, bounds = joined(texts)
    one, counts = symbols(data, bounds)
    bounds = np.concatenate([[0], np.cumsum(counts)])[bounds]
    one = one[counts].astype(np.int32)
    codes = one[3:] | one[2:-1] << 5 | one[1:-2] << 10 | one[:-3] << 15
    inside = np.ones(len(codes), bool)
    for back in range(1, ORDER):
        inside[bounds[1:-1] - back] = False
    return codes[inside], bounds - np.arange(len(bounds)) * (ORDER - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for part in byte_slices(batches, "text"):
        codes, bounds = grams(part.column("text"))
        langs = part.column("lang").to_pylist()
        for lang in set(langs):
            own = np.repeat([x == lang for x in langs], np.diff(bounds))
            if lang not in counts:
                counts[lang] = np.zeros(SIZE, np.int64)
            counts[lang] += np.bincount(codes[own], minlength=SIZE)
    for lang, each in counts.items():
        seen = np.nonzero(each)[0]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()),
                                          pa.array(seen, pa.int32()), pa.array(each[seen])],
                                         names=["lang", "gram", "n"])


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Interpolated modified Kneser-Ney probabilities for dense n-gram counts.

    ``counts`` has one axis per position; the result gives the last symbol's
    probability after the others.
    """
    raw = [counts]
    while raw[0].ndim > 1:
        raw.insert(0, raw[0].sum(axis=0))
    lower = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for order, own in enumerate(raw, 1):
        if order < len(raw):
            own = (raw[order] > 0).sum(axis=0)   # in how many contexts the sequence occurs
        taken = discounts([(own == k).sum() for k in range(1, 5)])[np.minimum(own, 3)]
        total = own.sum(axis=-1, keepdims=True)
        spare = np.where(total > 0, taken.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1)
        lower = (own - taken) / np.maximum(total, 1) + spare * lower
    return lower


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    counts = np.zeros(SIZE, np.int64)
    counts[rows.gram] = rows.n
    logs = np.log(smoothed(counts.reshape((SYMBOLS,) * ORDER))).astype(np.float32)
    return pd.DataFrame({"lang": rows.lang[:1], "n": counts.sum(), "logs": [logs.tobytes()]})


def fit_models(trusted: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Log probabilities by language, learned from all trusted texts.

    The MAX_MODELS languages with most text get a model; ``*`` is for all text
    together. The result holds at most 33 models of 4 MB.
    """
    counts = (trusted.select(F.concat(F.lit(PAD), F.coalesce(F.col(text), F.lit(""))).alias("text"),
                             F.coalesce(F.col(lang), F.lit(POOLED)).alias("lang"))
              .mapInArrow(_count, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = kept(counts)
    largest = [r.lang for r in counts.where(F.col("lang") != POOLED).groupBy("lang")
               .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_MODELS).collect()]
    pooled = counts.groupBy("gram").agg(F.sum("n").alias("n")).withColumn("lang", F.lit(POOLED))
    models = (counts.where(F.col("lang").isin(largest)).unionByName(pooled)
              .groupBy("lang").applyInPandas(_fit, "lang string, n long, logs binary"))
    return {r.lang: np.frombuffer(r.logs, np.float32) for r in models.collect()}


def scored(docs: DataFrame, models: dict[str, np.ndarray], pieces: PieceModel, toxic: ToxicWords) -> DataFrame:
    """All scores of every row of ``docs`` (doc_id, text, lang, role).

    ``perplexity`` is by the model of the text's language, ``pooled`` by the
    model for all text, which also serves languages without a model; ``pieces``
    is the perplexity of its word pieces and ``toxicity`` that of its worst word.
    Without text, or without any model, the first three are null.
    """
    spark = docs.sparkSession
    names = sorted(models)
    tables = spark.sparkContext.broadcast(
        (np.concatenate([models[n] for n in names]) if names else np.zeros(0, np.float32),
         pieces.tables(), toxic.seen))
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("role", T.LongType()),
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("lang", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in ("n_symbols", "n_pieces")],
        *[T.StructField(c, T.DoubleType()) for c in ("perplexity", "pooled", "head_logs")],
        *[T.StructField(c, T.LongType()) for c in ("piece", "before", "times", "word")]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: i for i, name in enumerate(names)}
        types = to_arrow_schema(schema)
        logs_of, piece_model, seen = tables.value

        def batch(**columns) -> pa.RecordBatch:
            size = len(columns["row"])
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if isinstance(columns.get(f.name), np.ndarray)
                 else columns.get(f.name, pa.nulls(size, f.type)) for f in types], schema=types)

        for part in byte_slices(batches, "text"):
            codes, bounds = grams(part.column("text"))
            sizes = np.diff(bounds)
            unknown = (sizes == 0) | (not names)

            def perplexity(model: np.ndarray) -> pa.Array:
                logs = logs_of[codes + np.repeat(model * SIZE, sizes)]
                total = np.concatenate([[0], np.cumsum(logs, dtype=np.float64)])
                mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(sizes, 1)
                return pa.array(np.exp(-mean), mask=unknown)

            own = every = pa.nulls(len(sizes), pa.float64())
            if names:
                own = perplexity(np.array([place.get(x, place[POOLED]) for x in part.column("lang").to_pylist()]))
                every = perplexity(np.full(len(sizes), place[POOLED]))
            row, role = (part.column(c).to_numpy(zero_copy_only=False) for c in ("row", "role"))
            n_pieces, logs, (text, piece, before, times) = head_scores(piece_model, part.column("text"), role)
            yield batch(row=row, role=role, doc_id=part.column("doc_id"), lang=part.column("lang"),
                        n_symbols=sizes, n_pieces=n_pieces.astype(np.int64), perplexity=own, pooled=every,
                        head_logs=logs)
            yield batch(row=row[text], role=role[text], piece=piece, before=before, times=times)
            text, word = suspects(seen, part.column("text"))
            yield batch(row=row[text], role=role[text], word=word)

    path = work_dir(spark, "scores")
    (docs.select("doc_id", "lang", "role", F.monotonically_increasing_id().alias("row"),
                 F.concat(F.lit(PAD), F.coalesce("text", F.lit(""))).alias("text"))
     .mapInArrow(score, schema).write.parquet(path))
    rows = spark.read.schema(schema).parquet(path)
    rest = rest_scores(pieces, rows.where("piece is not null").select("row", "role", "piece", "before", "times"))
    worst = toxic.worst(rows.where("word is not null").select("row", "role", "word"))
    logs = F.col("head_logs") + F.coalesce("rest_logs", F.lit(0.0))
    return (rows.where("n_symbols is not null").join(rest, "row", "left").join(worst, "row", "left")
            .select("doc_id", "lang", "role", "n_symbols", "perplexity", "pooled",
                    F.when((F.col("n_pieces") > 0) & F.col("perplexity").isNotNull(),
                           F.exp(-logs / F.col("n_pieces"))).alias("pieces"),
                    F.coalesce("toxicity", F.lit(0.0)).alias("toxicity")))


def with_roles(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` that may be labelled, and the rest, with a column ``role``.

    Trusted documents are those labelled with quality 1 and not toxic. The role
    of all that are neither trusted nor toxic is 0.
    """
    toxic = F.coalesce("toxic", F.lit(0)) == 1
    roles = (labels.where(toxic | (F.col("quality") == 1)).groupBy("doc_id")
             .agg(F.min(F.when(toxic, TOXIC).otherwise(TRUSTED)).cast("long").alias("role")))
    names = roles.select("doc_id")
    return (possible_members(docs, "doc_id", names).join(roles, "doc_id", "left").fillna(0, ["role"]),
            possible_members(docs, "doc_id", names, others=True).withColumn("role", F.lit(0).cast("long")))


def rated(docs: DataFrame, labels: DataFrame, quantile: float = TRUSTED_QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for every document.

    A document is kept when its perplexity, that of its word pieces, and the
    toxicity of its worst word are all within their thresholds: the
    given quantile among trusted documents of the same language and a like
    length (short texts vary more), times a small slack. With fewer than
    LEAST_TRUSTED of those, all trusted documents of the language count, and
    then those of all languages, with perplexities by the model for all text.
    Documents without text are rejected; without any trusted document the
    others are kept. A null language is a language of its own. ``docs`` needs
    doc_id, text and lang.
    """
    some, others = with_roles(docs.select("doc_id", "text", "lang"), labels)
    path = work_dir(docs.sparkSession, "labelled")   # read by every count and for the scores
    some.write.parquet(path)
    some = docs.sparkSession.read.parquet(path)
    labelled = some.where(F.col("role") != 0)
    trusted = labelled.where(F.col("role") == TRUSTED)
    scores = scored(some.unionByName(others), fit_models(trusted), PieceModel(trusted), ToxicWords(labelled))
    band = sum([(F.col("n_symbols") >= n).cast("int") for n in LENGTH_BANDS], F.lit(0))
    lang = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    scores = kept(scores.withColumn("_groups", F.array(F.concat(band.cast("string"), lang), lang, F.lit(POOLED))))
    measures = ["perplexity", "pooled", "pieces", "toxicity"]
    limits = (scores.where((F.col("role") == TRUSTED) & F.col("perplexity").isNotNull())
              .select(F.posexplode("_groups").alias("_level", "_group"), *measures)
              .groupBy("_level", "_group").agg(F.count("*").alias("_n"), F.struct(
                  "_level", *[(F.percentile_approx(c, quantile, 10_000) * SLACK).alias(c) for c in measures]
              ).alias("_limit")).where((F.col("_n") >= LEAST_TRUSTED) | (F.col("_level") == 2)))
    limits = kept(limits)
    for level in range(3):
        own = limits.where(F.col("_level") == level).select(F.col("_group").alias(f"_g{level}"),
                                                            F.col("_limit").alias(f"_limit{level}"))
        scores = scores.join(F.broadcast(own), F.col("_groups")[level] == F.col(f"_g{level}"), "left")
    scores = scores.withColumn("_limit", F.coalesce("_limit0", "_limit1", "_limit2"))
    pooled = F.col("_limit._level") == 2
    scores = (scores.withColumn("perplexity", F.when(pooled, F.col("pooled")).otherwise(F.col("perplexity")))
              .withColumn("threshold", F.when(pooled, F.col("_limit.pooled")).otherwise(F.col("_limit.perplexity"))))
    within = F.col("perplexity") <= F.col("threshold")
    for name in ("pieces", "toxicity"):
        within &= F.coalesce(F.col(name) <= F.col(f"_limit.{name}"), F.lit(True))
    has_text = F.col("n_symbols") > 0
    return scores.select("doc_id", "lang", "perplexity", "threshold",
                         (has_text & (F.col("_limit").isNull() | F.coalesce(within, F.lit(False)))).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of all documents, against those labelled as good."""
    return rated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
