"""Language identification in two steps: the family first, then the language in it.

Each text is described by the share of its hashed three-byte sequences of
letters. Linear support vector machines tell pairs of families apart, and
further ones each pair of languages inside a family, where differences are
finer. Spark trains every pair in a task of its own, on a bounded sample of
labelled texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import byte_slices, read_table
from tillroll.llm.text_bytes import joined

SAMPLE_PER_LANGUAGE = 600
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS
SCALE = 20.0
EPOCHS = 30
COST = 0.3
UNKNOWN = "und"

# Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indic": "as bn gu hi mr ne or pa sd si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms tl",
    "sinitic": "zh",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def _letters() -> np.ndarray:
    table = np.full(256, 32, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


LETTERS = _letters()


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the letter sequences of some texts, and each text's bounds."""
    data, bounds = joined(texts)
    one = LETTERS[data].astype(np.uint32)
    codes = np.zeros(len(one), np.uint32)
    codes[2:] = one[:-2] << 16 | one[1:-1] << 8 | one[2:]
    for step in (0, 1):   # sequences do not cross from text to text
        first = bounds[:-1] + step
        codes[first[first < len(codes)]] = 0
    blank = (codes == 0) | ((codes & 0xFFFF) == 0x2020) | (codes >> 8 == 0x2020)
    numbers = (codes * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)
    numbers[blank] = FEATURES
    return numbers, bounds


def _machine(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent."""
    weights, dual = np.zeros(rows.shape[1]), np.zeros(len(rows))
    squares, order = np.maximum((rows ** 2).sum(axis=1), 1e-12), np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (rows[i] @ weights) - 1
            new = min(max(dual[i] - gradient / squares[i], 0), COST)
            if new != dual[i]:
                weights += (new - dual[i]) * signs[i] * rows[i]
                dual[i] = new
    return weights


def _train(sample: pd.DataFrame) -> pd.DataFrame:
    numbers, bounds = features(pa.array(sample.text, pa.string()))
    rows = np.array([np.bincount(numbers[a:b], minlength=FEATURES + 1)[:FEATURES]
                     for a, b in zip(bounds, bounds[1:])], float)
    rows *= SCALE / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    weights = _machine(rows, np.where(sample.is_left, 1.0, -1.0))
    return pd.DataFrame({"family": sample.family[:1], "a": sample.a[:1], "b": sample.b[:1],
                         "weights": [weights.tobytes()]})


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], dict]:
    """Learned languages and machines from rows with a text and a language.

    About ``per_language`` texts of each language, chosen by a hash of the key,
    are the sample. Returns all languages and {(family or '', a, b): weights}.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    langs = sorted(counts)
    if not langs:
        return [], {}
    families = {x: FAMILY_OF.get(x, x) for x in langs}
    pairs = [("", a, b) for a, b in combinations(sorted(set(families.values())), 2)]
    pairs += [(families[a], a, b) for a, b in combinations(langs, 2) if families[a] == families[b]]
    if not pairs:
        return langs, {}
    tasks = [(x, family, a, b, x == a or families[x] == a and not family)
             for x in langs for family, a, b in pairs
             if (x in (a, b) if family else families[x] in (a, b))]
    spark = docs.sparkSession
    share = F.create_map(*[F.lit(v) for x in langs for v in (x, per_language / counts[x])])
    sample = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    work = spark.createDataFrame(tasks, "lang string, family string, a string, b string,"
                                        " is_left boolean")
    machines = (sample.join(F.broadcast(work), "lang").groupBy("family", "a", "b")
                .applyInPandas(_train, "family string, a string, b string, weights binary"))
    return langs, {(r.family, r.a, r.b): np.frombuffer(r.weights) for r in machines.collect()}


def _decide(names: list[str], family: str, margins: dict, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The winner among names for each text, and how clearly it won (0 to 1)."""
    votes = np.zeros((size, len(names)))
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        if (family, a, b) in margins:
            chance = 1 / (1 + np.exp(-np.clip(2 * margins[family, a, b], -50, 50)))
            votes[:, i] += chance
            votes[:, j] += 1 - chance
    best = votes.argmax(axis=1)
    return best, votes.max(axis=1) / max(len(names) - 1, 1) if len(names) > 1 else np.ones(size)


def predict(docs: DataFrame, langs: list[str], machines: dict, key: str = "doc_id",
            text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned. Rows with null or repeated keys are kept.
    """
    families: dict[str, list[str]] = {}
    for lang in langs:
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    top = sorted(families)
    model = docs.sparkSession.sparkContext.broadcast(machines)
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            texts = part.column("text")
            numbers, bounds = features(texts)
            size = len(texts)
            totals = np.maximum(np.diff(np.concatenate([[0], np.cumsum(numbers < FEATURES)])[bounds]), 1)
            margins = {}
            for pair, weights in model.value.items():
                table = np.append(weights[:FEATURES], 0.0)
                sums = np.concatenate([[0], np.cumsum(table[numbers])])[bounds]
                margins[pair] = np.diff(sums) * SCALE / totals + weights[FEATURES]
            family, score = _decide(top, "", margins, size) if top else (np.zeros(size), np.zeros(size))
            found = np.full(size, UNKNOWN, object)
            for i, name in enumerate(top):
                own = family == i
                best, sure = _decide(families[name], name, margins, size)
                found[own] = np.array(families[name], object)[best[own]]
                score = np.where(own, score * sure, score)
            blank = [not langs or not any(map(str.isalpha, one)) for one in texts.to_pylist()]
            found[blank], score[blank] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found, pa.string()),
                                              pa.array(score)], names=schema.names)

    return (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("key", key))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from three quarters of them.

    ``held_out`` marks the quarter, by a checksum of the id, that is never
    learned from, so accuracy can be measured on it.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    langs, machines = train(docs.where(~held_out))
    return predict(docs, langs, machines).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                 "score")
