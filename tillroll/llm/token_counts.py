"""Token counts of whole texts, for budgets and length limits.

Arrow batches are cut into slices of equal size in bytes. Every text of a
slice is split at white space, where no token of the vocabulary can span the
cut, so a text of any length costs the memory of its fragments only. The
slice's new fragments go to the tokenizer in one batch, which returns lengths;
a text's count is the sum over its fragments.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.bpe import MEMO_ENTRIES, vocabulary
from tillroll.llm.common import byte_slices, read_table, tokenizer_path

SEQUENCE_LIMIT = 2048


def _fragment_counts(texts: list[str], path: str, known: dict[str, int]) -> list[int]:
    """Counts for texts by a vocabulary file of the tokenizers library."""
    vocab = vocabulary(path)
    if len(known) > MEMO_ENTRIES:
        known.clear()
    split = [vocab.fragments(text) for text in texts]
    new = list(set().union(*split) - known.keys())
    for start in range(0, len(new), 20_000):
        part = new[start:start + 20_000]
        encoded = vocab.library.encode_batch_fast(part, add_special_tokens=False)
        known.update(zip(part, map(len, encoded)))
    return [sum(map(known.__getitem__, fragments)) for fragments in split]


def _counter(path: str):
    """A function from texts to token counts for a tokenizer file."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    known: dict[str, int] = {}
    return lambda texts: _fragment_counts(texts, path, known)


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 limit: int = SEQUENCE_LIMIT) -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row.

    Counts leave out begin, end and other added tokens. A null text counts as
    empty: 0 bytes and 0 tokens. A null or repeated key is kept as it is, an
    empty table gives an empty result, and other columns are not looked at.
    ``tokenizer`` is a .json file of the tokenizers library or a .model file
    of sentencepiece (whose texts are encoded whole).
    """
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _counter(tokenizer)
        for part in byte_slices(batches, "text"):
            texts = part.column("text")
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(lengths(texts.to_pylist()), pa.int64())], names=schema.names)

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return (rows.mapInArrow(count, schema)
            .select(F.col("key").alias(key), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, by the vocabulary with word ends."""
    return token_counts(read_table(spark, tables_dir, "documents"),
                        tokenizer_path("word_bpe_49k.json"))
