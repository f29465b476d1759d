"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and returns documents with the
same columns; the last returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import kept, read_table, tokenizer_path, without_members
from tillroll.llm.near_documents import near_documents
from tillroll.llm.packing import packed_documents
from tillroll.llm.quality import rated
from tillroll.llm.repeated_passages import without_repeats
from tillroll.llm.secrets import redacted, with_secrets
from tillroll.session import work_dir


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought up to date."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def _without_half_characters(text: Column) -> Column:
    """Drop bytes that are no whole character, but keep each "�" that the text itself holds."""
    marks = [("\0", "\0a"), ("�", "\0b")]
    for mark, escaped in marks:
        text = F.replace(text, F.lit(mark), F.lit(escaped))
    text = F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit(""))
    for mark, escaped in reversed(marks):
        text = F.replace(text, F.lit(escaped), F.lit(mark))
    return text


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones of their language."""
    verdicts = rated(docs, read_table(spark, tables_dir, "labels"))
    return without_members(docs, "doc_id", verdicts.where(~F.col("kept")).select("doc_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near copies, that with the smallest id.

    Ids may be missing or shared by several texts, so rows are told apart by a
    number of their own. It is written down, as it may differ when computed again.
    """
    path = work_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = kept(near_documents(rows, "_row").select("_row", "component_id")
                  .join(rows.select("_row", "doc_id"), "_row"))
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first"))
    copies = groups.join(first.select("_first._row"), "_row", "left_anti").select("_row")
    return without_members(rows, "_row", copies).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every passage of 200 bytes or more that occurs elsewhere; half-cut characters go too."""
    cut = without_repeats(docs)
    rest = _without_half_characters(F.col("kept_bytes").cast("string"))
    return _with_text(cut.withColumn("text", F.when(F.col("n_removed") > 0, rest)
                                     .otherwise(F.col("text"))), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials and keys in the texts by a mark."""
    found = with_secrets(docs, name="_secrets")
    return _with_text(found.withColumn("text", redacted("text", "_secrets")), docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packed_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate documents", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("secret scan", without_secrets),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = work_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
