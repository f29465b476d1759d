"""Secret scanning with a ledger of scanned texts.

Each version of each file is addressed by the hash of its content. A ledger
table records which (content, rule version) pairs were scanned and what was
found; a run scans only content that the ledger lacks, once however many paths
hold it, and joins the findings back to every path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import byte_slices, possible_members, read_table
from tillroll.session import work_dir

RULES_VERSION = 2
MARK = "[secret]"
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "web_token", "url_login")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Between the pieces of a key: white space, quotes, and line breaks written as \n or \r.
GAP = r"(?:\s|[\"',>|]|\\+[nrt])*+"
# A key runs to its END line, or where that is missing over its headers and lines of base64.
PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----BEGIN ))*?-----END [A-Z ]{0,40}PRIVATE KEY-----"
    rf"|(?:{GAP}[A-Za-z][A-Za-z0-9-]{{1,40}}:\x20[^\r\n\\]*+)*(?:{GAP}[A-Za-z0-9+/=]{{24,}})+"
    rf"(?:{GAP}[A-Za-z0-9+/=]{{1,23}}(?=\s*(?:[\r\n\"'\\]|\Z)))?)?")
WEB_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
URL_LOGIN = re.compile(r"(?<=://)[^\s:/@]{1,100}:[^\s:/@]{3,100}(?=@)")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; code points, end exclusive."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    for sign, kind, rule in (("-----BEGIN ", 3, PRIVATE_KEY), ("eyJ", 4, WEB_TOKEN),
                             ("://", 5, URL_LOGIN)):
        if sign in text:
            found += [(m.start(), kind, m.end()) for m in rule.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in byte_slices(batches, "_text"):
        spans = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text)]
                 for text in part.column("_text").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("_blob"), pa.array(spans, SPAN_ARROW)],
                                         names=["_blob", "_spans"])


def scan_new(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Scan the texts that ``ledger`` lacks, add them to it, and return all its findings.

    ``ledger`` is the folder of a Parquet table on shared storage; a run on a
    missing or empty folder begins it. Returns ``_blob`` and ``_spans``.
    """
    spark = docs.sparkSession
    schema = f"_blob binary, _spans {SPANS_TYPE}, _rules int"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    new = docs.select(_blob(text).alias("_blob"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    if files.exists(folder):
        known = spark.read.schema(schema).parquet(ledger).where(F.col("_rules") == RULES_VERSION)
        new = new.join(known.select("_blob"), "_blob", "left_anti")
    once = new.groupBy("_blob").agg(F.first("_text").alias("_text"))
    (once.mapInArrow(_scan, f"_blob binary, _spans {SPANS_TYPE}")
     .withColumn("_rules", F.lit(RULES_VERSION)).write.mode("append").parquet(ledger))
    return (spark.read.schema(schema).parquet(ledger)
            .where(F.col("_rules") == RULES_VERSION).select("_blob", "_spans"))


def _blob(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def with_secrets(docs: DataFrame, ledger: str | None = None, text: str = "text",
                 name: str = "secrets") -> DataFrame:
    """``docs`` with the secrets in each row's text as an array column ``name``.

    Spans are ordered by start and then kind, in code points, end exclusive. A
    null text holds none. Every row is kept, repeated ones and null keys too;
    a column already called ``name`` is replaced. Without ``ledger`` the run
    keeps its own, under the shared folder.
    """
    found = scan_new(docs, ledger or work_dir(docs.sparkSession, "secret-ledger"), text)
    found = found.where(F.size("_spans") > 0)
    rest = [c for c in docs.columns if c != name]
    rows, nothing = docs.select(*rest, _blob(text).alias("_blob")), F.array().cast(SPANS_TYPE)
    clean = possible_members(rows, "_blob", found.select("_blob"), others=True)
    unsure = possible_members(rows, "_blob", found.select("_blob")).join(found, "_blob", "left")
    return clean.select(*rest, nothing.alias(name)).unionByName(
        unsure.select(*rest, F.coalesce("_spans", nothing).alias(name)))


def redacted(text: str, spans: str) -> Column:
    """Column: ``text`` with ``[secret]`` in place of each run of overlapping ``spans``."""
    def step(done: Column, span: Column) -> Column:
        gap = span.start - done.at
        before = F.when(gap >= 0, F.concat(F.substring(text, done.at + 1, gap), F.lit(MARK)))
        return F.struct(F.concat(done.text, F.coalesce(before, F.lit(""))).alias("text"),
                        F.greatest(done.at, span.end).alias("at"))

    begun = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.when(F.size(spans) > 0, F.aggregate(
        spans, begun, step, lambda done: F.concat(done.text, F.substring(
            text, done.at + 1, F.length(text))))).otherwise(F.col(text))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document."""
    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
                            ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    docs = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    return docs.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                       F.sha2(told(base), 256).alias("base_sha256"),
                       told(F.col("secrets")).alias("spans"))
