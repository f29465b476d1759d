"""Document operators against brute force on small odd tables."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from odd_rows import odd_docs, odd_texts
from tillroll.llm.components import components
from tillroll.llm.fingerprints import fingerprint, likeness
from tillroll.llm.language import predict, train
from tillroll.llm.near_documents import near_documents
from tillroll.llm.near_vectors import block_pairs, link_near
from tillroll.llm.quality import rated, smoothed
from tillroll.llm.repeated_passages import without_repeats
from tillroll.llm.secrets import redacted, secret_spans, with_secrets


def roots(ids, links):
    """The smallest id that links reach, by repeated passes."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text):
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_documents_equal_all_pairs(odd_docs, odd_texts):
    sets = [shingles(t) for t in odd_texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = near_documents(odd_docs).collect()
    assert {r.doc_id: r.component_id for r in found} == roots(range(len(sets)), links)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}
    assert near_documents(odd_docs.limit(0)).count() == 0


def test_repeated_passages_equal_all_strings(odd_docs, odd_texts):
    texts = [(t or "").encode() for t in odd_texts]
    seen = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 199):
            seen.setdefault(text[at:at + 200], []).append((i, at))
    covered = [set() for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, at in places:
                covered[i].update(range(at, at + 200))
    found = {r.doc_id: r for r in without_repeats(odd_docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].kept_bytes == bytes(b for at, b in enumerate(text) if at not in covered[i])
        assert found[i].n_removed == len(covered[i])
        assert found[i].n_spans == sum(at - 1 not in covered[i] for at in covered[i])
    assert without_repeats(odd_docs.limit(0)).count() == 0


def test_secrets_are_found_once_and_replaced(spark, tmp_path):
    # The credentials are made up for the test.
    key = "AKIA" + "Z9" * 9
    texts = ["Password = 'abc-123' and " + key, "é token: short=1 tiny; secret:abc", None, "",
             "api_key=" + "0af3" * 8, "https://me:hidden@host/x", "api_key=" + "0af3" * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    ledger = str(tmp_path / "ledger")
    rows = {r.id: r for r in with_secrets(docs, ledger).withColumn(
        "clean", redacted("text", "secrets")).collect()}
    assert [tuple(s) for s in rows[0].secrets] == [("assign", 0, 19), ("access", 25, 47)]
    assert [tuple(s) for s in rows[1].secrets] == [("assign", 2, 16)]
    assert rows[2].secrets == rows[3].secrets == [] and rows[2].clean is None
    assert rows[4].secrets == rows[6].secrets and [s.kind for s in rows[4].secrets] == ["assign", "hex"]
    assert rows[4].clean == "[secret]" and rows[5].clean == "https://[secret]@host/x"
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({t or "" for t in texts})
    more = docs.unionByName(spark.createDataFrame([(9, "token=abcdefgh")], docs.schema))
    assert with_secrets(more, ledger).where("size(secrets) > 0").count() == 6
    assert spark.read.parquet(ledger).count() == scanned + 1   # only the new text was scanned
    assert secret_spans("PASSWD:x=y") == []


def test_private_keys_are_covered_whole():
    # The keys are made up for the test.
    lines = ["MIIEow" + "Ab3/" * 14 + "+9"] * 3 + ["Zz09+/Q="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D4E5F6071", ""]
    keys = ["\n".join([begin, *lines, end]), "\n".join([begin, *headers, *lines, end]),
            "\\n".join([begin, *lines, end]), "\n".join([begin, *lines]), "\\n".join([begin, *lines]),
            "\r\n".join([begin, *headers, *lines]), begin]
    for key in keys:
        for after in ("", "\nThe text goes on here.", f"\nAnd one more:\n{keys[0]}"):
            spans = [s[1:] for s in secret_spans(f"é {key}{after}") if s[0] == "private_key"]
            assert spans[0] == (2, 2 + len(key)) and len(spans) == 1 + after.count(begin)


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 8))
    vectors = [*(base + 0), *(base[:25] + rng.normal(scale=0.08, size=(25, 8))), base[3], base[3] * 4]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "a")
            for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, part string")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    expected = roots(range(len(rows)), np.argwhere(near).tolist())
    for r in link_near(table).collect():
        assert r.n_links == (near[r.vec_id].sum() if r.vec_id < len(vectors) else 0)
        assert (r.component_id, r.kept) == (expected[r.vec_id], expected[r.vec_id] == r.vec_id)
    assert link_near(table.limit(0)).count() == 0


def test_pairs_of_vector_blocks_need_no_shuffle(spark):
    boxes = [(0, 0, 0.0, 0.1), (0, 1, 0.2, 0.3), (1, 0, 5.0, 5.1), (1, 1, 0.35, 5.0)]
    blocks = spark.createDataFrame([(p, n, [low] * 6, [high] * 6) for p, n, low, high in boxes],
                                   "part int, place int, low array<double>, high array<double>")
    pairs = block_pairs(blocks, 0.1)
    assert sorted(tuple(r) for r in pairs.select("part", "place", "part_b", "place_b").collect()) == [
        (0, 0, 0, 0), (0, 0, 0, 1), (0, 1, 0, 1), (0, 1, 1, 1), (1, 0, 1, 0), (1, 0, 1, 1), (1, 1, 1, 1)]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    found = {r.node: r.root for r in components(
        spark.createDataFrame(links, "a long, b long").repartition(5)).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)}


def test_fingerprints_estimate_weighted_likeness(spark, odd_docs):
    rows = odd_docs.select("doc_id", fingerprint("text").alias("f")).collect()
    marks = {r.doc_id: r.f for r in rows}
    assert marks[0] == marks[1] == marks[2] == "" and marks[5] == marks[6]
    pairs = spark.createDataFrame([(marks[5], marks[7]), (marks[5], marks[9]), ("", ""), ("", marks[5]),
                                   (None, "")], "a string, b string")
    near = [r[0] for r in pairs.select(likeness("a", "b")).collect()]
    assert near[0] > 0.7 and near[1] < 0.1 and near[2:] == [1.0, 0.0, None]


def test_probabilities_sum_to_one():
    counts = np.random.default_rng(1).poisson(0.7, (6, 6, 6))
    counts[2] = 0
    chances = smoothed(counts)
    assert np.allclose(chances.sum(axis=-1), 1) and (chances > 0).all()


def test_quality_rejects_what_trusted_text_is_not(spark, odd_docs):
    good = [(i, f"the {w} walks to a small town and the {v} reads in the garden.", "en", 1)
            for i, (w, v) in enumerate((a, b) for a in ("man", "dog", "cat", "girl") for b in ("boy", "bird"))]
    rows = [*good, (100, "%%$ XQZ## ZZZ!! @@@ 0x0x0x ^^^^ ~~ QQQ", "en", 0), (101, None, "en", 1),
            (102, good[3][1], "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    labels = docs.select("doc_id", "quality", F.lit(None).cast("int").alias("toxic"))
    kept = {r.doc_id: r.kept for r in rated(docs.drop("quality"), labels).collect()}
    assert not kept[100] and not kept[101] and kept[102] and all(kept[i] for i in range(8))
    assert rated(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert rated(odd_docs.limit(0), labels).count() == 0


def test_language_of_held_out_texts(spark, odd_docs):
    words = {"en": "the of and with this that from have", "de": "der und nicht mit eine auch sich werden",
             "fr": "les des une dans pour avec est que", "es": "los una que con para por como del"}
    rows = [(n * 100 + i, " ".join(w.split()[(i * k) % 8] for k in range(1, 30)), lang)
            for n, (lang, w) in enumerate(words.items()) for i in range(1, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    langs, machines = train(docs.where("doc_id % 4 > 0"))
    found = predict(docs, langs, machines).join(docs, "doc_id")
    assert langs == sorted(words) and found.where("lang_pred = lang").count() > 0.97 * len(rows)
    odd = {r.doc_id: r for r in predict(odd_docs, langs, machines).collect()}
    assert (odd[0].lang_pred, odd[1].lang_pred, odd[0].score) == ("und", "und", 0.0)
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in predict(odd_docs, *train(docs.limit(0))).collect()} == {"und"}


def test_arrow_slices_keep_all_rows():
    from tillroll.llm.common import byte_slices

    batch = pa.RecordBatch.from_pydict({"text": ["a" * n for n in (5, 50, 1, 1, 0)] + [None]})
    parts = list(byte_slices(iter([batch]), "text", 10))
    assert [p.num_rows for p in parts] == [1, 1, 4]
