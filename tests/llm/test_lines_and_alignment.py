"""Recurring lines, aligned tokens and whitening against brute force on small odd tables."""

import re
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from odd_rows import odd_docs, odd_texts
from tillroll.llm.common import tokenizer_path
from tillroll.llm.perfect_index import PerfectIndex
from tillroll.llm.repeated_lines import without_repeated_lines
from tillroll.llm.token_alignment import (BLOCK_DOCS, aligned_tokens, link_scores, pack_documents,
                                          pair_postings, unpack_documents)
from tillroll.llm.whitening import cross_products, whitened


def test_perfect_index_finds_its_digests_only():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    inside, outside = words[:3000], words[3000:]
    index = PerfectIndex(**PerfectIndex.compiled(inside, np.arange(1, 3001), np.arange(3000) - 7))
    counts, owners = index.find(inside)
    assert (counts == np.arange(1, 3001)).all() and (owners == np.arange(3000) - 7).all()
    assert not index.find(outside)[0].any()
    empty = PerfectIndex(**PerfectIndex.compiled(inside[:0], np.arange(0), np.arange(0)))
    assert not empty.find(inside)[0].any()


def test_shared_lines_stay_in_the_last_document(spark):
    notice, menu = "All rights reserved, every one.", "home | about | contact us"
    texts = {1: f"{notice}\nfirst text\n\n", 2: f"  {notice.upper()}\t\n{notice}\nsecond", 3: notice,
             4: f"{menu}\nshort\n{menu}", 5: f"{menu}\nshort", 6: None, 7: "", 8: "short\n" + "é" * 20,
             9: "É" * 20 + "\n" + "é" * 20, None: f"{menu}\n" + "é" * 20, 11: "\n"}
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in texts.items()],
                                 "doc_id long, text string, line string, _doc long").repartition(3)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})].add(i or 0)
    found = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)}) for line in lines]
        kept = [line for line, key in zip(lines, keys)
                if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == (i or 0)]
        assert (found[i].n_lines, found[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert found[i].kept_text == "\n".join(kept)
    assert [found[i].n_dropped for i in (1, 2, 3, 4, 5, None)] == [1, 2, 0, 2, 0, 2]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_bitmaps_return_their_documents():
    for docs in ([], [5], range(0, BLOCK_DOCS, 3), range(BLOCK_DOCS)):
        assert unpack_documents(pack_documents(np.array(docs, "<u2"))).tolist() == list(docs)


def test_aligned_tokens_equal_overlapping_ranges(odd_docs, odd_texts):
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    rows = aligned_tokens(odd_docs, *files, key="row").cache()
    scores = {r.row: r for r in link_scores(pair_postings(rows, "row").cache()).collect()}
    links, held = {}, Counter()
    for r in rows.collect():
        text = odd_texts[r.row]
        if not text or len(text) > 3000:
            pairs = [tuple(p) for p in np.frombuffer(r.links, "<u2").reshape(-1, 2).tolist()]
            assert bool(pairs) == bool(text)
        else:
            a = first.encode(" " + text, add_special_tokens=False)
            b = second.encode(text)
            lengths = [len(bytes([int(p[3:5], 16)])) if re.fullmatch("<0x..>", p) else len(p.replace("▁", " ").encode())
                       for p in map(second.id_to_piece, b)]
            ends_b = np.cumsum(lengths)
            ends_a = np.cumsum([len(t) for t in map(first.id_to_token, a.ids)])   # one character for each byte
            assert ends_a[-1] == ends_b[-1] == len((" " + text).encode())
            pairs = [(i, j) for i, e, s in zip(a.ids, ends_a, [0, *ends_a])
                     for j, f, t in zip(b, ends_b, [0, *ends_b]) if s < f and t < e]
            assert np.frombuffer(r.links, "<u2").reshape(-1, 2).tolist() == [list(p) for p in pairs]
            groups = [[[int(i) for i in side.split(",")] for side in g.split("|")] for g in r.groups.split(";")]
            assert [i for g in groups for i in g[0]] == a.ids and [i for g in groups for i in g[1]] == b
            assert len(groups) == r.n_groups == len(set(ends_a) & set(ends_b))
            assert (r.n_a, r.n_b, r.n_links) == (len(a.ids), len(b), len(pairs))
        links[r.row] = pairs
        held.update(set(pairs))
    best = defaultdict(int)
    for (i, _), count in held.items():
        best[i] = max(best[i], count)
    assert scores.keys() == {row for row, pairs in links.items() if pairs}
    for row, score in scores.items():
        assert score.count_sum == sum(held[p] for p in links[row])
        assert score.n_best == sum(held[p] == best[p[0]] for p in links[row])
    assert aligned_tokens(odd_docs.limit(0), *files).count() == 0


def test_products_are_exact():
    rows = np.random.default_rng(2).integers(0, 1000, (777, 5))
    assert (cross_products(rows) == rows.T @ rows).all()
    huge = np.array([[1 << 45, 3], [(1 << 45) + 1, 5]])
    assert (cross_products(huge) == huge.astype(object).T @ huge.astype(object)).all()


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(3).normal(size=(60, 4)) @ np.diag([3, 2, 1, 0.5])
    vectors = [*draw.tolist(), draw[0].tolist(), None, [], [1.0, None, 2.0, 3.0], [float("nan")] * 4,
               [float("inf")] * 4, [1e30] * 4, [1.0, 2.0], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n int")
    found = {r.vec_id: r for r in whitened(rows.repartition(3), components=3).collect()}
    assert found.keys() == {*range(61), len(vectors) - 1, len(vectors) - 2}
    whole = np.floor(draw * 64).astype(int)
    sums = whole.sum(axis=0)
    values = np.array([[p.whitened for p in found[i].parts] for i in range(60)])
    assert np.allclose(np.cov(values.T, bias=True), np.eye(3)) and np.allclose(values.mean(axis=0), 0)
    assert found[60].parts == found[0].parts and {r.n for r in found.values()} == {60, 1}
    assert [int(found[i].deviation) for i in range(60)] == ((60 * whole - sums) ** 2).sum(axis=1).tolist()
    spread = np.sort(np.linalg.eigvalsh(np.cov(whole.T, bias=True)))[::-1]
    assert np.allclose([p.explained for p in found[0].parts], (spread / spread.sum())[:3])
    assert all(p.whitened is None and p.explained == 0 for p in found[len(vectors) - 1].parts)
    assert whitened(rows.limit(0)).count() == 0
