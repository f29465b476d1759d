"""Token counts, round trips and packing, against the tokenizer library."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from odd_rows import odd_docs, odd_texts
from tillroll.llm.common import tokenizer_path
from tillroll.llm.lexicon import Automaton, encode_decode
from tillroll.llm.packing import bin_plan, packed_documents
from tillroll.llm.token_counts import token_counts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_and_round_trip_equal_the_library(odd_docs, odd_texts, name):
    path = tokenizer_path(name)
    library = Tokenizer.from_file(path)
    counts = {r.doc_id: r for r in token_counts(odd_docs, path, limit=100).collect()}
    coded = {r.doc_id: r for r in encode_decode(odd_docs, path, lexicon_words=50).collect()}
    assert len(counts) == len(coded) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (counts[i].n_tokens, counts[i].n_bytes) == (len(ids), len((text or "").encode()))
        assert counts[i].over_limit == (len(ids) > 100)
        assert np.frombuffer(coded[i].ids, "<u4").tolist() == ids
        assert coded[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_counts_by_sentencepiece(odd_docs, odd_texts):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r.n_tokens for r in token_counts(odd_docs, path).collect()}
    assert found == {i: len(model.encode(t or "")) for i, t in enumerate(odd_texts)}


def test_automaton_numbers_its_words_only():
    words = {w.encode(): w.encode()[::-1] for w in ("a", "bat", "bats", "cat", "cats", "é")}
    automaton = Automaton(Automaton.compiled(words))
    asked = [*words, b"", b"ba", b"batss", b"x" * 99]
    numbers = automaton.numbers(asked)
    assert [automaton.packed_ids(n) for n in numbers[:6]] == list(words.values())
    assert (numbers[6:] == -1).all()
    assert len(automaton.final) < len("abatbatscatcats") - 4   # suffixes are shared


def test_sequences_hold_every_token_once(odd_docs, odd_texts):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = packed_documents(odd_docs, tokenizer_path("byte_bpe_50k.json")).collect()
    used, total = Counter(), Counter()
    for r in rows:
        ids = library.encode(odd_texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        part = np.array(ids[r.start:r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        used[r.doc_id] += r.length
        total[r.doc_id] = len(ids)
    assert used == total and len(total) == len(odd_texts)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for before, after in zip([(None, 0, 0), *places], places):
        assert after[1] == (before[1] + before[2] if before[0] == after[0] else 0)
        assert after[1] + after[2] <= 2048


def first_fit(lengths):
    """The number of bins that putting each length, longest first, into the first fit takes."""
    room = []
    for length in sorted(lengths, reverse=True):
        fit = next((i for i, free in enumerate(room) if free >= length), None)
        if fit is None:
            room.append(2048)
        room[-1 if fit is None else fit] -= length
    return len(room)


def test_bins_are_no_more_than_by_first_fit():
    draw = random.Random(3)
    counts = Counter(draw.randint(1, 2048) for _ in range(5000))
    plan = bin_plan(counts)
    used = Counter()
    for times, filling in plan:
        assert sum(n * c for n, c in filling.items()) <= 2048
        used.update({n: c * times for n, c in filling.items()})
    assert used == counts
    assert sum(t for t, _ in plan) <= first_fit(counts.elements())


def test_empty_tables(odd_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    none = odd_docs.limit(0)
    assert token_counts(none, path).count() == 0
    assert encode_decode(none, path).count() == 0
    assert packed_documents(none, path).count() == 0
