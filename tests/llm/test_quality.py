"""Which documents pass as good text when few or none of their kind are labelled."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.quality import rated
from tillroll.llm.word_model import PieceModel, piece_logs

# Invented sentences, also the ones that are deliberately garbled or rude.
PARTS = {"en": (["the old man", "a small dog", "our good friend", "the young girl"],
                ["walks slowly to", "looks back at", "comes home from", "waits all day near"],
                ["the green garden.", "that quiet town.", "a long river.", "the last house."]),
         "ru": (["старый добрый человек", "маленькая белая собака", "наш лучший друг"],
                ["медленно идёт через", "долго смотрит на", "снова видит"],
                ["зелёный летний сад.", "большой тихий город.", "старый каменный дом."])}


def text(lang, pick):
    return " ".join(pick.choice(part) for _ in range(8) for part in PARTS[lang])


@pytest.fixture(scope="module")
def verdicts(spark):
    """Whether each named document is kept."""
    pick = random.Random(3)
    rows = [(f"{lang}{i}", text(lang, pick), lang, 1, 0) for lang in PARTS for i in range(60)]
    rows += [(f"rude{i}", text("en", pick) + " you dolt", "en", 1, 1) for i in range(20)]
    letters = "".join(PARTS["ru"][0])
    garbled = "".join(c if c in " ." else pick.choice(letters.replace(" ", "")) for c in text("ru", pick))
    words = text("en", pick).split()
    salad = " ".join(pick.sample(words, len(words)))
    junk = "%%$ XQZ## ZZZ!! @@@ 0x0x0x ^^^^ ~~ QQQ " * 5
    new = [("clean", text("en", pick), "en"), ("clean_ru", text("ru", pick), "ru"), ("garbled", garbled, "ru"),
           ("salad", salad, "en"), ("junk_xx", junk, "xx"), ("junk_null", junk, None), ("long_junk", junk * 20, "en"),
           ("clean_null", text("en", pick), None), ("rude", text("en", pick) + " dolt", "en"),
           ("mild", text("en", pick) + " here", "en")]
    docs = spark.createDataFrame([*rows, *[(*r, None, None) for r in new]],
                                 "doc_id string, text string, lang string, quality int, toxic int").repartition(3)
    labels = docs.where(F.col("quality").isNotNull()).select("doc_id", "quality", "toxic")
    return {r.doc_id: r.kept for r in rated(docs.drop("quality", "toxic"), labels).collect()}


def test_garbled_letters_and_shuffled_words_are_rejected(verdicts):
    assert verdicts["clean"] and verdicts["clean_ru"]
    assert not verdicts["garbled"] and not verdicts["salad"]


def test_junk_of_unlabelled_kinds_is_rejected(verdicts):
    assert not verdicts["junk_xx"] and not verdicts["junk_null"] and not verdicts["long_junk"]
    assert verdicts["clean_null"]


def test_one_toxic_word_is_enough(verdicts):
    assert not verdicts["rude"] and verdicts["mild"]


def test_probabilities_of_pieces_add_up_to_one(spark):
    pick = random.Random(5)
    texts = spark.createDataFrame([(text(lang, pick),) for lang in PARTS for _ in range(20)] + [(None,), ("",)],
                                  "text string")
    model = PieceModel(texts)
    seen = len(model.head)
    for before in (0, *model.head_counts.sum(axis=0).argsort()[-3:]):
        logs = piece_logs(model.tables(), np.append(model.head_counts[:, before], 0),
                          np.append(model.head_contexts, 0), np.full(seen + 1, before))
        assert np.exp(logs).sum() == pytest.approx(1)


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([("a", 1, 0), ("a", 1, 0), (None, 1, 0)], "doc_id string, quality int, toxic int")
    docs = spark.createDataFrame([("a", "a plain text", "en"), ("a", "a plain text", "en"), ("b", None, "en"),
                                  (None, "", None)], "doc_id string, text string, lang string")
    assert sorted((r.doc_id or "", r.kept) for r in rated(docs, labels).collect()) == [
        ("", False), ("a", True), ("a", True), ("b", False)]
    assert rated(docs.where("false"), labels.where("false")).count() == 0
