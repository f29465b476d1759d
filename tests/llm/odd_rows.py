"""Small tables of odd rows for the training-data operators."""

import pytest

WORDS = ("river stone window garden letter market bridge engine silver winter summer yellow "
         "camera pencil doctor farmer violin castle forest island").split()


def prose(seed: int, count: int) -> str:
    """Words in an order that depends on the seed, made up for the tests."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i // 5) % len(WORDS)] + str(i * seed % 13)
                    for i in range(count))


@pytest.fixture(scope="session")
def odd_texts():
    """Nulls, empty and blank texts, repeats, near copies, white space of all kinds, a long text."""
    base = prose(1, 120)
    return [None, "", "  \n ", "one two", "One  TWO", base, base, base.replace("river", "lake", 1),
            "x " + base + " tail\n\nend ", prose(2, 90), prose(2, 90)[:300] + prose(3, 60), "é" * 500,
            "naïve CAFÉ <|endoftext|> Σας 日本 a\tb", "a " * 700, prose(5, 6000), "don't 12 %%"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as a table with further columns whose names clash with inner ones."""
    rows = [(i, t, None if i % 3 else "en", "a", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, row int"
                                 ).repartition(3)
