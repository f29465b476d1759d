"""Tests of the stages from raw documents to training sequences."""

from corpus_pipeline import one_of_each, without_repeated_passages
from odd_rows import prose


def test_one_row_of_each_group_stays(spark):
    copied, near, other = prose(1, 120), prose(1, 120) + " tail", prose(2, 90)
    rows = [(4, copied), (4, copied), (None, copied), (9, near), (9, other), (None, prose(3, 80)),
            (None, prose(3, 80)), (7, None), (5, prose(4, 80)), (5, prose(4, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = one_of_each(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(4, copied), (9, other), (None, prose(3, 80)), (7, None), (5, prose(4, 80))], key=str)


def test_cut_texts_lose_half_characters_but_keep_their_own_marks(spark):
    # Both characters before the shared passage end in the same byte, which goes with it.
    rows = [(1, "first � \0b \0 é" + prose(6, 80)), (2, "second ĩ" + prose(6, 80)), (3, "third �")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, without_repeated_passages(spark, docs, "").collect())) == [
        (1, "first � \0b \0 "), (2, "second "), (3, "third �")]
