"""Landed CSV files with quotes, line breaks, other column orders and no content."""

import csv

import pytest

from tillroll.operators.lines import enrich_lines
from tillroll.sources.landing import landed_manifest
from tillroll.sources.lines import RAW_COLUMNS, read_landed_csv

# Lines made up for the test, in the order of RAW_COLUMNS.
LINES = [
    ["2021010107001000", "101", 'a "big" cup', "1", "10", "0"],
    ["2021010107001000", "102", "two\nlines, one\r\ncell", "2", "10.5", ""],
    ["2021010107001001", "103", '  outer spaces\t', "-1", " 7 ", "5"],
    ["", "104", 'back\\slash "" and \\"', "x", "7", "5"],
    ["2021010107001002", "105", '"', "1", "7", "0"],
    ["2021010107001002", "105", '"', "1", "7", "0"],
    ["TEST-1", "106", "", "1", "7", "0"],
]
ORDER = ["Price", "ProductName", "OrderID", "Discount", "ProductID", "Amount"]


def write_csv(path, lines, order=ORDER, **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        rows = csv.writer(file, **dialect)
        rows.writerow(order)
        rows.writerows([line[RAW_COLUMNS.index(c)] for c in order] for line in lines)


def cells(df):
    return sorted((tuple(r) for r in df.select(*RAW_COLUMNS).collect()), key=str)


EXPECTED = sorted((tuple(cell or None for cell in line) for line in LINES), key=str)


def test_every_cell_is_read_as_written(spark, tmp_path):
    write_csv(tmp_path / "Shop-3-20210101-07.csv", LINES[:3])
    write_csv(tmp_path / "resend" / "Shop-12-20210101-07.csv", LINES[3:], quoting=csv.QUOTE_ALL)
    write_csv(tmp_path / "Shop-4-20210101-07.csv", [])
    (tmp_path / "Shop-1-20210101-07.csv").touch()
    found = read_landed_csv(spark, str(tmp_path))
    assert cells(found) == EXPECTED
    assert {r.ShopID for r in enrich_lines(found).collect()} == {"3", "12"}


def test_a_directory_without_any_header_has_no_lines(spark, tmp_path):
    (tmp_path / "Shop-1-20210101-07.csv").touch()
    assert read_landed_csv(spark, str(tmp_path)).collect() == []


def test_zero_byte_files_are_listed(spark, tmp_path):
    names = {"Shop-1-20210101-07.csv": b"", "old/Shop-2-20210101-7.csv": b"x", "Shop-x-20210101-07.csv": b"",
             "Shop-3-a b+c%20é-1.csv": b"x", "notes.csv": b"x", "Shop-4-20210101-07.csv.tmp": b"x"}
    for name, content in names.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    found = {r.path: (r.file_name, r.is_empty, r.shop, r.is_valid)
             for r in landed_manifest(spark, str(tmp_path)).collect()}
    assert found == {"/Shop-1-20210101-07.csv": ("Shop-1-20210101-07.csv", True, 1, True),
                     "/old/Shop-2-20210101-7.csv": ("Shop-2-20210101-7.csv", False, 2, True),
                     "/Shop-x-20210101-07.csv": ("Shop-x-20210101-07.csv", True, None, False),
                     "/Shop-3-a b+c%20é-1.csv": ("Shop-3-a b+c%20é-1.csv", False, None, False)}
