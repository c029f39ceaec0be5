"""Erasing customers from the text of landed files (made up for the test)."""

import pytest

from tillflow.plans.erasure import erase_from_files, erase_from_rows

CASES = {
    "line ends stay as they are": ("h\r\n7,a\r\n8,b\n7\n9,c", "h\r\n8,b\n9,c", 2),
    "last record without a line end": ("h\n8,b\n7,a", "h\n8,b\n", 1),
    "byte-order mark and a header like a record": ("﻿7,h\n7,a\n", "﻿7,h\n", 1),
    "quotes and spaces": ('h\n" 7 ","x\n7,y"\n 7,a\n"8","7\n7"\n77,7\n', 'h\n"8","7\n7"\n77,7\n', 2),
    "unclosed quote": ('h\n8,b\n7,"a\n8,c\n', "h\n8,b\n", 1),
    "unclosed quote of another": ('h\n8,"a\n7,c\n', 'h\n8,"a\n7,c\n', 0),
    "blank lines": ("h\n\n7\n\n", "h\n\n\n", 1),
    "mark alone": ("﻿", "﻿", 0),
    "empty": ("", "", 0),
    "no body": (None, None, 0),
}


@pytest.fixture
def customers(spark):
    return spark.createDataFrame([("7 ",), ("7",), ("",), (None,)], "customerid string")


def test_only_whole_records_go(spark, customers):
    drops = spark.createDataFrame([(name, body) for name, (body, _, _) in CASES.items()], "file_name string, body string")
    got = {r.file_name: (r.body, r.erased_records) for r in erase_from_files(drops, customers).collect()}
    assert got == {name: (body, count) for name, (_, body, count) in CASES.items()}


def test_rows_without_an_id_stay(spark, customers):
    rows = spark.createDataFrame([("7", 1), (" 7", 2), ("77", 3), ("", 4), (None, 5)], "customerid string, n int")
    assert sorted(r.n for r in erase_from_rows(rows, customers).collect()) == [3, 4, 5]
