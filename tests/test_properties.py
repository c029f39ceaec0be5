"""Property tests: the CSV splitter, the time parser and number typing
against Python reference implementations on generated input."""

import csv
import datetime
import io
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.functions.numbers import text_to_decimal, text_to_int
from tillflow.functions.timeparse import parse_minute
from tillflow.sources import csv_records

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\r\n\\N1é')), max_size=8)
RECORD = st.lists(FIELD, min_size=1, max_size=12)


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(RECORD, max_size=6), crlf=st.booleans(), bom=st.booleans())
def test_csv_split_matches_writer(spark, records, crlf, bom):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n" if crlf else "\n", quoting=csv.QUOTE_MINIMAL)
    writer.writerow(["h"] * 10)
    for r in records:
        # A lone carriage return must be quoted to stay inside a field.
        writer.writerow(r)
    body = ("﻿" if bom else "") + out.getvalue()
    drops = spark.createDataFrame([(1, "f.csv", datetime.datetime(2024, 1, 1), body)], "file_id bigint, file_name string, landed_at timestamp, body string")
    got = [
        (r.record_no, list(r.fields))
        for r in csv_records.data_records(drops).select("record_no", "fields").orderBy("record_no").collect()
    ]
    want = []
    for i, r in enumerate(records, 1):
        want.append((i, r if r != [""] else [""]))
    assert got == want


TIME = re.compile(r"^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9]|$)")


def reference_parse(text):
    m = TIME.match(text)
    if not m:
        return None
    mo, d, y, h, mi = (int(g) for g in m.groups())
    if y == 0:
        return None
    try:
        return datetime.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


NUMBER = st.integers(0, 130).map(str) | st.integers(0, 9).map(lambda n: f"0{n}")
TIME_TEXT = st.builds(
    lambda sp, mo, d, y, h, mi, tail: f"{sp}{mo}/{d}/{y} {h}:{mi}{tail}",
    st.sampled_from(["", " ", "  ", "\t"]),
    NUMBER,
    NUMBER,
    st.sampled_from(["2023", "2024", "0000", "23", "20231", "1999"]),
    NUMBER,
    NUMBER,
    st.sampled_from(["", ":59", " PM", "5", "x", " "]),
) | st.text(alphabet=st.sampled_from(list("0123456789/: APM-")), max_size=18)


@settings(max_examples=30, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TIME_TEXT, min_size=1, max_size=40))
def test_parse_minute_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_minute(F.col("t"))).collect()]
    assert got == [reference_parse(t) for t in texts]


NUMBER_TEXT = st.builds(
    lambda pad1, sign, whole, frac, pad2: f"{pad1}{sign}{whole}{frac}{pad2}",
    st.sampled_from(["", " ", "  "]),
    st.sampled_from(["", "-", "+"]),
    st.sampled_from(["0", "1", "12", "99999999", "100000000", "2147483647", "2147483648", "123456789012"]),
    st.sampled_from(["", ".5", ".005", ".004", ".075", ".125", ".99999", "."]),
    st.sampled_from(["", " ", "x"]),
) | st.sampled_from(["", "abc", "\\N", "NULL", "1e3", "--1", "1,5"])


def reference_decimal(text, digits, places):
    try:
        value = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    rounded = value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return rounded if abs(rounded) < Decimal(10) ** (digits - places) else None


def reference_int(text):
    value = reference_decimal(text, 38, 0)
    return int(value) if value is not None and -(2**31) <= value < 2**31 else None


@settings(max_examples=20, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_number_typing_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(text_to_decimal(F.col("t"), 10, 2), text_to_int(F.col("t"))).collect()
    for text, (money, quantity) in zip(texts, rows):
        assert money == reference_decimal(text, 10, 2), text
        assert quantity == reference_int(text), text
