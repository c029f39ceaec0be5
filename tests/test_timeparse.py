import datetime

from pyspark.sql import functions as F

from tillflow.functions.timeparse import parse_minute

CASES = [
    ("12/26/2023 12:32", datetime.datetime(2023, 12, 26, 12, 32)),
    ("8/5/2023 0:00", datetime.datetime(2023, 8, 5, 0, 0)),
    ("8/5/2023 7:5", datetime.datetime(2023, 8, 5, 7, 5)),
    ("8/5/2023 07:05:59", datetime.datetime(2023, 8, 5, 7, 5)),
    ("8/5/2023 7:05 PM", datetime.datetime(2023, 8, 5, 7, 5)),
    ("  8/5/2023 7:05 ", datetime.datetime(2023, 8, 5, 7, 5)),
    ("2/29/2024 23:59", datetime.datetime(2024, 2, 29, 23, 59)),
    ("2/30/2023 10:00", None),
    ("13/1/2023 10:00", None),
    ("8/5/2023 24:00", None),
    ("8/5/2023 10:60", None),
    ("8/5/2023", None),
    ("2023-08-05 07:05", None),
    ("8/5/23 7:05", None),
    ("1/1/0000 0:00", None),
    ("1/1/0001 0:00", datetime.datetime(1, 1, 1, 0, 0)),
    ("8/5/2023 7:055", None),
    ("\t8/5/2023 7:05", None),
    ("unknown", None),
    ("", None),
    (None, None),
]


def test_parse_minute(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(parse_minute(F.col("t"))).collect()]
    assert got == [want for _, want in CASES]


def test_parse_does_not_depend_on_time_zone(spark):
    df = spark.createDataFrame([("3/12/2023 2:30",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(parse_minute(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == datetime.datetime(2023, 3, 12, 2, 30)


def test_a_filter_evaluates_the_parse_once(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string").filter(parse_minute("t").isNotNull())
    assert df._jdf.queryExecution().optimizedPlan().toString().count("regexp") == 1
    assert df.count() == sum(want is not None for _, want in CASES)
