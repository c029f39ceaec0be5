"""Results must not depend on the session time zone."""

import collections

from pyspark.sql import functions as F

from tillflow.operators import cleaning, ingest, measures
from tillflow.plans import incremental
from tillflow.sources.tables import read_csv_drops, read_staging


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def results(spark, folder):
    staging = read_staging(spark, folder)
    drops = read_csv_drops(spark, folder)
    return (
        bag(cleaning.clean_transactions(staging)),
        bag(measures.sales_by_period(cleaning.clean_transactions(staging), "day")),
        bag(ingest.late_arrivals_report(drops)),
        bag(drops.select("file_name", incremental.landing_day(F.col("landed_at")))),
    )


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = results(spark, sf001)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        new_york = results(spark, sf001)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        kolkata = results(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == new_york == kolkata
