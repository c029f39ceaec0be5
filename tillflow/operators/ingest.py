"""Audits of landed CSV files: malformed records, per-file checks, lateness
and re-delivered files.

All start from the landed-files table (one row per file with its text) and
the record splitter of :mod:`tillflow.sources.csv_records`; per-file results
are aggregations keyed by file, so no file's text crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.timeparse import parse_minute
from tillflow.operators import cleaning
from tillflow.plans.workspace import materialize
from tillflow.sources import csv_records as C


def header_ok(body) -> F.Column:
    """True when the first line, without one leading byte-order mark and its
    line end, is exactly the expected header; false for an empty file."""
    first_line = F.regexp_extract(C.strip_byte_order_mark(body), r"^([^\n]*)", 1)
    first_line = F.regexp_replace(first_line, r"\r$", "")
    return (first_line == F.lit(S.CSV_HEADER)) & (F.length(body) > 0)


def epoch_seconds_utc(minute) -> F.Column:
    """Seconds since the epoch of a ``timestamp_ntz`` minute read as UTC,
    independent of the session time zone. ``minute`` stands here once, since a
    filter evaluates it anew for each time it is named."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (minute - epoch).cast("interval second").cast("bigint")


def record_times(drops: DataFrame) -> DataFrame:
    """Per record: file_name, landed_at, record_no and ``sale_time``, the
    parsed minute of its typed time text (null when it does not parse)."""
    rows = C.staging_rows(drops, keep=("file_id", "file_name", "landed_at", "record_no"))
    return rows.select("file_id", "file_name", "landed_at", "record_no", parse_minute(F.col(S.TIME)).alias("sale_time"))


def lateness_days(landed_at, sale_time) -> F.Column:
    """Whole days (floor) from a sale minute, read as UTC, to its file's landing."""
    seconds = F.unix_seconds(landed_at) - epoch_seconds_utc(sale_time)
    return F.floor(seconds / F.lit(86400)).cast("int")


def late_arrivals_report(drops: DataFrame) -> DataFrame:
    """Records per lateness in days; records whose time does not parse are skipped."""
    times = record_times(drops).filter(F.col("sale_time").isNotNull())
    return times.groupBy(lateness_days(F.col("landed_at"), F.col("sale_time")).alias("lateness_days")).agg(
        F.count(F.lit(1)).alias("records")
    )


def ingest_audit_by_file(drops: DataFrame) -> DataFrame:
    """Per file: header check, record count, malformed records and records
    whose time does not parse.

    Records are split once; each record's checks are computed side by side
    and counted in one aggregation keyed by file."""
    files = drops.select("file_id", "file_name", "landed_at", header_ok(F.col("body")).alias("header_ok"))
    records = C.data_records(drops.select("file_id", "landed_at", "body"))
    typed_time = C.null_markers_to_null(F.get(F.col("fields"), S.STAGING_COLUMNS.index(S.TIME)))
    per_file = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(C.malformed_problem(F.col("raw_fields")).isNotNull()).alias("malformed"),
        F.count_if(parse_minute(typed_time).isNull()).alias("bad_time"),
    )
    zero = F.lit(0).cast("bigint")
    return files.join(per_file, "file_id", "left").select(
        "file_name",
        "landed_at",
        "header_ok",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("malformed", zero).alias("malformed"),
        F.coalesce("bad_time", zero).alias("bad_time"),
    )


def duplicate_file_deliveries(drops: DataFrame) -> DataFrame:
    """Files whose text repeats a file that landed earlier (ties in landing
    time broken by file name), with the earliest such file.

    Files without a record after the header are ignored. Texts are compared
    by their length and SHA-256 digest, so only 40 bytes per file reach the
    shuffle however large the files are."""
    text = C.strip_byte_order_mark(F.col("body"))
    # A record follows the header when the header record (with its line
    # end) does not span the whole text: one anchored match per file.
    header = F.regexp_extract(text, "^" + C.RECORD_PATTERN, 0)
    has_records = F.length(header) < F.length(text)
    files = drops.filter(has_records).select(
        "file_name", "landed_at", F.length("body").alias("__length"), F.sha2(F.col("body"), 256).alias("__digest")
    )
    same_text = Window.partitionBy("__length", "__digest").orderBy("landed_at", "file_name")
    ranked = files.withColumn("__order", F.row_number().over(same_text)).withColumn(
        "original_file_name", F.first("file_name").over(same_text)
    )
    return ranked.filter(F.col("__order") > 1).select("file_name", "landed_at", "original_file_name")


def store_daily_reconciliation(drops: DataFrame) -> DataFrame:
    """Per store and sale date: records landed in the files and their summed
    total amount, against the clean transactions kept from them and their
    revenue, with ``dropped`` = landed minus kept. Records whose time does not
    parse have a null date; a store of null text forms its own group.

    Both sides are aggregated to one row per store and date before they are
    joined, so the join never sees more than one row per key on either side."""
    # Both sides start from the typed records: the files are parsed once.
    typed = materialize(C.staging_rows(drops), "reconciliation-records")
    date = F.to_date(parse_minute(F.col(S.TIME))).alias(S.DATE)
    landed = typed.groupBy(S.STORE, date).agg(
        F.count(F.lit(1)).alias("landed_records"), F.sum(S.TOTAL).alias("landed_amount")
    )
    kept = cleaning.clean_transactions(typed).groupBy(S.STORE, S.DATE).agg(
        F.count(F.lit(1)).alias("clean_transactions"), F.sum(S.TOTAL).alias("clean_revenue")
    )
    joined = landed.alias("l").join(
        kept.alias("k"),
        F.col(f"l.{S.STORE}").eqNullSafe(F.col(f"k.{S.STORE}")) & F.col(f"l.{S.DATE}").eqNullSafe(F.col(f"k.{S.DATE}")),
        "left",
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.col(f"l.{S.STORE}").alias(S.STORE),
        F.col(f"l.{S.DATE}").alias(S.DATE),
        "landed_records",
        "landed_amount",
        F.coalesce("clean_transactions", zero).alias("clean_transactions"),
        "clean_revenue",
        (F.col("landed_records") - F.coalesce("clean_transactions", zero)).alias("dropped"),
    )


def revenue_restated_by_late_files(drops: DataFrame) -> DataFrame:
    """How each month's revenue grew as files with its sales kept landing.

    One row per month of sale and month of landing (UTC): the transactions and
    revenue that arrived then, and ``revenue_to_date``, which a report at the
    end of the landing month would have shown. A transaction counts where it
    first arrived (by landing time, file name and record number), so a
    re-delivered file adds nothing."""
    rows = C.staging_rows(drops, keep=("landed_at", "file_name", "record_no")).filter(cleaning.positive_condition())
    complete = cleaning.parse_transaction_time(rows).filter(cleaning.complete_condition(S.STAGING_COLUMNS))
    arrivals = cleaning.deduplicate(complete, order=["landed_at", "file_name", "record_no"])
    landed_on = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / F.lit(86400)).cast("int"))
    added = arrivals.groupBy(F.to_date(F.trunc(S.TIME, "month")).alias("sale_month"), F.trunc(landed_on, "month").alias("landed_month")).agg(
        F.count(F.lit(1)).alias("added_transactions"), F.sum(S.TOTAL).cast(S.SUM_MONEY).alias("added_revenue")
    )
    so_far = Window.partitionBy("sale_month").orderBy("landed_month")
    return added.withColumn("revenue_to_date", F.sum("added_revenue").over(so_far).cast(S.SUM_MONEY))
