"""Continuous ingest and cleaning of landed CSV files with Structured Streaming.

One streaming query reads the landing folder (each new file is one row with
its full text; the file source records processed paths in its checkpoint,
so every file name is taken exactly once, and a re-delivered copy under a
new name is taken again). Its ``foreachBatch`` sink runs the batch steps of
:class:`LandedFileStream`:

1. **raw**: typed records plus file name, appended to the raw table, from
   which the next step reads them, so that each file is parsed once;
2. **clean**: cleaning rules with first-arrival deduplication: records whose
   sale time is more than ``late_days`` before their file's landing are
   dropped as late; the survivor of each customer, product and minute is the
   first arrival (earliest file in landing order, then lowest record
   number); a key already present from an earlier batch is not inserted;
3. **daily**: daily transactions and revenue of the dates the batch touched,
   recomputed from the clean table; a date's last batch has its figures;
4. **hourly**: store sales per hour window, emitted once a window can no
   longer change, that is once every later record falling in it would be
   late.

Exactly once. Every table is partitioned by ``batch_id`` (the clean table by
month of sale, then ``batch_id``) and written with dynamic partition overwrite, so a
batch that is re-run after a stop replaces exactly its own output; reads of
earlier state take only ``batch_id`` below the current one. Spark replays a
batch with the same files, so its output is the same. The daily table is
recomputed, never incremented, so replays cannot double count.

State stays bounded in what each batch reads: a record older than
``late_days`` before its landing is dropped, so deduplication only looks up
keys of dates from ``late_days`` before the batch's earliest landing on, and
Spark prunes the clean table's months to those. Months, not dates, so that a
batch over years of sales writes dozens of files and not thousands.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.timeparse import parse_minute
from tillflow.operators import cleaning
from tillflow.operators.ingest import epoch_seconds_utc
from tillflow.sources import csv_records

BATCH = "batch_id"
SALE_MONTH = "sale_month"
TRANSACTION_TIME = "transaction_time"
FILE_ORDER = ["landed_at", "file_name", "record_no"]
KEY = [S.CUSTOMER, S.PRODUCT, TRANSACTION_TIME]

#: Files are taken however old they are; by default Spark skips those a week older than the newest.
ANY_AGE = "36500d"
LANDED_SCHEMA = "file_name string, landed_at timestamp, body string"

_STAGING = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.STAGING_SCHEMA.fields)
_MEASURES = "transactions bigint, revenue decimal(20,2)"
#: The schema of each table, so that one without rows yet reads as empty.
TABLES = {
    "raw": f"{_STAGING}, file_name string, landed_at timestamp, record_no int, {BATCH} bigint",
    "clean": (
        f"{_STAGING}, landed_at timestamp, file_name string, record_no bigint, {S.YEAR} int, {S.MONTH} int, "
        f"{S.DAY} int, {TRANSACTION_TIME} timestamp_ntz, {S.DATE} date, {SALE_MONTH} date, {BATCH} bigint"
    ).replace(f"{S.TIME} string, ", ""),
    "daily": f"{S.DATE} date, {_MEASURES}, {BATCH} bigint",
    "hourly": f"{S.STORE} string, window_start timestamp_ntz, {_MEASURES}, {BATCH} bigint",
    "progress": f"last_landing timestamp, {BATCH} bigint",
    "files": f"file_name string, {BATCH} bigint",
}


def landed_files_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of files landing under ``landing_dir`` (any depth): file_name
    (path below the folder), landed_at (modification time) and body (full
    text). Files are taken oldest first."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    root = landing_dir.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    relative = F.regexp_replace(path, r"^.*?" + _regex_quote(root), "")
    return reader.load(landing_dir).select(
        relative.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def land_table(files: DataFrame, path: str, parts: int = 4) -> None:
    """Append landed files held as rows (file_name, landed_at, body) to the
    shared folder ``path``, in landing order over ``parts`` Parquet files."""
    ordered = files.select("file_name", "landed_at", "body").repartitionByRange(parts, "landed_at", "file_name")
    ordered.write.mode("append").parquet(path)


def landed_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stream of the files that :func:`land_table` puts below ``path``, one Parquet file a batch."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", "1")
    return reader.parquet(path)


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c not in "/_" else c for c in text)


def hour_window_start(minute) -> F.Column:
    """The ``timestamp_ntz`` hour holding ``minute``, by calendar arithmetic."""
    return F.try_make_timestamp_ntz(
        years=F.year(minute), months=F.month(minute), days=F.dayofmonth(minute),
        hours=F.hour(minute), mins=F.lit(0), secs=F.lit(0),
    )


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The first arrival of each customer, product and minute: the earliest
    file in landing order (ties by name), then the lowest record number."""
    first = Window.partitionBy(*KEY).orderBy(*FILE_ORDER)
    return rows.withColumn("__arrival", F.row_number().over(first)).filter("__arrival = 1").drop("__arrival")


def _overwrite(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


class LandedFileStream:
    """Batch steps and result readers of the landed-file stream, over tables
    in one folder: ``raw``, ``clean``, ``daily``, ``hourly``, ``progress``
    and ``files``, the names taken in. A name that lands again is skipped."""

    def __init__(self, root: str, late_days: int = 7):
        self.root = root.rstrip("/")
        self.late_days = late_days

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows of a table; none when nothing was written to it yet."""
        try:
            return spark.read.schema(TABLES[table]).parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], TABLES[table])

    # -- one micro-batch -------------------------------------------------

    def process_batch(self, files: DataFrame, batch_id: int) -> None:
        """Run all steps for one micro-batch of landed files."""
        spark = files.sparkSession
        files = self._new_files(spark, files.select("file_name", "landed_at", "body"), batch_id).persist()
        try:
            if not files.isEmpty():
                self._process(spark, files, batch_id)
        finally:
            files.unpersist()

    def _new_files(self, spark: SparkSession, files: DataFrame, batch_id: int) -> DataFrame:
        """The first file of each name that no earlier batch took in."""
        taken = self._read(spark, "files").filter(F.col(BATCH) < batch_id)
        first = Window.partitionBy("file_name").orderBy("landed_at", F.xxhash64("body"))
        return files.join(taken, "file_name", "left_anti").withColumn("nth", F.row_number().over(first)).filter("nth = 1").drop("nth")

    def _process(self, spark: SparkSession, files: DataFrame, batch_id: int) -> None:
        bounds = files.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).first()
        records = csv_records.staging_rows(files, keep=("file_name", "landed_at", "record_no"))
        _overwrite(files.select("file_name", F.lit(batch_id).alias(BATCH)), self.path("files"), [BATCH])
        self._write_raw(records, batch_id)
        touched = self._write_clean(spark, batch_id, bounds["first"])
        self._write_progress(spark, batch_id, bounds["last"])
        self._write_daily(spark, batch_id, touched)
        self._write_hourly(spark, batch_id)

    def _write_raw(self, records: DataFrame, batch_id: int) -> None:
        raw = records.select(*S.STAGING_COLUMNS, *FILE_ORDER).withColumn(BATCH, F.lit(batch_id))
        _overwrite(raw, self.path("raw"), [BATCH])

    def _write_clean(self, spark: SparkSession, batch_id: int, first_landing) -> list:
        rows = (
            self._read(spark, "raw")
            .filter(F.col(BATCH) == batch_id)
            .transform(cleaning.keep_positive)
            .withColumn(S.TIME, parse_minute(F.col(S.TIME)))
            .filter(cleaning.complete_condition(S.STAGING_COLUMNS))
        )
        oldest_micros = F.unix_micros("landed_at") - F.lit(self.late_days * 86_400_000_000)
        rows = rows.filter(epoch_seconds_utc(F.col(S.TIME)) * 1_000_000 >= oldest_micros)
        rows = cleaning.add_calendar_parts(rows).withColumnRenamed(S.TIME, TRANSACTION_TIME)
        rows = first_arrivals(rows).select(*S.CLEAN_COLUMNS, *FILE_ORDER, TRANSACTION_TIME)
        oldest = (first_landing - datetime.timedelta(days=self.late_days + 1)).date()
        seen = self._read(spark, "clean").filter((F.col(BATCH) < batch_id) & (F.col(SALE_MONTH) >= F.lit(oldest.replace(day=1))))
        # A key seen before stays out, unless this batch has its earlier arrival
        # (files with one landing time may be split over batches).
        same = [F.col(f"new.{k}") == F.col(f"seen.{k}") for k in (*KEY, S.DATE)]
        arrival = [F.struct(*(F.col(f"{side}.{c}") for c in FILE_ORDER)) for side in ("seen", "new")]
        rows = rows.alias("new").join(seen.alias("seen"), [*same, arrival[0] <= arrival[1]], "left_anti")
        rows = rows.withColumns({SALE_MONTH: F.trunc(S.DATE, "month"), BATCH: F.lit(batch_id)})
        _overwrite(rows.hint("rebalance", SALE_MONTH), self.path("clean"), [SALE_MONTH, BATCH])
        # The batch's sale dates: bounded by calendar days, not by the data volume.
        written = self._read(spark, "clean").filter(F.col(BATCH) == batch_id)
        return [r[0] for r in written.select(S.DATE).distinct().collect()]

    def _write_progress(self, spark: SparkSession, batch_id: int, last_landing) -> None:
        progress = spark.createDataFrame([(batch_id, last_landing)], f"{BATCH} bigint, last_landing timestamp")
        _overwrite(progress, self.path("progress"), [BATCH])

    def _write_daily(self, spark: SparkSession, batch_id: int, touched: list) -> None:
        if not touched:
            return
        months = {date.replace(day=1) for date in touched}
        clean = self._read(spark, "clean").filter(F.col(SALE_MONTH).isin(*months))
        mine = clean.filter((F.col(BATCH) <= batch_id) & F.col(S.DATE).isin(touched))
        daily = first_arrivals(mine).groupBy(S.DATE).agg(
            F.count(F.lit(1)).alias("transactions"), F.sum(S.TOTAL).cast(S.SUM_MONEY).alias("revenue")
        )
        _overwrite(daily.withColumn(BATCH, F.lit(batch_id)).coalesce(1), self.path("daily"), [BATCH])

    def _closed_before(self, spark: SparkSession, batch_id: int):
        """Hour windows ending at or before this bound can no longer change."""
        progress = self._read(spark, "progress").filter(F.col(BATCH) <= batch_id)
        last = progress.agg(F.max("last_landing")).first()[0]
        return None if last is None else last - datetime.timedelta(days=self.late_days)

    def _write_hourly(self, spark: SparkSession, batch_id: int) -> None:
        bound = self._closed_before(spark, batch_id)
        previous = self._closed_before(spark, batch_id - 1) if batch_id > 0 else None
        if bound is None:
            return
        hour_start = hour_window_start(F.col(TRANSACTION_TIME))
        end_seconds = epoch_seconds_utc(hour_start) + 3600
        closed_now = end_seconds <= F.lit(int(bound.timestamp()))
        if previous is not None:
            closed_now = closed_now & (end_seconds > F.lit(int(previous.timestamp())))
        clean = self._read(spark, "clean").filter(F.col(BATCH) <= batch_id)
        # Only months of windows closing in this batch are read.
        newest = bound.date() + datetime.timedelta(days=1)
        clean = clean.filter(F.col(SALE_MONTH) <= F.lit(newest))
        if previous is not None:
            oldest = previous.date() - datetime.timedelta(days=1)
            clean = clean.filter(F.col(SALE_MONTH) >= F.lit(oldest.replace(day=1)))
        windows = (
            first_arrivals(clean.filter(closed_now))
            .groupBy(S.STORE, hour_start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum(S.TOTAL).cast(S.SUM_MONEY).alias("revenue"))
            .withColumn(BATCH, F.lit(batch_id))
        )
        _overwrite(windows, self.path("hourly"), [BATCH])

    # -- results ----------------------------------------------------------

    def raw(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "raw").select(*S.STAGING_COLUMNS, "file_name")

    def clean(self, spark: SparkSession) -> DataFrame:
        return first_arrivals(self._read(spark, "clean")).select(*S.CLEAN_COLUMNS)

    def daily(self, spark: SparkSession) -> DataFrame:
        figures = F.max_by(F.struct("transactions", "revenue"), BATCH).alias("figures")
        return self._read(spark, "daily").groupBy(S.DATE).agg(figures).select(S.DATE, "figures.*")

    def hourly(self, spark: SparkSession, include_open: bool = True) -> DataFrame:
        """Sales per store and hour: of all windows as they stand, or of
        those emitted because they can no longer change."""
        if not include_open:
            return self._read(spark, "hourly").select(S.STORE, "window_start", "transactions", "revenue")
        return (
            first_arrivals(self._read(spark, "clean"))
            .groupBy(S.STORE, hour_window_start(F.col(TRANSACTION_TIME)).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum(S.TOTAL).cast(S.SUM_MONEY).alias("revenue"))
        )

    # -- running ------------------------------------------------------------

    def start(self, files: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the streaming query over ``files``; ``available_now`` processes
        what has landed and stops, otherwise it keeps running."""
        def process(batch: DataFrame, batch_id: int) -> None:
            # A stream's session plans without adaptive execution, for the sake of
            # state; here there is none, and each step is an ordinary batch job.
            batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
            self.process_batch(batch, batch_id)

        writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
