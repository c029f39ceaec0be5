"""Cleaning of raw retail transactions into the clean table.

The rules, in order (the order matters: an invalid row must never displace a
valid one in deduplication, and two spellings of one minute must meet):

1. each line feed in ``storelocation`` becomes one space;
2. keep rows with ``quantity > 0`` and ``price > 0`` (null fails);
3. parse ``transactiondate`` into a minute (see :mod:`tillflow.functions.timeparse`);
4. drop rows with a null in any column (empty text is kept);
5. keep one row per exact (customerid, productid, parsed minute), the smallest
   by quantity, price, paymentmethod, storelocation, productcategory,
   discountapplied, totalamount;
6. add year, month, day of month and date of the minute; drop the minute.

The result is a bag: after the time of day is dropped, two sales may give
identical rows, and both are kept.

Every function here is a lazy DataFrame transformation; the whole chain plans
into one scan with pushed-down filters, one shuffle on the deduplication key
and whole-stage generated code, without Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.text import flatten_newlines
from tillflow.functions.timeparse import parse_minute

#: Size of the bitmap of keys that several rows share.
KEY_BITS = 1 << 28


def flatten_store_newlines(df: DataFrame, column: str = S.STORE) -> DataFrame:
    """Rule 1: each line feed in ``column`` becomes one space; idempotent."""
    return df.withColumn(column, flatten_newlines(F.col(column)))


def positive_condition() -> Column:
    """``quantity > 0 AND price > 0``. As a filter it drops nulls too, and it
    reaches the Parquet scan, where row groups without a positive value are
    skipped; use :func:`is_positive` where a null must read as false."""
    return (F.col(S.QUANTITY) > 0) & (F.col(S.PRICE) > 0)


def is_positive() -> Column:
    """:func:`positive_condition` with null read as false."""
    return F.coalesce(positive_condition(), F.lit(False))


def keep_positive(df: DataFrame) -> DataFrame:
    """Rule 2: keep rows with strictly positive quantity and price."""
    return df.filter(positive_condition())


def parse_transaction_time(df: DataFrame, column: str = S.TIME) -> DataFrame:
    """Rule 3: replace the time text in ``column`` by its parsed minute."""
    return df.withColumn(column, parse_minute(F.col(column)))


def complete_condition(columns: list[str]) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rule 4: drop rows with a null in any column; empty text stays."""
    return df.filter(complete_condition(df.columns))


def survivor_rank(keys: list[str], order: list[str]) -> Column:
    """Row number of a row within its key, smallest by ``order`` first.

    Nulls sort last; text compares by code point (Spark compares UTF-8 bytes,
    which orders like code points)."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return F.row_number().over(window)


def deduplicate(df: DataFrame, keys: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """Rule 5: keep one row per ``keys``, the smallest by ``order``.

    Deterministic, unlike ``dropDuplicates``: the same input always gives the
    same survivors whatever its partitioning. Keys are small groups (one
    customer, product and minute), so the shuffle on them is not skewed even
    when one customer holds a large share of all rows; and because only the
    first row is kept, Spark runs a partial ``WindowGroupLimit`` before the
    shuffle, so even a key repeated on a large share of rows reaches the
    shuffle as at most one row per task."""
    keys = keys or S.DEDUP_KEY
    order = order or S.SURVIVOR_ORDER
    rank = "__survivor_rank"
    return df.withColumn(rank, survivor_rank(keys, order)).filter(F.col(rank) == 1).drop(rank)


def add_calendar_parts(df: DataFrame, column: str = S.TIME) -> DataFrame:
    """Rule 6 (first half): add year, month, day of month and date of ``column``."""
    ts = F.col(column)
    return df.withColumns(
        {
            S.YEAR: F.year(ts),
            S.MONTH: F.month(ts),
            S.DAY: F.dayofmonth(ts),
            S.DATE: F.to_date(ts),
        }
    )


def complete_rows(staging: DataFrame) -> DataFrame:
    """Rules 1 to 4 on staging rows: flattened, positive, parsed, complete.

    ``transactiondate`` holds the parsed minute (``timestamp_ntz``)."""
    return (
        staging.select(*S.STAGING_COLUMNS)
        .transform(flatten_store_newlines)
        .transform(keep_positive)
        .transform(parse_transaction_time)
        .transform(drop_incomplete)
    )


def deduplicated_rows(staging: DataFrame) -> DataFrame:
    """Rules 1 to 5: one complete row per customer, product and parsed minute."""
    return complete_rows(staging).transform(deduplicate)


def clean_transactions(staging: DataFrame) -> DataFrame:
    """All six rules: staging rows to clean rows (the ``transactions_done`` shape)."""
    return (
        deduplicated_rows(staging)
        .transform(add_calendar_parts)
        .select(*S.CLEAN_COLUMNS)
    )


def _with_early_reason(staging: DataFrame) -> DataFrame:
    """Staging rows (line feeds flattened, time text kept) with
    ``__parsed_time`` and ``__early``: the first of rules 2 to 4 the row
    fails, or null for complete rows."""
    parsed = "__parsed_time"
    rows = (
        staging.select(*S.STAGING_COLUMNS)
        .transform(flatten_store_newlines)
        .withColumn(parsed, parse_minute(F.col(S.TIME)))
    )
    others = [c for c in S.STAGING_COLUMNS if c != S.TIME]
    early = (
        F.when(~is_positive(), F.lit("non_positive"))
        .when(F.col(parsed).isNull(), F.lit("bad_time"))
        .when(~complete_condition(others), F.lit("incomplete"))
    )
    return rows.withColumn("__early", early)


def rejected_rows(staging: DataFrame) -> DataFrame:
    """Every staging row that cleaning drops, with the first rule it fails.

    ``reason`` is ``non_positive``, ``bad_time`` (time null or not
    parseable), ``incomplete`` (another column null) or ``duplicate``
    (complete, but not the survivor of its key; extra copies of a surviving
    identical row count as duplicates). The time column keeps its original
    text. Rejected rows plus clean rows give back the input rows.

    Rows failing rules 2 to 4 are labelled by a filter, without a shuffle.
    Of complete rows, only those that may share their key go on (see
    :func:`sharing_a_key`); the others are clean. Identical copies are counted first (an aggregation on
    whole rows, combined map-side, so a row repeated on many rows shrinks
    before the shuffle); the survivor of each key is then picked among those
    distinct rows by a first-row window (which Spark limits map-side, so a
    key with many distinct rows shrinks too); joining the survivors back on
    whole rows, which are never skewed, leaves each row's copies minus its
    surviving one, expanded by :func:`replicate` so that no task expands
    more than a chunk of one row's copies. The counted rows feed both
    branches through one reused exchange. The raw text
    breaks ties between rows equal in everything but how the minute was
    written, so the reported duplicate is determined."""
    rows = _with_early_reason(staging)
    failed = rows.filter(F.col("__early").isNotNull()).select(*S.STAGING_COLUMNS, F.col("__early").alias("reason"))
    whole = S.STAGING_COLUMNS + ["__parsed_time"]
    complete = sharing_a_key(rows.filter(F.col("__early").isNull()), [S.CUSTOMER, S.PRODUCT, "__parsed_time"])
    copies = complete.groupBy(*whole).agg(F.count(F.lit(1)).alias("__copies"))
    rank = survivor_rank([S.CUSTOMER, S.PRODUCT, "__parsed_time"], S.SURVIVOR_ORDER + [S.TIME])
    # The survivor branch keeps the copy count, so both branches read the same
    # counted rows and Spark reuses that exchange instead of rescanning.
    survivors = (
        copies.withColumn("__rank", rank)
        .filter(F.col("__rank") == 1)
        .select(*whole, F.col("__copies").alias("__kept_copies"))
    )
    extra = F.col("__copies") - F.when(F.col("__kept_copies") > 0, 1).otherwise(0)
    # Null-safe equality adds no inferred not-null filters to one branch only,
    # which would keep the two branches from sharing their exchange.
    same_row = [F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}")) for c in whole]
    counted = (
        copies.alias("c")
        .join(survivors.alias("s"), same_row, "left")
        .withColumn("__extra", extra)
        .filter(F.col("__extra") > 0)
        .select(*[F.col(f"c.{c}").alias(c) for c in S.STAGING_COLUMNS], "__extra")
    )
    return failed.unionByName(replicate(counted, "__extra").withColumn("reason", F.lit("duplicate")))


def sharing_a_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without most of those that are alone with their ``keys``.

    Only 64-bit hashes of the keys are shuffled. Those that occur more than once
    set bits of a bitmap, and a row stays when its bit is set: every row that
    shares its key does, and a few others whose bit happens to be the same."""
    key = F.xxhash64(*keys)
    shared = rows.groupBy(key.alias("__key")).count().filter("count > 1")
    bit = F.pmod("__key", F.lit(KEY_BITS)) + 1
    bucket, position = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bitmap = shared.groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(position).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (position / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    marked = rows.withColumn("__key", key).withColumn("__bucket", bucket)
    joined = marked.join(F.broadcast(bitmap), "__bucket")  # at most KEY_BITS / 8 bytes
    return joined.filter(F.getbit(byte, (position % 8).cast("int")) == 1).select(*rows.columns)


def replicate(counted: DataFrame, count: str, chunk: int = 100_000) -> DataFrame:
    """Each row of ``counted`` repeated ``count`` times, without the count column.

    A row repeated on a large share of the data must not be expanded by one
    task: its copies are cut into chunks of at most ``chunk``, the chunks are
    spread over tasks by a hash of row and chunk number, and each task then
    expands its own chunks."""
    columns = [c for c in counted.columns if c != count]
    last_chunk = F.floor((F.col(count) - 1) / F.lit(chunk)).cast("long")
    chunks = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("__chunk"))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in columns], F.col("__chunk")))
    size = F.least(F.lit(chunk).cast("long"), F.col(count) - F.col("__chunk") * F.lit(chunk))
    return spread.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("__copy")).drop("__copy")


def stage_counts(staging: DataFrame) -> DataFrame:
    """Row counts after each cleaning stage: loaded, positive, complete,
    deduplicated and dates (rows of the date dimension).

    The first three come from one aggregation over the scan, without a
    shuffle of rows; the last two from one aggregation over the clean rows."""
    rows = _with_early_reason(staging)
    early = F.col("__early")
    first = rows.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(early.isNull() | (early != "non_positive")).alias("positive"),
        F.count_if(early.isNull()).alias("complete"),
    )
    last = clean_transactions(staging).agg(
        F.count(F.lit(1)).alias("deduplicated"), F.count_distinct(S.DATE).alias("dates")
    )
    return _stack(first, ["loaded", "positive", "complete"]).unionByName(_stack(last, ["deduplicated", "dates"]))


def _stack(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (stage, row_count) rows."""
    pairs = ", ".join(f"'{n}', {n}" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as (stage, row_count)")


# The same rules in plain SQL (DuckDB dialect) over a ``txn_staging`` table:
# a common-table-expression prefix that later queries select from. It states
# what the Spark plan above computes and is used to test it.
STAGED_ROWS_SQL = r"""
WITH flattened AS (
    SELECT customerid, productid, quantity, price, transactiondate AS time_text, paymentmethod,
           replace(storelocation, chr(10), ' ') AS storelocation, productcategory, discountapplied, totalamount
    FROM txn_staging
),
positive AS (
    SELECT * FROM flattened WHERE quantity > 0 AND price > 0
),
time_parts AS (
    SELECT *, regexp_extract(time_text,
        '^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9]|$)',
        ['mo', 'd', 'y', 'h', 'mi']) AS p
    FROM positive
),
parsed AS (
    SELECT customerid, productid, quantity, price, time_text,
           CASE WHEN TRY_CAST(p.h AS INTEGER) <= 23 AND TRY_CAST(p.mi AS INTEGER) <= 59 AND TRY_CAST(p.y AS INTEGER) >= 1
                THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', TRY_CAST(p.y AS INTEGER),
                     TRY_CAST(p.mo AS INTEGER), TRY_CAST(p.d AS INTEGER), TRY_CAST(p.h AS INTEGER),
                     TRY_CAST(p.mi AS INTEGER)) AS TIMESTAMP) END AS transactiondate,
           paymentmethod, storelocation, productcategory, discountapplied, totalamount
    FROM time_parts
),
complete AS (
    SELECT customerid, productid, quantity, price, transactiondate, paymentmethod, storelocation,
           productcategory, discountapplied, totalamount
    FROM parsed
    WHERE customerid IS NOT NULL AND productid IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
      AND transactiondate IS NOT NULL AND paymentmethod IS NOT NULL AND storelocation IS NOT NULL
      AND productcategory IS NOT NULL AND discountapplied IS NOT NULL AND totalamount IS NOT NULL
),
deduplicated AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customerid, productid, transactiondate
            ORDER BY quantity, price, paymentmethod, storelocation, productcategory, discountapplied,
                     totalamount) AS rn
        FROM complete) WHERE rn = 1
),
clean AS (
    SELECT customerid, productid, quantity, price, paymentmethod, storelocation, productcategory,
           discountapplied, totalamount,
           CAST(year(transactiondate) AS INTEGER) AS TransactionYear,
           CAST(month(transactiondate) AS INTEGER) AS TransactionMonth,
           CAST(day(transactiondate) AS INTEGER) AS TransactionDay,
           CAST(transactiondate AS DATE) AS TransactionDateonly
    FROM deduplicated
)
"""

CLEAN_TRANSACTIONS_SQL = STAGED_ROWS_SQL + "SELECT * FROM clean"
FLATTEN_STORE_NEWLINES_SQL = """
SELECT customerid, productid, quantity, price, transactiondate, paymentmethod,
       replace(storelocation, chr(10), ' ') AS storelocation, productcategory, discountapplied, totalamount
FROM txn_staging
"""
KEEP_POSITIVE_SQL = "SELECT * FROM txn_staging WHERE quantity > 0 AND price > 0"
PARSE_TRANSACTION_TIME_SQL = r"""
WITH texts AS (SELECT DISTINCT transactiondate FROM txn_staging),
p AS (
    SELECT transactiondate, regexp_extract(transactiondate,
        '^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9]|$)',
        ['mo', 'd', 'y', 'h', 'mi']) AS p
    FROM texts
)
SELECT transactiondate,
       CASE WHEN TRY_CAST(p.h AS INTEGER) <= 23 AND TRY_CAST(p.mi AS INTEGER) <= 59 AND TRY_CAST(p.y AS INTEGER) >= 1
            THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', TRY_CAST(p.y AS INTEGER),
                 TRY_CAST(p.mo AS INTEGER), TRY_CAST(p.d AS INTEGER), TRY_CAST(p.h AS INTEGER),
                 TRY_CAST(p.mi AS INTEGER)) AS TIMESTAMP) END AS parsed_time
FROM p
"""
DROP_INCOMPLETE_SQL = STAGED_ROWS_SQL + "SELECT * FROM complete"
DEDUPLICATE_TRANSACTIONS_SQL = STAGED_ROWS_SQL + "SELECT * FROM deduplicated"
STAGE_COUNTS_SQL = STAGED_ROWS_SQL + """
SELECT 'loaded' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM txn_staging
UNION ALL SELECT 'positive', count(*) FROM positive
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'deduplicated', count(*) FROM clean
UNION ALL SELECT 'dates', count(DISTINCT TransactionDateonly) FROM clean
"""
REJECTED_ROWS_WITH_REASON_SQL = r"""
WITH flattened AS (
    SELECT customerid, productid, quantity, price, transactiondate, paymentmethod,
           replace(storelocation, chr(10), ' ') AS storelocation, productcategory, discountapplied, totalamount,
           regexp_extract(transactiondate,
               '^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9]|$)',
               ['mo', 'd', 'y', 'h', 'mi']) AS p
    FROM txn_staging
),
parsed AS (
    SELECT * EXCLUDE (p),
           CASE WHEN TRY_CAST(p.h AS INTEGER) <= 23 AND TRY_CAST(p.mi AS INTEGER) <= 59 AND TRY_CAST(p.y AS INTEGER) >= 1
                THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', TRY_CAST(p.y AS INTEGER),
                     TRY_CAST(p.mo AS INTEGER), TRY_CAST(p.d AS INTEGER), TRY_CAST(p.h AS INTEGER),
                     TRY_CAST(p.mi AS INTEGER)) AS TIMESTAMP) END AS parsed_time
    FROM flattened
),
labelled AS (
    SELECT *, CASE
        WHEN NOT coalesce(quantity > 0 AND price > 0, false) THEN 'non_positive'
        WHEN parsed_time IS NULL THEN 'bad_time'
        WHEN customerid IS NULL OR productid IS NULL OR paymentmethod IS NULL OR storelocation IS NULL
          OR productcategory IS NULL OR discountapplied IS NULL OR totalamount IS NULL THEN 'incomplete'
        END AS reason
    FROM parsed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customerid, productid, parsed_time
        ORDER BY quantity, price, paymentmethod, storelocation, productcategory, discountapplied,
                 totalamount, transactiondate) AS rn
    FROM labelled WHERE reason IS NULL
)
SELECT customerid, productid, quantity, price, transactiondate, paymentmethod, storelocation,
       productcategory, discountapplied, totalamount, reason
FROM labelled WHERE reason IS NOT NULL
UNION ALL
SELECT customerid, productid, quantity, price, transactiondate, paymentmethod, storelocation,
       productcategory, discountapplied, totalamount, 'duplicate'
FROM ranked WHERE rn > 1
"""
CLEAN_LANDED_RAW_SQL = STAGED_ROWS_SQL.replace(
    "FROM txn_staging",
    """FROM (
        SELECT nullif(customerid, 'null') AS customerid, nullif(productid, 'null') AS productid, quantity,
               TRY_CAST(price AS DECIMAL(10,2)) AS price, nullif(transactiondate, 'null') AS transactiondate,
               nullif(paymentmethod, 'null') AS paymentmethod, nullif(storelocation, 'null') AS storelocation,
               nullif(productcategory, 'null') AS productcategory,
               TRY_CAST(discountapplied AS DECIMAL(5,2)) AS discountapplied,
               TRY_CAST(totalamount AS DECIMAL(10,2)) AS totalamount
        FROM warehouse_txn)""",
) + "SELECT * FROM clean"
