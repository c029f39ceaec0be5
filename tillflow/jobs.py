"""Runnable jobs: each takes a Spark session and the folder holding the input
tables, and returns the job's result as a DataFrame.

Jobs over transactions start from the staging table ``txn_staging`` and its
clean rows (:func:`tillflow.operators.cleaning.clean_transactions`); the
ingest audits start from the landed files ``csv_drops``. Reports over clean
rows can start from a published clean table instead, and so skip the cleaning:
pass ``table:<database>.<table>`` in place of the folder. Nothing here runs an
action unless the job itself must (writing tables, fitting a model), so a
caller can inspect or extend the plan before running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.timeparse import parse_minute
from tillflow.operators import (
    approx,
    baskets,
    checks,
    cleaning,
    customer_value,
    customers,
    ingest,
    measures,
    mix,
    models,
    quality,
    rankings,
    recovery,
    returns,
    standardize,
    star,
    timeseries,
)
from tillflow.plans import exports, incremental, versions, warehouse, workspace
from tillflow.sources import csv_records, staging_load
from tillflow.sources.tables import (
    read_csv_drops,
    read_landed_raw,
    read_staging,
    undo_import_spelling,
)
from tillflow.streaming.landed_files import LandedFileStream, land_table, landed_table_stream


#: Marks a data source as a published clean table.
CLEAN_TABLE = "table:"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    if data_dir.startswith(CLEAN_TABLE):
        return spark.table(data_dir.removeprefix(CLEAN_TABLE))
    return cleaning.clean_transactions(read_staging(spark, data_dir))


# Cleaning stages


def flatten_store_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with line feeds in store locations made spaces."""
    return cleaning.flatten_store_newlines(read_staging(spark, data_dir))


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with positive quantity and price."""
    return cleaning.keep_positive(read_staging(spark, data_dir))


def parse_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time text of the staging table with the minute it denotes."""
    texts = read_staging(spark, data_dir).select(S.TIME).distinct()
    return texts.withColumn("parsed_time", parse_minute(F.col(S.TIME)))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened, positive, parsed staging rows without nulls."""
    return cleaning.complete_rows(read_staging(spark, data_dir))


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete row per customer, product and parsed minute."""
    return cleaning.deduplicated_rows(read_staging(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows, written as transactions_done and read back."""
    return workspace.publish(_clean(spark, data_dir), "transactions_done")


def rejected_rows_with_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row cleaning drops, with the first rule it fails,
    written as a quarantine table and read back."""
    return workspace.publish(cleaning.rejected_rows(read_staging(spark, data_dir)), "quarantine")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each cleaning stage."""
    return cleaning.stage_counts(read_staging(spark, data_dir))


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one complete row before deduplication."""
    return quality.duplicate_key_groups(cleaning.complete_rows(read_staging(spark, data_dir)))


def standardize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions with one spelling per value, written as
    transactions_standard and read back."""
    return workspace.publish(standardize.standardize_transactions(read_staging(spark, data_dir)), "transactions_standard")


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every return with the latest earlier sale of the same customer and product."""
    return returns.match_returns_to_sales(read_staging(spark, data_dir))


# Star schema


def fact_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per clean transaction, written as fact_retail and read back."""
    return workspace.publish(star.fact_retail(_clean(spark, data_dir)), "fact_retail")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, payment method and store of every clean transaction, written as dim_customer."""
    return workspace.publish(star.dim_customer(_clean(spark, data_dir)), "dim_customer")


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method and store of each customer with the dates they held, written as dim_customer_history."""
    sales = standardize.standardize_transactions(read_staging(spark, data_dir))
    return workspace.publish(star.customer_history(sales), "dim_customer_history")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product id and category of every clean transaction, written as dim_product."""
    return workspace.publish(star.dim_product(_clean(spark, data_dir)), "dim_product")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date with a clean sale and its calendar parts, written as dim_date."""
    return workspace.publish(star.dim_date(_clean(spark, data_dir)), "dim_date")


# Sales measures


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of transactions, customers, units and revenue."""
    return measures.sales_totals(_clean(spark, data_dir))


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures per year."""
    return measures.sales_by_period(_clean(spark, data_dir), "year")


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures per year and month."""
    return measures.sales_by_period(_clean(spark, data_dir), "month")


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures per date."""
    return measures.sales_by_period(_clean(spark, data_dir), "day")


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures per product id."""
    return measures.sales_by(_clean(spark, data_dir), S.PRODUCT)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures per product category."""
    return measures.sales_by(_clean(spark, data_dir), S.CATEGORY)


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures per customer id."""
    return measures.sales_by(_clean(spark, data_dir), S.CUSTOMER)


def sales_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures per payment method."""
    return measures.sales_by(_clean(spark, data_dir), S.PAYMENT)


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures per store location."""
    return measures.sales_by(_clean(spark, data_dir), S.STORE)


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures per region code of the store address."""
    return measures.sales_by_region(_clean(spark, data_dir))


def sales_rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures by year, month and day with subtotals and a grand total."""
    return measures.sales_rollup_calendar(_clean(spark, data_dir))


def sales_cube_category_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales measures by category and payment method, each alone, and in total."""
    return measures.sales_cube_category_payment(_clean(spark, data_dir))


# Rankings and time series


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the highest revenue, ranked."""
    return rankings.top_customers_by_revenue(_clean(spark, data_dir))


def top_categories_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three categories with the highest revenue in each month."""
    return rankings.top_categories_per_month(_clean(spark, data_dir))


def top_stores_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stores with the highest revenue in each year."""
    return rankings.top_stores_per_year(_clean(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month with the preceding month's and the change."""
    return timeseries.monthly_revenue_growth(_clean(spark, data_dir))


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue against a year earlier, split into what changed it."""
    return timeseries.explain_revenue_change(standardize.standardize_transactions(read_staging(spark, data_dir)))


def running_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its running total from the start of the year."""
    return timeseries.running_revenue_by_day(_clean(spark, data_dir))


def moving_avg_revenue_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving average of daily revenue over calendar days."""
    return timeseries.moving_avg_revenue_7d(_clean(spark, data_dir))


def sales_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates between the first and last sale without a sale."""
    return timeseries.sales_calendar_gaps(_clean(spark, data_dir))


def sales_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated transactions and revenue by weekday and hour."""
    return timeseries.sales_by_weekday_hour(cleaning.deduplicated_rows(read_staging(spark, data_dir)))


# Customers


def customer_purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase date, active days and transactions per customer."""
    return customers.customer_purchase_span(_clean(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest gap between purchase days per repeat customer."""
    return customers.repeat_purchase_gaps(_clean(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored 1 to 5."""
    return customers.customer_rfm_scores(_clean(spark, data_dir))


def cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of cohorts by month of first purchase."""
    return customers.cohort_retention_monthly(_clean(spark, data_dir))


def customer_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores and payment methods per customer."""
    return customers.customer_store_count(_clean(spark, data_dir))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers seen with several (payment method, store) pairs, per pair."""
    return customers.customer_attribute_conflicts(_clean(spark, data_dir))


def customer_primary_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the payment method and store used most, for joins without fan-out."""
    return customers.customer_primary_attributes(_clean(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids seen with several categories, per category."""
    return customers.product_category_conflicts(_clean(spark, data_dir))


# Baskets and mix


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets holding each pair of products."""
    return baskets.basket_product_pairs(_clean(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, units and revenue per basket line count."""
    return baskets.basket_size_distribution(_clean(spark, data_dir))


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules between products of one basket."""
    return baskets.product_association_rules(_clean(spark, data_dir))


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount use and revenue per category."""
    return mix.discount_by_category(_clean(spark, data_dir))


def discount_effect_on_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the extra units per sale for each further point of discount."""
    return mix.discount_effect_on_units(_clean(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, units and revenue per unit-price band."""
    return mix.price_band_histogram(_clean(spark, data_dir))


def payment_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each payment method in each store's transactions."""
    return mix.payment_mix_by_store(_clean(spark, data_dir))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of monthly revenue."""
    return mix.category_share_by_month(_clean(spark, data_dir))


def recover_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that cleaning drops, where another form of time or the other amounts tell what is missing."""
    return recovery.recover_rejected_sales(read_staging(spark, data_dir))


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose total disagrees with price, quantity and discount."""
    return quality.total_amount_mismatches(_clean(spark, data_dir))


def text_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and payment spellings differing only in case or white space."""
    return quality.text_variant_report(_clean(spark, data_dir))


# Landed CSV files


def _drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_csv_drops(spark, data_dir)


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the landed files as ten unconverted text fields."""
    return csv_records.read_csv_records(_drops(spark, data_dir))


def malformed_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without ten fields or ending inside an unclosed quote."""
    return csv_records.malformed_records(_drops(spark, data_dir))


def ingest_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: header check, records, malformed records, bad times."""
    return ingest.ingest_audit_by_file(_drops(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per whole days between sale and landing."""
    return ingest.late_arrivals_report(_drops(spark, data_dir))


def duplicate_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files repeating an earlier file's text."""
    return ingest.duplicate_file_deliveries(_drops(spark, data_dir))


def revenue_restated_by_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month of sale as it grew with each month of landing files."""
    return ingest.revenue_restated_by_late_files(_drops(spark, data_dir))


def store_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and sale date: records landed against clean transactions kept."""
    return ingest.store_daily_reconciliation(_drops(spark, data_dir))


def load_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the landed files' records and append them to a staging table."""
    database = workspace.fresh_database(spark, "staging")
    return staging_load.load_csv_staging(_drops(spark, data_dir), database)


# Publishing: jobs that write tables and return them read back


def clean_landed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw warehouse table as the import landed it into the clean table."""
    raw = undo_import_spelling(read_landed_raw(spark, data_dir))
    return workspace.publish(cleaning.clean_transactions(raw), "transactions_done")


def import_staging_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the staging table into a raw table, in parallel."""
    database = workspace.fresh_database(spark, "raw")
    return warehouse.import_raw(read_staging(spark, data_dir), database)


def read_jdbc_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table read once in parallel ranges of its rows.

    Spark splits a Parquet copy into ranges of its files; a table that is
    still in the database is split by :func:`tillflow.sources.jdbc.read_jdbc`."""
    return read_staging(spark, data_dir)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the staging table and of the raw table copied from it."""
    staging = read_staging(spark, data_dir)
    raw = import_staging_raw(spark, data_dir)
    return checks.row_counts({"transactions": staging, "transactions_raw": raw})


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five staging rows, the first when ordered by every column."""
    return checks.preview(read_staging(spark, data_dir))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six warehouse tables in a new database; their row counts."""
    database = workspace.fresh_database(spark, "warehouse")
    return warehouse.build_warehouse(read_staging(spark, data_dir), database)


def publish_retail_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six warehouse tables in a new database and describe every column published."""
    database = workspace.fresh_database(spark, "retail")
    return warehouse.publish_database(read_staging(spark, data_dir), database)


def warehouse_from_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the landed files to the staging table and rebuild the warehouse from all its rows; the clean table."""
    database = workspace.fresh_database(spark, "folder")
    return versions.warehouse_from_files(_drops(spark, data_dir), database, existing=read_staging(spark, data_dir))


def keyed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish keyed dimensions and the keyed fact; the fact read back."""
    database = workspace.fresh_database(spark, "keyed")
    return warehouse.publish_keyed_star(_clean(spark, data_dir), database)


def partitioned_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows written to year/month folders, read back."""
    path = workspace.fresh_path(spark, "fact-by-month")
    return exports.export_fact_by_month(star.fact_retail(_clean(spark, data_dir)), path)


def incremental_merge_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files merged by landing day into a keyed clean table."""
    root = workspace.fresh_path(spark, "merge")
    return incremental.merge_new_transactions(_drops(spark, data_dir), f"{root}/table", f"{root}/log")


def reprocess_late_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A date-partitioned fact table built from the files landed before the
    middle landing time, then brought current by rebuilding only the dates
    the later files touch."""
    drops = _drops(spark, data_dir)
    cutoff = drops.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    records, fact = (workspace.fresh_path(spark, label) for label in ("records-by-date", "fact-by-date"))
    early = drops.filter(F.col("landed_at") < F.lit(cutoff))
    late = drops.filter(F.col("landed_at") >= F.lit(cutoff))
    for files in (early, late):
        incremental.add_records(csv_records.staging_rows(files), records, fact)
    return incremental.read_fact_by_date(spark, fact)


# Approximate and sampled reports


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return approx.approx_distinct_customers_by_month(_clean(spark, data_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per category."""
    return approx.approx_amount_quantiles_by_category(_clean(spark, data_dir))


def heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least one percent of clean transactions."""
    return approx.heavy_hitter_customers(_clean(spark, data_dir))


def stratified_sample_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of clean rows in every category."""
    return approx.stratified_sample_by_category(_clean(spark, data_dir))


# Models


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments by recency, frequency and spend (k-means)."""
    return models.customer_segments_kmeans(_clean(spark, data_dir))


def customer_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability per customer of no purchase in the next 90 days."""
    return models.customer_churn_scoring(_clean(spark, data_dir))


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer will spend in the next 180 days, with a backtest."""
    return customer_value.customer_value_forecast(_clean(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue forecast per category for the next 28 days."""
    return models.daily_revenue_forecast(_clean(spark, data_dir))


def transaction_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with amount, quantity or discount flags unusual for their group."""
    return models.transaction_anomaly_flags(_clean(spark, data_dir))


# Streams over the landed files


def _streamed(spark: SparkSession, data_dir: str) -> LandedFileStream:
    """Land the files on shared storage and stream them to the end."""
    root = workspace.fresh_path(spark, "stream")
    land_table(read_csv_drops(spark, data_dir), f"{root}/landing")
    stream = LandedFileStream(f"{root}/tables")
    stream.start(landed_table_stream(spark, f"{root}/landing"), f"{root}/checkpoint").awaitTermination()
    return stream


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files streamed into the raw table, each exactly once."""
    return _streamed(spark, data_dir).raw(spark)


def stream_clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed clean rows: first arrivals, without late records."""
    return _streamed(spark, data_dir).clean(spark)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per day, kept current by the stream."""
    return _streamed(spark, data_dir).daily(spark)


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per store and hour from the stream."""
    return _streamed(spark, data_dir).hourly(spark)
