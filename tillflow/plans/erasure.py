"""Erasing customers from everything a later load or rebuild could start from.

Cleaning a warehouse alone would not last: the next load of the landed files, or
the next rebuild from the staging table, would bring the customers back. So the
files are rewritten first, then the staging table, and the warehouse is rebuilt
from what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.plans import catalog, warehouse
from tillflow.plans.workspace import materialize
from tillflow.sources import csv_records
from tillflow.sources.staging_load import STAGING_TABLE

#: The table of landed files: file_id, file_name, landed_at and body.
FILES_TABLE = "landed_files"


def _customer_of(record: Column) -> Column:
    field = F.regexp_extract(F.concat(F.lit(","), record), "^" + csv_records.FIELD_PATTERN, 1)
    return F.trim(csv_records.unquote(field))


def _listed(customers: DataFrame) -> DataFrame:
    """The ids in column ``customerid``, each once, without spaces around them."""
    return customers.select(F.trim(S.CUSTOMER).alias("listed")).where("listed <> ''").distinct()


def erase_from_files(drops: DataFrame, customers: DataFrame) -> DataFrame:
    """Landed files without the records of the listed ``customers``, and how many
    went (``erased_records``).

    A record goes with its own line end. The byte-order mark, the header and all
    other records keep every character. Only ids are joined, each file's own
    with the list; the texts are cut where they are."""
    text = csv_records.strip_byte_order_mark(F.col("body"))
    mark = F.when(F.col("body").startswith(csv_records.BYTE_ORDER_MARK), csv_records.BYTE_ORDER_MARK).otherwise("")

    def matches(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(csv_records.RECORD_PATTERN), group)

    # Files with the same text may share one entry: it names the same customers.
    content = F.xxhash64("body").alias("content")
    present = drops.select(content, F.explode(F.array_distinct(F.transform(matches(1), _customer_of))).alias("listed"))
    found = present.join(_listed(customers), "listed").groupBy("content").agg(F.collect_set("listed").alias("gone"))

    records = F.arrays_zip(matches(0).alias("whole"), matches(1).alias("record"))
    stays = F.filter(records, lambda r, i: (i == 0) | ~F.array_contains("gone", _customer_of(r["record"])))
    cut = drops.select("*", content).join(found, "content", "left").withColumn("stays", F.when(F.col("gone").isNotNull(), stays))
    return cut.select(
        *[c for c in drops.columns if c != "body"],
        F.when(F.col("gone").isNull(), F.col("body"))
        .otherwise(F.concat(mark, F.array_join(F.transform("stays", lambda r: r["whole"]), "")))
        .alias("body"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size(matches(0)) - F.size("stays")).cast("long").alias("erased_records"),
    )


def erase_from_rows(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``rows`` without those of the listed ``customers``; rows without an id stay."""
    return rows.join(_listed(customers), F.trim(S.CUSTOMER) == F.col("listed"), "left_anti")


def erase_customers(customers: DataFrame, database: str) -> DataFrame:
    """Erase customers from the landed files, the staging table and the six
    warehouse tables of ``database``; the files as they are now, with
    ``erased_records``.

    Running it again changes nothing. What stays of a table is complete in the
    shared folder before the table is replaced."""
    spark = customers.sparkSession
    files, staging = f"{database}.{FILES_TABLE}", f"{database}.{STAGING_TABLE}"
    customers = materialize(customers.select(S.CUSTOMER), "customers-to-erase")  # the list may come from these very tables
    rewritten = materialize(erase_from_files(spark.table(files), customers), "files-left")
    catalog.write_table(rewritten.drop("erased_records"), files, "overwrite")
    catalog.write_table(materialize(erase_from_rows(spark.table(staging), customers), "rows-left"), staging, "overwrite")
    warehouse.build_warehouse(spark.table(staging), database, "overwrite")
    return rewritten
