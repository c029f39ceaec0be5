"""Run a job from the command line.

    python -m tillflow list
    python -m tillflow sales_by_month /data/retail --show 20
    python -m tillflow build_warehouse /data/retail
    python -m tillflow build_warehouse /data/retail --database retail --mode overwrite
    python -m tillflow clean_transactions /data/retail --table retail.transactions_done
    python -m tillflow sales_by_month table:retail.transactions_done --output /data/out/months --format csv
    python -m tillflow import_csv_folder /landing/pos --table retail.transactions --mode append
    python -m tillflow import_database jdbc:mysql://host/shop --source-table transactions \\
        --split-column totalamount --user reader --table retail.transactions_raw
    python -m tillflow publish_database jdbc:mysql://host/shop --source-table transactions \\
        --split-column totalamount --user reader --database retail --mode overwrite
    python -m tillflow load_csv_folder /landing/pos --database retail

A job reads its input tables from the folder SOURCE (``<name>.parquet``), or
its clean rows from a published table (``table:<name>``). ``--output`` writes
the result to a path and ``--table`` to a catalog table, failing if it exists
unless ``--mode`` says otherwise, and the run's intermediate tables are then
deleted; without either, the first rows are printed. A database password is
read from the environment variable DATABASE_PASSWORD. The session
comes from ``SparkSession.builder.getOrCreate()``, so spark-submit options
and cluster settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from tillflow import jobs
from tillflow.plans import catalog, versions, warehouse, workspace
from tillflow.sources import csv_lines, csv_records, jdbc
from tillflow.sources.tables import read_staging


def import_csv_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Typed staging rows of all CSV files below a folder."""
    records = csv_lines.read_records(spark, args.source).where("record_no > 0")
    return csv_records.staging_of_records(csv_records.with_fields(records))


def import_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """A whole database table, read in parallel ranges of one column."""
    properties = {"user": args.user, "password": os.environ.get("DATABASE_PASSWORD")}
    properties = {name: value for name, value in properties.items() if value}
    return jdbc.import_table(spark, args.source, args.source_table, properties, args.split_column)


def publish_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import a whole database table and publish the six warehouse tables from it."""
    return warehouse.publish_database(import_database(spark, args), args.database or "retail", args.mode)


def load_csv_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a folder's new CSV files to the staging table and switch readers to a rebuilt warehouse."""
    return versions.warehouse_from_files(csv_records.read_landed_files(spark, args.source), args.database or "retail")


IMPORTS = {
    "import_csv_folder": import_csv_folder,
    "import_database": import_database,
    "publish_database": publish_database,
    "load_csv_folder": load_csv_folder,
}


def job_names() -> list[str]:
    own = [
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    ]
    return sorted([*own, *IMPORTS])


def summary(doc: str | None) -> str:
    """The first paragraph of a docstring on one line."""
    paragraph = (doc or "").strip().split("\n\n")[0]
    return " ".join(line.strip() for line in paragraph.splitlines())


def result_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.job in IMPORTS:
        return IMPORTS[args.job](spark, args)
    if args.job == "build_warehouse" and args.database:
        return warehouse.build_warehouse(read_staging(spark, args.source), args.database, args.mode)
    return getattr(jobs, args.job)(spark, args.source)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillflow", description="Run a tillflow job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source", nargs="?", help="folder of input tables, table:<name>, CSV folder or database URL")
    parser.add_argument("--output", help="write the result to this path")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--table", help="write the result to this catalog table (database.table)")
    parser.add_argument("--database", help="the database that build_warehouse, publish_database and load_csv_folder build")
    parser.add_argument("--mode", default="errorifexists", help="write mode of --output, --table and --database")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--source-table", help="import_database: the table to read")
    parser.add_argument("--split-column", help="import_database: numeric column whose ranges are read in parallel")
    parser.add_argument("--user", help="import_database: the database user")
    args = parser.parse_args(argv)

    if args.job == "list":
        for name in job_names():
            print(f"{name:40s} {summary((IMPORTS.get(name) or getattr(jobs, name)).__doc__)}")
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see 'python -m tillflow list'")
    if not args.source:
        parser.error("source is required")
    if args.job in ("import_database", "publish_database") and not (args.source_table and args.split_column):
        parser.error(f"{args.job} needs --source-table and --split-column")
    if args.table and args.table.count(".") != 1:
        parser.error("--table takes database.table")
    if args.database and args.job not in ("build_warehouse", "publish_database", "load_csv_folder"):
        parser.error("--database is for jobs that build a warehouse; other jobs take --table")

    spark = SparkSession.builder.appName(f"tillflow {args.job}").getOrCreate()
    result = result_of(spark, args)
    if args.output:
        result.write.format(args.format).mode(args.mode).save(args.output)
    if args.table:
        catalog.ensure_database(spark, args.table.split(".")[0])
        catalog.write_table(result, args.table, args.mode)
    if not (args.output or args.table):
        result.show(args.show, truncate=False)
    workspace.remove_intermediates(spark, published=bool(args.output or args.table))
    return 0


if __name__ == "__main__":
    sys.exit(main())
