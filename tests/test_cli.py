"""The command-line runner."""

import pathlib
import tempfile

from tests.compare import assert_same_bag
from tillflow import __main__ as cli
from tillflow import jobs
from tillflow import schema as S
from tillflow.plans import warehouse, workspace


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert "sales_by_month" in out and "build_warehouse" in out
    assert all(len(line.split(maxsplit=1)) == 2 for line in out.strip().splitlines())


def test_run_writes_the_result(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    assert cli.main(["sales_by_year", sf0001, "--output", target]) == 0
    written = spark.read.parquet(target)
    assert written.columns == ["TransactionYear", "transactions", "customers", "units", "revenue"]
    assert written.count() > 0


def folders(spark):
    """Everything the library keeps in its shared folder, two levels deep."""
    root = pathlib.Path(workspace.work_root(spark).removeprefix("file:"))
    return {str(p) for pattern in ("*", "databases/*") for p in root.glob(pattern)}


def test_publish_to_a_named_table_and_report_from_it(spark, sf0001):
    publish = ["clean_transactions", sf0001, "--table", "shop.clean", "--mode", "overwrite"]
    cli.main(publish)
    before = folders(spark)
    assert cli.main(publish) == 0
    assert folders(spark) == before
    for report in (jobs.sales_by_month, jobs.customer_primary_attributes):
        assert_same_bag(report(spark, "table:shop.clean").collect(), report(spark, sf0001).collect(), report.__name__)


def test_build_a_named_warehouse(spark, sf0001, capsys):
    for _ in range(2):
        assert cli.main(["build_warehouse", sf0001, "--database", "named_shop", "--mode", "overwrite"]) == 0
    assert {t.name for t in spark.catalog.listTables("named_shop")} == set(warehouse.TARGETS)


def test_import_a_folder_of_csv_files(spark):
    """Two made-up files, one in a subfolder."""
    folder = pathlib.Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "north").mkdir()
    for name, customer in (("a.csv", 1), ("north/b.csv", 2)):
        (folder / name).write_text(f'{S.CSV_HEADER}\n{customer},A,2,1.50,1/2/2024 9:30,Cash,"1 Road\nTown",Toys,0,3.00\n')
    for _ in range(2):
        assert cli.main(["import_csv_folder", str(folder), "--table", "shop.landed", "--mode", "append"]) == 0
    rows = spark.table("shop.landed").collect()
    assert sorted(r.customerid for r in rows) == ["1", "1", "2", "2"]
    assert {r.storelocation for r in rows} == {"1 Road Town"}
