"""Withdrawing landed files from the merged clean table (files made up for the test)."""

from datetime import datetime

import pytest

from tests.compare import assert_same_bag
from tillflow import schema as S
from tillflow.plans import incremental, workspace
from tillflow.plans.withdrawal import WithdrawableSales


def landed(spark, files):
    """Files given as name: (landing day in March, sales as customer, day in February, quantity)."""
    rows = []
    for i, (name, (day, sales)) in enumerate(files.items()):
        lines = [f"{c},A,{n},10.00,2/{d}/2023 9:05,Cash,Main St,Books,0,{10 * n}" for c, d, n in sales]
        rows.append((i, name, datetime(2023, 3, day, 12), "\n".join([S.CSV_HEADER, *lines, ""])))
    return spark.createDataFrame(rows, "file_id long, file_name string, landed_at timestamp, body string")


FILES = {
    "first": (1, [("ann", 1, 5), ("bob", 1, 5), ("only here", 7, 1)]),
    "same day": (1, [("ann", 1, 3), ("cat", 2, 1)]),
    "later": (2, [("ann", 1, 1), ("bob", 1, 1), ("bob", 1, 2), ("dan", 3, 1)]),
    "copy of later": (3, [("ann", 1, 1), ("bob", 1, 1), ("bob", 1, 2), ("dan", 3, 1)]),
    "empty": (3, []),
}


@pytest.fixture
def sales(spark):
    table = WithdrawableSales(spark, workspace.fresh_path(spark, "withdrawable"))
    assert table.sales().count() == 0
    table.merge(landed(spark, FILES))
    return table


def names(spark, *files):
    return spark.createDataFrame([(f,) for f in files], "file_name string")


def check(spark, table, *withdrawn):
    root = workspace.fresh_path(spark, "plain")
    others = {name: file for name, file in FILES.items() if name not in withdrawn}
    want = incremental.merge_new_transactions(landed(spark, others), f"{root}/table", f"{root}/log")
    assert_same_bag(table.sales().collect(), want.collect(), str(withdrawn))


def test_withdrawals_add_up(spark, sales):
    check(spark, sales)
    sales.withdraw(names(spark, "first"))
    check(spark, sales, "first")
    sales.withdraw(names(spark, "later", "first", "never landed"))
    check(spark, sales, "first", "later")
    sales.merge(landed(spark, FILES))
    check(spark, sales, "first", "later")
    sales.withdraw(names(spark, *FILES))
    assert sales.sales().count() == 0


def test_file_named_before_it_lands_still_counts(spark, sales):
    sales.withdraw(names(spark, "new"))
    sales.merge(landed(spark, {"new": (9, [("eve", 5, 1)])}))
    assert sales.sales().where("customerid = 'eve'").count() == 1


def test_stopped_steps_are_finished_by_running_them_again(spark, sales, monkeypatch):
    def stop(self, touching):
        raise KeyboardInterrupt

    late = landed(spark, {"late": (9, [("eve", 5, 1), ("eve", 5, 2)])})
    for step in (lambda: sales.merge(late), lambda: sales.withdraw(names(spark, "first"))):
        with monkeypatch.context() as patch:
            patch.setattr(WithdrawableSales, "_rebuild", stop)
            with pytest.raises(KeyboardInterrupt):
                step()
        step()
    assert [r.quantity for r in sales.sales().where("customerid = 'eve'").collect()] == [1]
    sales.withdraw(names(spark, "late"))
    check(spark, sales, "first")
