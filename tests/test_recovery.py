"""Repairs of rejected sales on hand-worked rows (all made up for the test)."""

from datetime import datetime
from decimal import Decimal

from tillflow import schema as S
from tillflow.operators.recovery import recover_rejected_sales


def sale(customer, time, quantity=1, price="10.00", discount="0.00", total="10.00"):
    def number(text):
        return None if text is None else Decimal(text)

    return (customer, "A", quantity, number(price), time, "Cash", "Main St", "Books", number(discount), number(total))


def recovered(spark, *rows):
    found = recover_rejected_sales(spark.createDataFrame(rows, S.STAGING_SCHEMA)).collect()
    assert len({(r.customerid, r.transaction_time) for r in found}) == len(found)
    return {r.customerid: r for r in found}


def test_times_in_other_forms(spark):
    texts = ["3/14/23 9:05", " 03/14/23 09:05:59 PM", "2023-03-14 09:05:00", "2023-3-14 9:05", "14/3/23 9:05", "3/14/23 24:00", "2/30/23 9:05", "unknown", None]
    found = recovered(spark, *[sale(str(i), text) for i, text in enumerate(texts)])
    assert {k: r.transaction_time for k, r in found.items()} == dict.fromkeys("012", datetime(2023, 3, 14, 9, 5))
    assert all(r.time_repaired and not r.amount_repaired for r in found.values())


def test_missing_amounts(spark):
    time = "3/14/2023 9:05"
    found = recovered(
        spark,
        sale("half a cent up", time, 1, "0.10", "5.00", None),  # 0.095
        sale("negative half down", time, 1, "0.10", "105.00", None),  # -0.005
        sale("third", time, 3, "1.00", None, "2.00"),  # 33.333...
        sale("half a point", time, 1, "200.00", None, "199.99"),  # 0.005
        sale("above full price", time, 1, "200.00", None, "200.01"),  # -0.005
        sale("total too large", time, 2_000_000_000, "99999999.99", "0.00", None),
        sale("discount too large", time, 1, "0.01", None, "-99999999.99"),
        sale("both missing", time, 1, "1.00", None, None),
        sale("no quantity", time, None, "1.00", None, "1.00"),
    )
    assert {k: str(found[k].totalamount) for k in ("half a cent up", "negative half down")} == {
        "half a cent up": "0.10",
        "negative half down": "-0.01",
    }
    assert {k: str(found[k].discountapplied) for k in ("third", "half a point", "above full price")} == {
        "third": "33.33",
        "half a point": "0.01",
        "above full price": "-0.01",
    }
    assert len(found) == 5
    assert all(r.amount_repaired and not r.time_repaired for r in found.values())


def test_clean_sales_come_first(spark):
    found = recovered(
        spark,
        sale("sold", "3/14/2023 9:05", 5),
        sale("sold", "3/14/23 9:05", 1),
        sale("twice", "2023-03-14 09:05", 2, total="20.00"),
        sale("twice", "3/14/2023 9:05", 2, discount=None, total="20.00"),
        sale("twice", "3/14/23 9:05", 3, total="30.00"),
    )
    assert list(found) == ["twice"]
    assert (found["twice"].quantity, found["twice"].time_repaired, found["twice"].amount_repaired) == (2, False, True)
