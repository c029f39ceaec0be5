"""Calendar reports on made-up clean rows with missing days and months."""

import datetime
from decimal import Decimal

import pytest

from tillflow import schema as S
from tillflow.operators import timeseries


@pytest.fixture(scope="module")
def clean(spark):
    # Made-up sales: 2023-01-30, 2023-01-31, 2023-02-03, 2023-04-01 (March has none).
    rows = []
    for day, total in [
        (datetime.date(2023, 1, 30), "10.00"),
        (datetime.date(2023, 1, 31), "5.50"),
        (datetime.date(2023, 1, 31), "4.50"),
        (datetime.date(2023, 2, 3), "7.00"),
        (datetime.date(2023, 4, 1), "1.00"),
    ]:
        rows.append(("c1", "A", 1, Decimal(total), "Cash", "S", "Books", Decimal("0"), Decimal(total),
                     day.year, day.month, day.day, day))
    fields = ", ".join(
        f"{c} {t}" for c, t in zip(
            S.CLEAN_COLUMNS,
            ["string", "string", "int", "decimal(10,2)", "string", "string", "string", "decimal(5,2)",
             "decimal(10,2)", "int", "int", "int", "date"],
        )
    )
    return spark.createDataFrame(rows, fields)


def test_gaps(clean):
    got = sorted((r.gap_date, r.weekday) for r in timeseries.sales_calendar_gaps(clean).collect())
    want = []
    d = datetime.date(2023, 1, 30)
    sales = {datetime.date(2023, 1, 30), datetime.date(2023, 1, 31), datetime.date(2023, 2, 3), datetime.date(2023, 4, 1)}
    while d <= datetime.date(2023, 4, 1):
        if d not in sales:
            want.append((d, d.isoweekday()))
        d += datetime.timedelta(days=1)
    assert got == want


def test_moving_average_counts_missing_days_as_zero(clean):
    got = {r[0]: r[1] for r in timeseries.moving_avg_revenue_7d(clean).collect()}
    assert got == {
        datetime.date(2023, 1, 30): 10.0 / 7,
        datetime.date(2023, 1, 31): 20.0 / 7,
        datetime.date(2023, 2, 3): 27.0 / 7,
        datetime.date(2023, 4, 1): 1.0 / 7,
    }


def test_growth_needs_the_preceding_calendar_month(clean):
    got = {(r[0], r[1]): (r.revenue, r.prev_revenue, r.growth) for r in timeseries.monthly_revenue_growth(clean).collect()}
    assert got == {
        (2023, 1): (Decimal("20.00"), None, None),
        (2023, 2): (Decimal("7.00"), Decimal("20.00"), (7.0 - 20.0) / 20.0),
        (2023, 4): (Decimal("1.00"), None, None),
    }
