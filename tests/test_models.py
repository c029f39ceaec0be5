"""Rank scores, approximate reports, samples and models against brute force
or held-out data."""

import collections
import datetime
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators import approx, cleaning, customer_value, rankings
from tillflow.sources.tables import read_staging


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return cleaning.clean_transactions(read_staging(spark, sf001)).cache()


def brute_scores(values, tiles=5):
    n = len(values)
    ordered = sorted(values)
    first = {}
    for i, v in enumerate(ordered):
        first.setdefault(v, i + 1)
    return [1 + (tiles * (first[v] - 1)) // n for v in values]


@pytest.mark.parametrize("distinct", [3, 40, 5000])
def test_tile_scores_match_brute_force(spark, distinct):
    rng = random.Random(distinct)
    values = [Decimal(rng.randrange(distinct)) / 4 for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v decimal(12,2)")
    got = {r.id: r.score for r in rankings.tile_scores(df, "v", "score", buckets=16).collect()}
    want = brute_scores(values)
    assert [got[i] for i in range(len(values))] == want


def test_approx_distinct_within_error(clean):
    exact = {(r[0], r[1]): r[2] for r in clean.groupBy(S.YEAR, S.MONTH).agg(F.count_distinct(S.CUSTOMER)).collect()}
    est = {(r[0], r[1]): r[2] for r in approx.approx_distinct_customers_by_month(clean).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.05 and sum(errors) / len(errors) <= 0.02


def test_approx_quantiles_rank_error(clean):
    pdf = clean.select(S.CATEGORY, S.TOTAL).toPandas()
    got = {r[0]: r for r in approx.approx_amount_quantiles_by_category(clean).collect()}
    assert set(got) == set(pdf[S.CATEGORY])
    for category, group in pdf.groupby(S.CATEGORY):
        values = np.sort(group[S.TOTAL].astype(float).to_numpy())
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = float(got[category][col])
            low, high = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1


def test_heavy_hitters_exact(clean):
    n = clean.count()
    counts = {r[0]: r[1] for r in clean.groupBy(S.CUSTOMER).count().collect()}
    want = {c: k for c, k in counts.items() if k >= 0.01 * n}
    got = {r[0]: r[1] for r in approx.heavy_hitter_customers(clean).collect()}
    assert got == want


def test_stratified_sample_reproducible(clean):
    a = collections.Counter(tuple(r) for r in approx.stratified_sample_by_category(clean, 0.1).collect())
    b = collections.Counter(tuple(r) for r in approx.stratified_sample_by_category(clean.repartition(3), 0.1).collect())
    assert a == b
    share = sum(a.values()) / clean.count()
    assert 0.08 < share < 0.12
    small = approx.stratified_sample_by_category(clean, 0.0001)
    assert small.select(S.CATEGORY).distinct().count() == clean.select(S.CATEGORY).distinct().count()


def test_association_rules_brute_force(clean):
    import itertools

    from tillflow.operators import baskets

    sets = [frozenset(r.items) for r in baskets.basket_sets(clean).collect()]
    total = len(sets)
    support = collections.Counter()
    for items in sets:
        for size in range(1, len(items) + 1):
            for subset in itertools.combinations(sorted(items), size):
                support[frozenset(subset)] += 1
    want = {}
    for itemset, count in support.items():
        if len(itemset) < 2 or count * 1000 < total:
            continue
        for y in itemset:
            x = itemset - {y}
            if count * 5 >= support[x]:
                confidence = count / support[x]
                want[(tuple(sorted(x)), y)] = (count / total, confidence, confidence / (support[frozenset([y])] / total))
    got = {
        (tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
        for r in baskets.product_association_rules(clean).collect()
    }
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values)


def test_customer_value_beats_simple_forecasts(spark, clean):
    found = customer_value.customer_value_forecast(clean).toPandas()
    rows = clean.select(S.CUSTOMER, S.DATE, S.TOTAL).toPandas()
    latest, days = rows[S.DATE].max(), datetime.timedelta(days=180)
    last = rows[rows[S.DATE] > latest - days].groupby(S.CUSTOMER)[S.TOTAL].sum()
    before = rows[(rows[S.DATE] <= latest - days) & (rows[S.DATE] > latest - 2 * days)].groupby(S.CUSTOMER)[S.TOTAL].sum()
    assert set(found[S.CUSTOMER]) == set(rows[S.CUSTOMER]) and len(found) == rows[S.CUSTOMER].nunique()
    assert (found.actual_revenue == found[S.CUSTOMER].map(last).fillna(Decimal(0))).all()
    known = set(rows[rows[S.DATE] <= latest - days][S.CUSTOMER])
    assert (found.backtest_revenue.notna() == found[S.CUSTOMER].isin(known)).all()
    assert np.isfinite(found.predicted_revenue).all() and (found.predicted_revenue >= 0).all()
    tested = found[found.backtest_revenue.notna()]
    actual = tested.actual_revenue.astype(float)
    repeated = tested[S.CUSTOMER].map(before).fillna(0).astype(float)
    error = (tested.backtest_revenue - actual).abs().mean()
    assert error < 0.9 * (repeated - actual).abs().mean() and error < 0.9 * (actual.median() - actual).abs().mean()
    assert customer_value.customer_value_forecast(clean.limit(0)).count() == 0
    assert customer_value.customer_value_forecast(clean.limit(1)).first().predicted_revenue >= 0
