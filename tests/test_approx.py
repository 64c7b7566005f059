"""Approximate queries stay within their stated error of a brute-force answer."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sitecost.plans import jobs
from sitecost.sources.tables import Tables

from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_distinct_inputs_within_five_percent(spark, root):
    exact = {
        r[0]: r[1]
        for r in Tables.load(spark, root)
        .measurement_items.groupBy("company_id")
        .agg(F.count_distinct("input_code"))
        .collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_distinct_inputs_by_company(spark, root).collect()}
    assert set(approx) == set(exact)
    for company, n in exact.items():
        assert abs(approx[company] - n) <= max(1, 0.05 * n), (company, approx[company], n)


def test_price_quantiles_within_one_percent_of_rank(spark, root):
    t = Tables.load(spark, root)
    priced = (
        t.measurement_items.where(F.col("unit_price").isNotNull())
        .join(t.input_catalog.select("input_code", "input_type"), "input_code", "left")
        .select("input_type", "unit_price")
    )
    prices = {}
    for r in priced.collect():
        prices.setdefault(r[0], []).append(r[1])
    result = {r["input_type"]: r for r in jobs.approx_price_quantiles_by_input_type(spark, root).collect()}
    assert set(result) == set(prices)
    for kind, values in prices.items():
        values.sort()
        n = len(values)
        row = result[kind]
        assert row["n_lines"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = max(1, math.ceil(q * n))
            lo = sum(1 for v in values if v < got) + 1
            hi = sum(1 for v in values if v <= got)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n + 1, (kind, q, got, target, lo, hi)
