"""Properties of the distributed building blocks, on small frames the tests
build (with ties, NULLs and one value that holds a third of the rows)."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopsight.functions import ratio
from shopsight.operators import membership
from shopsight.operators.components import component_labels, connected_components, with_group_sizes
from shopsight.operators.quantiles import exact_percentiles
from shopsight.operators.ranking import SortKey, with_global_row_number, with_ntiles


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1, 3001):
        hot = i % 3 == 0  # a third of all rows share one value
        value = 5 if hot else rng.randint(0, 400)
        amount = None if i % 97 == 0 else round(rng.uniform(-50, 900), 2)
        rows.append((i, value, amount))
    return spark.createDataFrame(rows, "id long, value long, amount double")


@pytest.mark.parametrize("ranges", [None, 1, 5, 40])
def test_ntiles_equal_spark_ntile(skewed, ranges):
    ours = with_ntiles(
        skewed,
        {"t_asc": [SortKey("value")], "t_desc": [SortKey("value", descending=True)]},
        tiebreak="id",
        ranges=ranges,
    )
    w_asc = Window.orderBy("value", "id")
    w_desc = Window.orderBy(F.desc("value"), "id")
    expected = skewed.select("id", F.ntile(5).over(w_asc).alias("e_asc"), F.ntile(5).over(w_desc).alias("e_desc"))
    diff = ours.join(expected, "id").where((F.col("t_asc") != F.col("e_asc")) | (F.col("t_desc") != F.col("e_desc")))
    assert diff.count() == 0
    assert ours.count() == skewed.count()


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 11, 60])
def test_ntiles_small_counts(spark, n):
    df = spark.createDataFrame([(i, i % 3) for i in range(n)], "id long, v long")
    ours = with_ntiles(df, {"t": [SortKey("v")]}, "id", ranges=30)
    expected = df.select("id", F.ntile(5).over(Window.orderBy("v", "id")).alias("e"))
    assert ours.join(expected, "id").where(F.col("t") != F.col("e")).count() == 0


def test_global_row_number_with_nulls_last(spark):
    df = spark.createDataFrame([(i, None if i % 4 == 0 else i % 7) for i in range(1, 200)], "id long, v long")
    numbered, n = with_global_row_number(df, [SortKey("v", nulls_last=True)], "id", ranges=13)
    got = [r["id"] for r in numbered.orderBy("row_number").collect()]
    expected = [r["id"] for r in df.orderBy(F.asc_nulls_last("v"), "id").collect()]
    assert n == 199 and got == expected


@pytest.mark.parametrize("fractions", [[0.25, 0.5, 0.75], [0.0, 0.01, 0.99, 1.0]])
def test_percentiles_equal_numpy_for_any_number_of_ranges(skewed, fractions):
    values = np.array([r["amount"] for r in skewed.where("amount IS NOT NULL").collect()])
    expected = [float(np.quantile(values, q)) for q in fractions]
    for ranges in (None, 1, 25):
        assert exact_percentiles(skewed, "amount", fractions, ranges) == pytest.approx(expected, rel=1e-12)


def test_percentiles_of_empty_input(spark):
    df = spark.createDataFrame([(None,)], "amount double")
    assert exact_percentiles(df, "amount", [0.5]) == [None]


def _union_find(n_ids, links):
    parent = list(range(n_ids + 1))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in range(1, n_ids + 1)}


def test_components_match_union_find_with_hot_key(spark):
    rng = random.Random(3)
    n = 600
    memberships = []
    for i in range(1, n + 1):
        if i % 3 == 0:
            memberships.append((i, "hot"))  # a third of the records share one key
        memberships.append((i, f"k{rng.randint(0, 250)}"))
        if i % 11 == 0:
            memberships.append((i, f"chain{i // 22}"))
    by_key = {}
    for i, k in memberships:
        by_key.setdefault(k, []).append(i)
    links = [(ids[0], other) for ids in by_key.values() for other in ids[1:]]
    expected = _union_find(n, links)
    ids = spark.createDataFrame([(i,) for i in range(1, n + 1)], "id long")
    mem = spark.createDataFrame(memberships, "id long, link_key string")
    got = {r["id"]: r["label"] for r in component_labels(ids, mem).collect()}
    assert got == expected
    sizes = with_group_sizes(component_labels(ids, mem))
    counts = {}
    for label in expected.values():
        counts[label] = counts.get(label, 0) + 1
    assert all(r["group_size"] == counts[r["label"]] for r in sizes.collect())


def test_components_follow_long_shuffled_chains(spark):
    n = 2000
    order = list(range(1, n + 1))
    random.Random(5).shuffle(order)
    ids = spark.createDataFrame([(i,) for i in order], "id long")
    chain = [(order[i + d], f"c{i}") for i in range(n - 1) for d in (0, 1)]
    labels = component_labels(ids, spark.createDataFrame(chain, "id long, link_key string"))
    assert {r["label"] for r in labels.collect()} == {1}
    assert labels.count() == n


def test_components_of_no_edges_null_ends_and_loops(spark):
    empty = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "a long, b long")
    assert connected_components(empty).count() == 0
    pairs = spark.createDataFrame([(5, 2), (2, 5), (5, 9), (7, 8)], "a long, b long")
    assert sorted(map(tuple, connected_components(pairs).collect())) == [(2, 2), (5, 2), (7, 7), (8, 7), (9, 2)]


def test_date_helpers(spark):
    from shopsight.functions import calendar_months, whole_years

    rows = [
        (dt.date(2024, 1, 1), dt.date(2024, 2, 28), 1, 0),
        (dt.date(2024, 3, 1), dt.date(2024, 2, 2), 0, 0),
        (dt.date(2024, 3, 1), dt.date(2024, 1, 31), -1, 0),
        (dt.date(2024, 1, 1), dt.date(2025, 2, 1), 13, 1),
        (dt.date(2024, 2, 29), dt.date(2025, 2, 28), 11, 0),
    ]
    df = spark.createDataFrame(rows, "a date, b date, months int, years int")
    got = df.select(calendar_months("a", "b").alias("m"), whole_years("a", "b").alias("y"), "months", "years")
    assert all(r["m"] == r["months"] and r["y"] == r["years"] for r in got.collect())


def test_load_time_order_ignores_session_time_zone(spark):
    from shopsight.streaming.orders_stream import LOG_SCHEMA, order_changes

    # Two stamps around a daylight-saving gap, made up for the test.
    stamps = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 0)]
    rows = [(1, i, None, None, "Completed", s) for i, s in enumerate(stamps)]
    orders = "order_id long, customer_id long, order_date date, order_amount decimal(12,2), order_status string, created_at timestamp_ntz"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        changes = order_changes(spark.createDataFrame(rows, orders), spark.createDataFrame([], LOG_SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r["customer_id"], r["created_at"]) for r in changes] == [(1, stamps[1])]


def test_means_of_millions_of_values_round_once(spark):
    # 10000.00 / 2000001 is just under half a cent.
    for total, n, mean in [("10000.00", 2_000_001, "0.00"), ("10000.00", 2_000_000, "0.01"), ("-10000.00", 2_000_000, "-0.01"), ("99999999999.99", 3, "33333333333.33"), ("1.00", 0, None)]:
        row = spark.range(1).select(ratio(F.lit(total).cast("decimal(32,2)"), F.lit(n)).alias("mean")).first()
        assert row["mean"] == (mean and decimal.Decimal(mean))


@pytest.mark.parametrize("most", [1 << 27, 128])
def test_membership_loses_no_key(spark, most):
    hashes = spark.range(2000).select("id", F.xxhash64("id").alias("key"))
    marks = membership.marked_places(hashes.where("id < 100").select("key"), most)
    found = membership.is_marked(marks, hashes.orderBy("id").toPandas()["key"].to_numpy())
    assert found[:100].all()
    assert most == 128 or found[100:].mean() < 0.1
    nothing = hashes.where("id < 0").select("key")
    assert hashes.where(membership.may_be_among(F.col("key"), nothing)).count() == 0
