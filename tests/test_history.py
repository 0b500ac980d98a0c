"""The daily refresh, account versions, revenue changes, baskets and churn on
small made-up tables and against their requirements."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopsight import jobs, session
from shopsight.plans import baskets, churn, history
from shopsight.session import current_tables, publish_together
from shopsight.sources.schemas import CUSTOMERS, ORDERS
from shopsight.sources.tables import load_sales


def rows(df):
    return sorted(map(str, df.collect()))


def test_refresh_publishes_one_state_and_reruns_alike(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    first = jobs.refresh_dashboards(spark, sf, output_root=scratch)
    tables = current_tables(spark, f"{scratch}/dashboards")
    exports = {"cleaned_customers_export", "monthly_sales_export", "product_performance_export", "rfm_analysis_export"}
    assert exports < set(tables)
    assert tables["monthly_sales_export"].agg(F.sum("order_count")).first() == first.agg(F.sum("orders")).first()
    items = tables["order_items"].where("order_id IS NOT NULL")
    assert items.join(tables["orders"], "order_id", "left_anti").isEmpty()
    assert rows(jobs.refresh_dashboards(spark, sf, output_root=scratch)) == rows(first)


def test_refresh_writes_each_cleaned_table_once(spark, data_root, scratch, monkeypatch):
    between = []
    monkeypatch.setattr(jobs, "materialize", lambda df: between.append(df.columns) or session.materialize(df))
    jobs.refresh_dashboards(spark, f"{data_root}/sf0.001", output_root=scratch)
    tables = current_tables(spark, f"{scratch}/dashboards")
    assert not [name for name in ("customers", "products", "orders", "order_items") if tables[name].columns in between]


def test_a_stopped_publication_leaves_all_earlier_tables(spark, scratch):
    old = {"a": spark.range(3), "b": spark.range(4)}
    publish_together(old, scratch)
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        publish_together({"a": spark.range(9), "b": broken}, scratch)
    assert {name: df.count() for name, df in current_tables(spark, scratch).items()} == {"a": 3, "b": 4}


def test_account_versions_of_made_up_states(spark):
    def state(city, day, file_name="", line=0):
        return (1, "A", "B", None, None, None, None, city, None, None, dt.datetime(2025, 1, day), file_name, line)

    states = [state("x", 1), state("x", 2, "f2", 2), state(None, 3, "f3", 2), state("y", 3, "f3", 3), state("x", 5, "f5", 2), state("x", 5, "f5", 2)]
    frame = spark.createDataFrame(states, f"{CUSTOMERS.toDDL()}, file_name string, line_number long")
    loaded, drops = frame.where("file_name = ''").select(*CUSTOMERS.fieldNames()), frame.where("file_name != ''")
    found = history.customer_history(loaded, drops).orderBy("valid_from").select("city", F.day("valid_from"), F.day("valid_to"), "is_current")
    assert [tuple(r) for r in found.collect()] == [("x", 1, 3, False), ("y", 3, 5, False), ("x", 5, None, True)]
    assert history.customer_history(loaded.limit(0), drops.limit(0)).isEmpty()


def test_revisions_of_made_up_orders(spark):
    def load(order, month, day, amount, status="Completed"):
        return (order, 1, dt.date(2025, month, 1) if month else None, amount, None, status, dt.datetime(2025, *day))

    loads = [
        *[load(1, 1, (1, 5), 10)] * 2,
        load(1, 1, (2, 5), 7),  # the amount changes
        load(2, 1, (1, 6), None),
        load(2, 2, (3, 1), 5),  # moves to another month
        load(3, 1, (2, 1), 4),
        load(3, 1, (2, 9), 4, "Returned"),  # undone within the month
        load(4, None, (1, 1), 9),
    ]
    frame = spark.createDataFrame(loads, "order_id long, customer_id long, order_date date, order_amount long, currency string, order_status string, created_at timestamp_ntz")
    frame = frame.select(*[F.col(f.name).cast(f.dataType) for f in ORDERS])
    found = history.revenue_revisions(frame).select(F.month("order_month"), F.month("load_month"), "orders_added", "orders_removed", "revenue_change", "revenue")
    assert {tuple(map(int, r)) for r in found.collect()} == {(1, 1, 2, 0, 10, 10), (1, 2, 0, 0, -3, 7), (1, 3, 0, 1, 0, 7), (2, 3, 1, 0, 5, 5)}


def test_a_large_basket_is_paired_in_blocks(spark):
    rng = random.Random(1)
    held = {1: range(60), 2: range(0, 60, 7), 3: [5], **{i: rng.sample(range(60), 4) for i in range(4, 30)}}
    frame = spark.createDataFrame([(o, p) for o, ps in held.items() for p in ps], "order_id long, product_id long")
    expected = {}
    for products in held.values():
        for pair in itertools.combinations(sorted(products), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for size in (1, 10, 1000):
        assert {(a, b): n for a, b, n in baskets.pair_counts(frame, size).collect()} == expected


def quality(found):
    """The share of pairs of a churned and another buyer in right order, the mean
    squared error, and that of the overall share."""
    got = [(r["churn_probability"], r["churned"]) for r in found.collect()]
    gone, stayed = [p for p, c in got if c], [p for p, c in got if not c]
    right = sum((g > s) + (g == s) / 2 for g in gone for s in stayed) / (len(gone) * len(stayed))
    share = len(gone) / len(got)
    return right, sum((p - c) ** 2 for p, c in got) / len(got), share * (1 - share)


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_churn_is_told_better_than_by_the_overall_share(spark, data_root, dataset):
    right, error, plain = quality(jobs.churn_prediction(spark, f"{data_root}/{dataset}"))
    assert right >= 0.65 and error < plain


def test_later_loads_change_no_churn_probability(spark, data_root):
    t, cutoff = load_sales(spark, f"{data_root}/sf0.001"), dt.date(2025, 10, 2)
    known = t.orders.where(F.col("created_at") < dt.datetime(2025, 10, 3))
    probabilities = [
        {r["customer_id"]: round(r["churn_probability"], 9) for r in churn.churn_prediction(orders, t.customers, cutoff).collect()} for orders in (t.orders, known)
    ]
    assert probabilities[0] == probabilities[1]
    assert churn.churn_prediction(t.orders.limit(0), t.customers, cutoff).isEmpty()


def test_order_states_are_dealt_by_the_number_of_rows(spark, data_root, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    orders = load_sales(spark, f"{data_root}/sf0.001").orders
    plan = churn.buyers_by_day(orders, [dt.date(2025, 10, 2)], 90)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(order_id#\d+L, {math.ceil(orders.count() / 50)}\)", plan)
