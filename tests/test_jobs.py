"""Jobs without a single SQL statement of their result, and the rerun,
restart and failure behaviour of the jobs that write."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shopsight import jobs
from shopsight.plans import exports, generate, sql
from shopsight.session import current_tables, current_version
from shopsight.sources.tables import load_sales, read_table
from shopsight.streaming import orders_stream
from tests.oracle import assert_same, duck_rows


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_approx_monthly_buyers_within_five_percent(spark, sf):
    approx = {r["month"]: r["approx_buyers"] for r in jobs.approx_monthly_buyers(spark, sf).collect()}
    exact = {r["month"]: r["active_customers"] for r in jobs.kpi_trends(spark, sf).collect() if r["active_customers"]}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bound(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    _, rows = duck_rows(
        data_dir,
        "SELECT order_amount FROM shop_orders WHERE order_status = 'Completed' AND order_amount IS NOT NULL "
        "ORDER BY order_amount",
    )
    values = [r[0] for r in rows]
    n = len(values)
    got = jobs.approx_order_value_quantiles(spark, data_dir).collect()
    assert [r["q"] for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, f"{r['value']} is not a value of the data"
        assert min(abs(rank - r["q"] * n) for rank in ranks) <= 0.01 * n


def test_profile_preview_against_rows(spark, sf):
    preview = jobs.profile_preview(spark, sf).collect()
    assert {r["table_name"] for r in preview} == {"customers", "products", "shop_orders", "order_items"}
    orders = [r for r in preview if r["table_name"] == "shop_orders"]
    _, first = duck_rows(sf, "SELECT * FROM shop_orders ORDER BY order_id, created_at LIMIT 3")
    assert sorted({r["row_key"] for r in orders}) == sorted({row[0] for row in first})
    types = {r["column_name"]: r["data_type"] for r in orders}
    assert types == {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "order_amount": "decimal(12,2)",
        "currency": "string",
        "order_status": "string",
        "created_at": "timestamp_ntz",
    }
    row = first[0]
    texts = {r["column_name"]: r["value"] for r in orders if r["row_key"] == row[0]}
    assert texts["order_date"] == (row[2].isoformat() if row[2] else None)
    if row[3] is not None:
        assert texts["order_amount"] == f"{row[3]:.2f}"
    stamp = row[6].strftime("%Y-%m-%d %H:%M:%S") + (f".{row[6].microsecond:06d}".rstrip("0") if row[6].microsecond else "")
    assert texts["created_at"] == stamp


def test_generated_tables_are_consistent(spark, sf):
    like = load_sales(spark, sf)
    tables = generate.generate_sales_tables(spark, like, n_customers=300, n_products=60, n_orders=500, seed=5)
    orders, items = tables.orders, tables.order_items
    assert tables.customers.count() == 300 and tables.products.count() == 60 and orders.count() == 500
    assert items.select("order_item_id").distinct().count() == items.count()
    totals = items.groupBy("order_id").agg(F.sum("line_total").alias("t"))
    mismatched = orders.join(totals, "order_id").where(F.col("order_amount") != F.col("t"))
    assert mismatched.count() == 0
    per_order = items.groupBy("order_id").count()
    assert per_order.count() == 500
    assert per_order.where("count < 1 OR count > 5").count() == 0
    assert orders.where((F.col("order_date") < "2022-01-01") | (F.col("order_date") > "2025-12-31")).count() == 0
    # The same seed gives the same rows under a different partitioning.
    again = generate.generate_sales_tables(spark, like, 300, 60, 500, seed=5).orders.repartition(7)
    assert orders.drop("created_at").exceptAll(again.drop("created_at")).count() == 0


def test_generate_job_grows_with_the_given_tables(spark, data_root):
    small = jobs.generate_sales_tables(spark, f"{data_root}/sf0.001").count()
    large = jobs.generate_sales_tables(spark, f"{data_root}/sf0.01").count()
    assert large > 5 * small > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingest_rerun_adds_nothing_and_every_line_lands_once(spark, data_root, dataset, scratch):
    sf = f"{data_root}/{dataset}"
    first = jobs.ingest_order_drops(spark, sf, output_root=scratch)
    n_first = first.count()
    again = jobs.ingest_order_drops(spark, sf, output_root=scratch)
    assert again.count() == n_first
    bad = jobs.quarantine_bad_lines(spark, sf, output_root=scratch).where(F.col("file_name").startswith("orders_"))
    _, expected = duck_rows(
        sf,
        "SELECT count(*) FROM (SELECT DISTINCT file_name, received_at, line_number FROM landing_files "
        "WHERE starts_with(file_name, 'orders_') AND line_number > 1 "
        "AND (file_name, received_at) IN (SELECT (file_name, min(received_at)) FROM landing_files GROUP BY file_name))",
    )
    assert n_first + bad.count() == expected[0][0]
    assert first.select("file_name", "line_number").distinct().count() == n_first


def test_merge_rerun_gives_the_same_table(spark, sf, scratch):
    one = {tuple(r) for r in jobs.merge_order_drops(spark, sf, output_root=scratch).collect()}
    two = {tuple(r) for r in jobs.merge_order_drops(spark, sf, output_root=scratch).collect()}
    assert one == two


def test_reload_rerun_replaces_tables(spark, sf, scratch):
    first = {tuple(r) for r in jobs.reload_tables(spark, sf, output_root=scratch).collect()}
    second = {tuple(r) for r in jobs.reload_tables(spark, sf, output_root=scratch).collect()}
    assert first == second
    tables = current_tables(spark, f"{scratch}/reload")
    assert {name: df.count() for name, df in tables.items()} == dict(first)


def test_clean_orders_rerun_replaces_output(spark, sf, scratch):
    n1 = jobs.clean_orders(spark, sf, output_root=scratch).count()
    n2 = jobs.clean_orders(spark, sf, output_root=scratch).count()
    assert n1 == n2 > 0


def test_sql_query_binds_parameters(spark, sf):
    two = jobs.sql_query(spark, sf)
    many = jobs.sql_query(
        spark,
        sf,
        "SELECT count(*) AS n FROM customer_metrics WHERE purchase_frequency >= :k",
        {"k": 1000000},
    )
    assert two.count() > 0 and many.first()["n"] == 0


def test_stream_restart_neither_loses_nor_double_counts(spark, data_root, scratch):
    source_dir = f"{data_root}/sf0.01"
    orders = read_table(spark, source_dir, "shop_orders")
    stamps = sorted(r["d"] for r in orders.select(F.to_date("created_at").alias("d")).distinct().collect() if r["d"])
    cut = stamps[len(stamps) // 2]
    feed = f"{scratch}/feed"
    # The loaded rows arrive in two drops by load day: the second holds late
    # rows and restatements of orders already seen in the first.
    early = orders.where(F.to_date("created_at") < F.lit(cut))
    late = orders.where((F.to_date("created_at") >= F.lit(cut)) | F.col("created_at").isNull())
    early.write.parquet(f"{feed}/part=1")
    root = f"{scratch}/stream"
    orders_stream.run_order_stream(orders_stream.order_stream_source(spark, feed), root)
    # A rerun with nothing new changes nothing.
    orders_stream.run_order_stream(orders_stream.order_stream_source(spark, feed), root)
    late.write.parquet(f"{feed}/part=2")
    orders_stream.run_order_stream(orders_stream.order_stream_source(spark, feed), root)
    assert assert_same(orders_stream.daily_revenue(spark, root), source_dir, orders_stream.STREAM_DAILY_REVENUE_SQL) > 0
    values = orders_stream.customer_value(spark, root)
    assert assert_same(values, source_dir, orders_stream.STREAM_CUSTOMER_VALUE_SQL) > 0


def test_stream_replays_retracts_and_keeps_large_ids(spark, scratch):
    # Orders made up for the test: a large id, a restatement, a retraction of the only sale.
    big = 9007199254740993
    schema = "order_id long, customer_id long, order_date date, order_amount decimal(12,2), " \
             "currency string, order_status string, created_at timestamp_ntz"

    def drop(name, rows):
        day, cent = dt.date(2024, 3, 10), decimal.Decimal("0.01")
        full = [(o, c, day, a * cent, "USD", status, dt.datetime(2024, 3, 10, hour)) for o, c, a, status, hour in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{scratch}/feed/part={name}")

    def run(root):
        feed = spark.readStream.schema(schema).parquet(f"{scratch}/feed")
        orders_stream.run_order_stream(feed.drop("part"), f"{scratch}/{root}")
        days, buyers = (f(spark, f"{scratch}/{root}") for f in (orders_stream.daily_revenue, orders_stream.customer_value))
        return [tuple(r)[1:] for r in days.collect()], sorted(tuple(r)[:3] for r in buyers.collect())

    cents = [decimal.Decimal(n) / 100 for n in (500, 700)]
    drop(1, [(big, big, 500, "Completed", 1), (big, big, 500, "Completed", 1)])
    assert run("s") == ([(1, cents[0])], [(big, 1, cents[0])])
    drop(2, [(big, big, 700, "Completed", 3), (big, big, 600, "Completed", 2)])
    assert run("s") == ([(1, cents[1])], [(big, 1, cents[1])])
    # A stop after the tables were written but before the batch was committed.
    commits = f"{scratch}/s/checkpoint/commits"
    for name in ("1", ".1.crc"):
        os.remove(f"{commits}/{name}")
    assert run("s") == ([(1, cents[1])], [(big, 1, cents[1])])
    drop(3, [(big, big, 700, "Cancelled", 4)])
    assert run("s") == ([], [])


def test_a_backlog_of_many_files_is_one_batch(spark, data_root, scratch):
    source_dir = f"{data_root}/sf0.001"
    read_table(spark, source_dir, "shop_orders").repartition(5).write.parquet(f"{scratch}/feed")
    for name, files in (("all", None), ("two", 2)):
        root = f"{scratch}/{name}"
        orders_stream.run_order_stream(orders_stream.order_stream_source(spark, f"{scratch}/feed", *([files] if files else [])), root)
        assert assert_same(orders_stream.daily_revenue(spark, root), source_dir, orders_stream.STREAM_DAILY_REVENUE_SQL) > 0
        assert assert_same(orders_stream.customer_value(spark, root), source_dir, orders_stream.STREAM_CUSTOMER_VALUE_SQL) > 0
        batches = spark.read.parquet(f"{root}/order_changes").select("batch_id").distinct().count()
        assert batches == (3 if files else 1)


def test_identity_groups_include_every_customer(spark, sf):
    groups = jobs.customer_identity_resolution(spark, sf)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{sf}/customers.parquet')").fetchone()[0]
    assert groups.count() == n
    assert groups.where(F.col("person_id") > F.col("customer_id")).count() == 0


def test_money_helpers_round_half_up(spark):
    from shopsight.functions import money, percent

    df = spark.createDataFrame(
        [(decimal.Decimal("1.005"), 1, 8), (decimal.Decimal("-2.675"), 2, 3), (decimal.Decimal("0.125"), 0, 0)],
        "x decimal(12,3), a long, b long",
    )
    got = df.select(money("x").alias("m"), percent("a", "b").alias("p")).collect()
    assert [r["m"] for r in got] == [decimal.Decimal("1.01"), decimal.Decimal("-2.68"), decimal.Decimal("0.13")]
    assert [r["p"] for r in got] == [decimal.Decimal("12.50"), decimal.Decimal("66.67"), None]


def test_date_types_in_outputs(spark, sf):
    row = jobs.cohort_activity(spark, sf).first()
    assert isinstance(row["cohort_month"], dt.date)


def test_layout_copies_hold_the_same_rows(spark, sf, scratch):
    orders = read_table(spark, sf, "shop_orders")
    copy = jobs.table_layout(spark, sf, output_root=scratch, table="laid_out_lines")
    assert copy.exceptAll(orders).count() == 0 and orders.exceptAll(copy).count() == 0
    items = spark.table("laid_out_lines")
    source = read_table(spark, sf, "order_items")
    assert items.select(*source.columns).exceptAll(source).count() == 0
    assert items.count() == source.count()
    jobs.table_layout(spark, sf, output_root=scratch)
    assert copy.count() == orders.count()
    runs = [p.path for p in os.scandir(f"{scratch}/layout/orders")]
    assert len(runs) == 2
    months = {p.name for p in os.scandir(runs[0]) if p.is_dir()}
    assert any(m.startswith("order_month=") for m in months)


def test_no_bucket_of_order_lines_outgrows_a_task(spark, scratch):
    lines = spark.range(4_000_001).select(F.col("id").alias("order_id"))
    exports.layout_order_items(lines, "many_lines", f"{scratch}/lines")
    found = spark.sql("DESCRIBE EXTENDED many_lines").where("col_name = 'Num Buckets'").first()
    assert found["data_type"] == "2" and spark.table("many_lines").count() == 4_000_001


def test_a_busy_month_is_laid_out_by_several_tasks(spark, scratch):
    rows = spark.range(4000).select(
        F.col("id").alias("order_id"), F.lit(17).alias("customer_id"), F.lit(dt.date(2024, 5, 1)).alias("order_date")
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        copy = exports.layout_orders(rows, f"{scratch}/orders")
    finally:
        spark.conf.unset(setting)
    assert copy.count() == 4000
    assert len([f for f in os.listdir(f"{scratch}/orders/order_month=2024-05") if f.endswith(".parquet")]) > 1


def test_generate_job_writes_all_tables_at_the_given_sizes(spark, sf, scratch):
    orders = jobs.generate_sales_tables(spark, sf, 50, 20, 80, output_root=scratch)
    tables = {n: current_version(spark, f"{scratch}/generated/{n}") for n in ("customers", "products", "orders", "order_items")}
    assert [tables[n].count() for n in ("customers", "products", "orders")] == [50, 20, 80] and orders.count() == 80
    assert tables["order_items"].join(tables["orders"], "order_id", "left_anti").count() == 0
    assert tables["order_items"].join(tables["products"], "product_id", "left_anti").count() == 0


def test_every_derived_view_can_be_queried(spark, data_root):
    tables = load_sales(spark, f"{data_root}/sf0.001")
    for name in sql.derived_views(tables):
        assert sql.run_sql(tables, f"SELECT * FROM {name} LIMIT 1").count() == 1, name
