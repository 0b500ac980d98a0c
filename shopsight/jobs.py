"""Runnable jobs: each reads the sales tables from a data folder and returns
the analysis as a DataFrame.

Every job has the signature ``job(spark, data_dir, **options)``.  ``data_dir``
holds ``customers.parquet``, ``products.parquet``, ``shop_orders.parquet``,
``order_items.parquet`` and ``landing_files.parquet``.  Jobs that must write a
table (cleaning, exports, loads) write under ``output_root`` when given, else
under the session's shared checkpoint folder, and return the written table
read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from shopsight.plans import baskets, churn, cleaning, cohorts, cube, exports, generate, history, loading, outliers, profile, quality, rfm, sales
from shopsight.plans import purchase_intervals as intervals
from shopsight.plans import sql as sqlq
from shopsight.plans import customers as cust
from shopsight.plans import products as prod
from shopsight.session import commit_run, exclusive, materialize, new_run, output_dir, publish, publish_together, write_table
from shopsight.settings import Params
from shopsight.sources.csv_drops import (
    CUSTOMER_DROPS,
    DROP_KINDS,
    ITEM_DROPS,
    ORDER_DROPS,
    PRODUCT_CATALOG,
    DropKind,
)
from shopsight.sources.csv_files import export_csv, load_csv, row_counts
from shopsight.sources.schemas import TABLE_SCHEMAS
from shopsight.sources.tables import SalesTables, load_sales, read_table
from shopsight.streaming import orders_stream as stream

_DEFAULT = Params()


# ---------------------------------------------------------------- customers


def customer_metrics(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Tenure, completed-order frequency, recency and lifetime value per customer."""
    t = load_sales(spark, data_dir)
    return cust.customer_metrics(t.customers, t.orders, params.as_of)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per country value as stored, with their share of all rows."""
    return cust.customers_by_country(load_sales(spark, data_dir).customers)


def signups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers per signup month (NULL signup dates form one row)."""
    return cust.signups_by_month(load_sales(spark, data_dir).customers)


def customers_without_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` lowest-id customers who never placed an order of any status."""
    t = load_sales(spark, data_dir)
    return cust.customers_without_orders(t.customers, t.orders, n)


def order_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers placed 1, 2, 3, ... completed order rows."""
    return cust.order_frequency_histogram(load_sales(spark, data_dir).orders)


def top_customers_by_ltv(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` known customers with the highest completed-order value."""
    t = load_sales(spark, data_dir)
    return cust.top_customers_by_ltv(t.customers, t.orders, n)


def order_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed order rows, mean value and revenue per customer country."""
    t = load_sales(spark, data_dir)
    return cust.order_value_by_country(t.customers, t.orders)


def customer_ltv_detail(
    spark: SparkSession, data_dir: str, params: Params = _DEFAULT, n: int = 100
) -> DataFrame:
    """The ``n`` highest-value customers with order counts by status."""
    t = load_sales(spark, data_dir)
    return cust.customer_ltv_detail(t.customers, t.orders, params.as_of, n)


def at_risk_customers(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Known customers whose latest order (any status) is ``days`` or more old."""
    t = load_sales(spark, data_dir)
    return cust.at_risk_customers(t.customers, t.orders, params.as_of, params.inactive_days)


def ltv_segments(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Customers, share, mean and total lifetime value per value band."""
    t = load_sales(spark, data_dir)
    return cust.ltv_segments(cust.customer_metrics(t.customers, t.orders, params.as_of), params.ltv_bounds)


def ltv_distribution(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Customers and mean lifetime value per value bucket."""
    t = load_sales(spark, data_dir)
    return cust.ltv_distribution(cust.customer_metrics(t.customers, t.orders, params.as_of), params.ltv_bounds)


def repeat_customers(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Repeat, single and no-purchase customers with their share of all distinct customers; always
    three rows."""
    t = load_sales(spark, data_dir)
    return cust.repeat_customers(cust.customer_metrics(t.customers, t.orders, params.as_of), t.customers)


def customer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups per month and how many of them ever placed any order."""
    t = load_sales(spark, data_dir)
    return cust.customer_acquisition(t.customers, t.orders)


def summary_metrics(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Six headline figures as (metric, text value) rows."""
    t = load_sales(spark, data_dir)
    metrics = cust.customer_metrics(t.customers, t.orders, params.as_of)
    return cust.summary_metrics(t.customers, metrics, t.orders, params.active_days)


def customer_age_years(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Each customer's tenure in years: days since signup / 365.25."""
    return cust.customer_age_years(load_sales(spark, data_dir).customers, params.as_of)


# ---------------------------------------------------------------- sales trends


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share, mean value and revenue per order status as stored."""
    return sales.order_status_distribution(load_sales(spark, data_dir).orders)


def daily_order_volume(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Completed rows, mean amount and revenue for the ``n`` latest order dates (a NULL date sorts
    as the latest)."""
    return sales.daily_order_volume(load_sales(spark, data_dir).orders, n)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed order rows and revenue per calendar month."""
    return sales.monthly_revenue(load_sales(spark, data_dir).orders)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded completed-order measures per calendar month: distinct orders, revenue, mean order
    value and distinct buyers."""
    return sales.monthly_sales(load_sales(spark, data_dir).orders)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard feed: distinct completed orders, revenue and mean order value per month."""
    return sales.monthly_trends(load_sales(spark, data_dir).orders)


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard feed: monthly active buyers, orders, revenue, mean order value and revenue per
    buyer."""
    return sales.kpi_trends(load_sales(spark, data_dir).orders)


def mom_kpi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and active buyers beside the immediately preceding calendar month (NULL when
    that month has no row), with percent changes."""
    return sales.mom_kpi_change(load_sales(spark, data_dir).orders)


def year_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed distinct orders, revenue and mean order value per (year, month)."""
    return sales.year_month_sales(load_sales(spark, data_dir).orders)


def yoy_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per (year, month) beside the same month a year earlier, with growth in
    percent."""
    return sales.yoy_monthly_growth(load_sales(spark, data_dir).orders)


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed distinct orders, revenue, buyers and revenue per buyer per quarter."""
    return sales.quarterly_revenue(load_sales(spark, data_dir).orders)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: customers, buyers, completed revenue, mean order value, completed and cancelled
    rows, and the cancellation rate in percent."""
    t = load_sales(spark, data_dir)
    return sales.executive_summary(t.customers, t.orders)


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, completed orders and revenue per country, keeping the outer-join filter as
    written: a customer joined to orders survives only through Completed rows, or when it has no
    order row at all."""
    t = load_sales(spark, data_dir)
    return sales.sales_by_country(t.customers, t.orders)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers of completed orders per month from one HyperLogLog sketch per
    month (2^lg_config_k buckets; relative standard error about 1.04 / sqrt(2^lg_config_k), 0.8% at
    the default), so memory does not grow with the order history. Repeated rows add nothing to a
    distinct sketch, and sketches of different periods merge exactly."""
    return sales.approx_monthly_buyers(load_sales(spark, data_dir).orders)


# ---------------------------------------------------------------- products


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, distinct orders, units, mean paid price and line revenue per product, unsold
    products included (any order status, repeats counted)."""
    t = load_sales(spark, data_dir)
    return prod.product_performance(t.products, t.order_items)


def active_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product performance of products whose status is exactly ``Active``."""
    t = load_sales(spark, data_dir)
    return prod.active_product_revenue(t.products, t.order_items)


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's margin as a fraction of its price (NULL for price 0)."""
    return prod.product_margin(load_sales(spark, data_dir).products)


def product_profit(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` top-revenue products with profit estimated from the exact mean paid price, cost
    and units (ranked by revenue, as written)."""
    t = load_sales(spark, data_dir)
    return prod.product_profit(t.products, t.order_items, n)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, units, revenue, mean product price (unsold products as 0) and revenue per unit per
    category as stored."""
    t = load_sales(spark, data_dir)
    return prod.category_performance(prod.product_performance(t.products, t.order_items))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders, units, line revenue and mean paid price per category."""
    t = load_sales(spark, data_dir)
    return prod.category_sales(t.products, t.order_items)


def top_products_by_revenue(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` catalogue products with the highest line revenue, any status."""
    t = load_sales(spark, data_dir)
    return prod.top_products_by_revenue(t.products, t.order_items, n)


def top_products(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Dashboard feed: the ``n`` products with the highest line revenue (unsold products have NULL
    revenue and sort last)."""
    t = load_sales(spark, data_dir)
    return prod.top_products(t.products, t.order_items, n)


def low_selling_products(spark: SparkSession, data_dir: str, max_lines: int = 5) -> DataFrame:
    """Products with at most ``max_lines`` order lines, never-sold ones included."""
    t = load_sales(spark, data_dir)
    return prod.low_selling_products(t.products, t.order_items, max_lines)


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product count and list price statistics per category as stored."""
    return prod.products_by_category(load_sales(spark, data_dir).products)


def top_product_names(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` (name, category) pairs with the highest line revenue; namesake SKUs merge. A NULL
    revenue sorts first."""
    t = load_sales(spark, data_dir)
    return prod.top_product_names(t.products, t.order_items, n)


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed distinct orders, units and line revenue per (month, category)."""
    t = load_sales(spark, data_dir)
    return prod.category_trend(t.products, t.order_items, t.orders)


# ---------------------------------------------------------------- quality


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct non-NULL keys of each sales table."""
    t = load_sales(spark, data_dir)
    return quality.table_counts(t.customers, t.products, t.orders, t.order_items)


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest signup, order and launch dates, with row counts."""
    t = load_sales(spark, data_dir)
    return quality.date_ranges(t.customers, t.orders, t.products)


def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of key columns, in the dashboard's positional layout: the orders row holds NULL
    order_id, customer_id and order_amount counts under the customers row's headings."""
    t = load_sales(spark, data_dir)
    return quality.null_key_check(t.customers, t.orders)


def orphaned_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order lines whose order_id is NULL or matches no order."""
    t = load_sales(spark, data_dir)
    return quality.orphaned_order_items(t.order_items, t.orders)


def invalid_orders(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Order rows with a NULL or non-positive amount, or dated after ``as_of``."""
    return quality.invalid_orders(load_sales(spark, data_dir).orders, params.as_of)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, customer, date, amount) identities with more than one row."""
    return quality.duplicate_orders(load_sales(spark, data_dir).orders)


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail values, compared exactly, held by more than one customer row."""
    return quality.duplicate_emails(load_sales(spark, data_dir).customers)


def nonpositive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose amount is zero or negative."""
    return quality.nonpositive_orders(load_sales(spark, data_dir).orders)


def future_orders(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Order rows dated after ``as_of``, with ``today`` = as_of."""
    return quality.future_orders(load_sales(spark, data_dir).orders, params.as_of)


def data_quality_report(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Five order-quality counts as (metric, value) rows, from one pass over the orders plus one
    grouped count of repeated order ids."""
    return quality.data_quality_report(load_sales(spark, data_dir).orders, params.as_of)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the schema's primary keys, foreign keys and text limits."""
    t = load_sales(spark, data_dir)
    return quality.constraint_violations(t.customers, t.products, t.orders, t.order_items)


def flag_order_rules(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Every order row with one non-NULL boolean per documented rule."""
    t = load_sales(spark, data_dir)
    return quality.flag_order_rules(t.orders, t.customers, params.as_of, params.min_date)


def flag_item_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with flags for quantity below one and unknown product."""
    t = load_sales(spark, data_dir)
    return quality.flag_item_rules(t.order_items, t.products)


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's amount against the total of its distinct order lines."""
    t = load_sales(spark, data_dir)
    return quality.order_line_reconciliation(t.orders, t.order_items)


# ---------------------------------------------------------------- cleaning


def clean_orders(
    spark: SparkSession, data_dir: str, params: Params = _DEFAULT, output_root: str | None = None
) -> DataFrame:
    """Write the cleaned orders to ``<output_root>/clean_orders``."""
    t = load_sales(spark, data_dir)
    cleaned = cleaning.clean_orders(t.orders, t.customers, params.as_of, params.min_date)
    return publish(cleaned, output_dir(spark, output_root, "clean_orders", data_dir))


def clean_order_items(
    spark: SparkSession, data_dir: str, params: Params = _DEFAULT, output_root: str | None = None
) -> DataFrame:
    """Clean the orders first (written to ``clean_orders``), then write the
    order lines that survive against them to ``clean_order_items``."""
    t = load_sales(spark, data_dir)
    orders = publish(
        cleaning.clean_orders(t.orders, t.customers, params.as_of, params.min_date),
        output_dir(spark, output_root, "clean_orders", data_dir),
    )
    lines = cleaning.clean_order_items(t.order_items, orders, t.products)
    return publish(lines, output_dir(spark, output_root, "clean_order_items", data_dir))


def normalize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with e-mails stripped of leading and trailing spaces (only the space character)
    and lower-cased; idempotent."""
    return cleaning.normalize_emails(load_sales(spark, data_dir).customers)


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with every character other than ASCII 0-9 removed from phone."""
    return cleaning.normalize_phones(load_sales(spark, data_dir).customers)


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order_id: its latest loaded row, all columns as stored."""
    return cleaning.deduplicate_orders(load_sales(spark, data_dir).orders)


def order_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with month number, quarter label (``Q1``..``Q4``) and year."""
    return cleaning.order_calendar_fields(load_sales(spark, data_dir).orders)


def customer_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, the median days between consecutive completed orders."""
    t = load_sales(spark, data_dir)
    return intervals.customer_purchase_intervals(t.orders, t.customers)


def cleaned_dataset(
    spark: SparkSession, data_dir: str, params: Params = _DEFAULT, output_root: str | None = None
) -> DataFrame:
    """Write the cleaned order-grain dataset to ``<output_root>/cleaned_dataset``."""
    t = load_sales(spark, data_dir)
    data = cleaning.cleaned_dataset(t.orders, t.customers, params.as_of, params.min_date)
    return publish(data, output_dir(spark, output_root, "cleaned_dataset", data_dir))


# ---------------------------------------------------------------- RFM


def rfm_scores(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Quintile scores with 1 as best: recency by days since last purchase ascending, frequency and
    monetary value descending."""
    t = load_sales(spark, data_dir)
    return rfm.rfm_scores(cust.customer_metrics(t.customers, t.orders, params.as_of))


def _segments(spark: SparkSession, data_dir: str, params: Params) -> tuple[DataFrame, DataFrame]:
    t = load_sales(spark, data_dir)
    metrics = cust.customer_metrics(t.customers, t.orders, params.as_of)
    return rfm.rfm_segments(rfm.rfm_scores(metrics)), metrics


def rfm_segments(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    return _segments(spark, data_dir, params)[0]


def rfm_segment_distribution(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Customers, share and lifetime-value range per segment, highest mean first."""
    segments, metrics = _segments(spark, data_dir, params)
    return rfm.rfm_segment_distribution(segments, metrics)


def rfm_summary(
    spark: SparkSession, data_dir: str, params: Params = _DEFAULT, output_root: str | None = None
) -> DataFrame:
    """The segment summary, written as the ``rfm_analysis_export`` snapshot."""
    segments, metrics = _segments(spark, data_dir, params)
    summary = rfm.rfm_summary(segments, metrics)
    return publish(summary, output_dir(spark, output_root, "exports/rfm_analysis_export", data_dir))


def rfm_segments_documented(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """RFM segments as documented, with 5 as the best score: Champions, Loyal Customers, At-Risk,
    New Customers, Lost, else Other (first match)."""
    t = load_sales(spark, data_dir)
    metrics = cust.customer_metrics(t.customers, t.orders, params.as_of)
    return rfm.rfm_segments_documented(rfm.rfm_scores(metrics), metrics)


# ---------------------------------------------------------------- cohorts


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per completed, dated order of a known customer: cohort month, customer, order month
    and whole months since the cohort month (negative when the order precedes it)."""
    t = load_sales(spark, data_dir)
    return cohorts.cohort_activity(t.customers, t.orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active customers per (cohort, period) as a percentage of the cohort's first active
    period (which may be negative and may be smaller than later periods, so rates can exceed 100)."""
    t = load_sales(spark, data_dir)
    return cohorts.cohort_retention(cohorts.cohort_activity(t.customers, t.orders))


def cohort_churn(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Monthly churn rate per (cohort, period) for periods up to ``horizon``, relative to the
    cohort's first active period in that range: 100 * (first - current) / first / 12."""
    t = load_sales(spark, data_dir)
    return cohorts.cohort_churn(cohorts.cohort_activity(t.customers, t.orders), horizon)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers (non-buyers included), completed revenue, mean order value and revenue per
    customer per signup cohort."""
    t = load_sales(spark, data_dir)
    return cohorts.cohort_revenue(t.customers, t.orders)


def cohort_retention_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per (cohort month, months after signup), any order status. With
    ``wrap_years`` (the dashboard's layout) only the months part of the calendar difference is
    kept, so month 13 folds into month 1; customers without orders, and orders without a date, give
    a NULL period."""
    t = load_sales(spark, data_dir)
    return cohorts.cohort_retention_export(t.customers, t.orders)


# ---------------------------------------------------------------- outliers


def sigma_outlier_orders(spark: SparkSession, data_dir: str, params: Params = _DEFAULT) -> DataFrame:
    """Order rows of any status whose amount exceeds the completed-order mean by more than ``k``
    sample standard deviations."""
    return outliers.sigma_outlier_orders(load_sales(spark, data_dir).orders, params.sigma_k)


def percentile_outlier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` largest completed orders (NULL amounts first) with their ratio to the mean and an
    outlier flag above the exact ``q`` percentile."""
    return outliers.percentile_outlier_orders(load_sales(spark, data_dir).orders)


def unusual_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers above the ``q`` percentile of order rows (non-buyers count as 0) or of order value
    (non-NULL values only), labelled by which."""
    t = load_sales(spark, data_dir)
    return outliers.unusual_customers(t.customers, t.orders)


def order_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean (rounded), exact quartiles and sample deviation of completed order amounts."""
    return outliers.order_value_stats(load_sales(spark, data_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of completed order amounts in one pass with a fixed-size sketch:
    each value's rank is within ``1 / accuracy`` of the wanted fraction of the rows."""
    return outliers.approx_order_value_quantiles(load_sales(spark, data_dir).orders)


# ---------------------------------------------------------------- profiles


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored columns of each sales table."""
    return profile.profile_shape(load_sales(spark, data_dir))


def profile_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` rows with the smallest key of each table (ties by load time), one output row per
    (row, column) with its type and text value."""
    return profile.profile_preview(load_sales(spark, data_dir), n)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column, for columns with at least one NULL."""
    return profile.profile_nulls(load_sales(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the order amount and the
    order-line quantity, unit price and line total."""
    t = load_sales(spark, data_dir)
    return profile.profile_numeric(t.orders, t.order_items)


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of product category and order status, and the ``top`` most common countries
    (count descending, then value)."""
    t = load_sales(spark, data_dir)
    return profile.profile_value_counts(t.products, t.orders, t.customers)


def profile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue and mean order value, row counts by status and the cancellation rate, in
    one pass."""
    return profile.profile_revenue(load_sales(spark, data_dir).orders)


def profile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, distinct buyer ids in the orders, non-buyers by subtraction, and mean and max
    order rows per buyer id."""
    t = load_sales(spark, data_dir)
    return profile.profile_customers(t.customers, t.orders)


def profile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and distinct non-NULL categories as stored."""
    return profile.profile_products(load_sales(spark, data_dir).products)


def profile_top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` catalogue products with the largest summed line totals."""
    t = load_sales(spark, data_dir)
    return profile.profile_top_products(t.order_items, t.products, n)


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of order-line numeric columns over rows where both are
    non-NULL; one pass computes all pairs."""
    return profile.numeric_correlations(load_sales(spark, data_dir).order_items)


# ---------------------------------------------------------------- CSV drops and loads


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _ingest(spark: SparkSession, data_dir: str, kind: DropKind, output_root: str | None) -> DataFrame:
    ledger = output_dir(spark, output_root, f"ledger/{kind.name}", data_dir)
    with exclusive(ledger):
        return loading.ingest_drops(
            _landing(spark, data_dir),
            kind,
            target=output_dir(spark, output_root, f"landing/{kind.name}", data_dir),
            quarantine=output_dir(spark, output_root, f"quarantine/{kind.name}", data_dir),
            ledger=ledger,
        )


def ingest_order_drops(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Append new order drops to the orders landing table; return its rows."""
    return _ingest(spark, data_dir, ORDER_DROPS, output_root)


def ingest_item_drops(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Append new order-line drops to the order_items landing table; return its rows."""
    return _ingest(spark, data_dir, ITEM_DROPS, output_root)


def ingest_customer_drops(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Append new customer drops to the customers landing table; return its rows."""
    return _ingest(spark, data_dir, CUSTOMER_DROPS, output_root)


def ingest_product_catalog(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Replace the products landing table from the catalogue file; return its rows."""
    return _ingest(spark, data_dir, PRODUCT_CATALOG, output_root).drop("file_name")


def quarantine_bad_lines(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Ingest all four kinds of drop and return every quarantined line."""
    parts = []
    for kind in DROP_KINDS:
        _ingest(spark, data_dir, kind, output_root)
        path = output_dir(spark, output_root, f"quarantine/{kind.name}", data_dir)
        ledger = output_dir(spark, output_root, f"ledger/{kind.name}", data_dir)
        parts.append(loading.read_quarantine(spark, path, ledger))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_tables(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Reload the four sales tables under ``<output_root>/reload``."""
    return loading.reload_tables(_landing(spark, data_dir), output_dir(spark, output_root, "reload", data_dir))


def merge_order_drops(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Upsert the order and order-line drops into the loaded tables and write
    ``merged/orders`` and ``merged/order_items``; return the merged orders."""
    t = load_sales(spark, data_dir)
    order_drops = _ingest(spark, data_dir, ORDER_DROPS, output_root)
    item_drops = _ingest(spark, data_dir, ITEM_DROPS, output_root)
    items = loading.merge_item_drops(t.order_items, item_drops)
    publish(items, output_dir(spark, output_root, "merged/order_items", data_dir))
    merged = loading.merge_order_drops(t.orders, order_drops)
    return publish(merged, output_dir(spark, output_root, "merged/orders", data_dir))


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that belong to one person: linked through an e-mail equal after trimming spaces and
    lower-casing, or through equal lower-cased first name, last name and postal code; links are
    transitive."""
    return cust.customer_identity_resolution(load_sales(spark, data_dir).customers)


# ---------------------------------------------------------------- exports and layouts


def _dashboard_tables(t: SalesTables, params: Params) -> dict[str, DataFrame]:
    """The four dashboard exports of one state of the tables."""
    metrics = materialize(cust.customer_metrics(t.customers, t.orders, params.as_of))
    segments = materialize(rfm.rfm_segments(rfm.rfm_scores(metrics)))
    return {
        "cleaned_customers_export": exports.customer_export(metrics, segments),
        "monthly_sales_export": sales.monthly_trends(t.orders),
        "product_performance_export": prod.product_performance(t.products, t.order_items),
        "rfm_analysis_export": rfm.rfm_summary(segments, metrics),
    }


def export_customers(
    spark: SparkSession,
    data_dir: str,
    params: Params = _DEFAULT,
    output_root: str | None = None,
    csv_copies: bool = False,
) -> DataFrame:
    """Write the four dashboard snapshots under ``<output_root>/exports``, with
    ``csv_copies`` as CSV too, and return the customer export."""
    snapshots = _dashboard_tables(load_sales(spark, data_dir), params)
    written = exports.write_exports(snapshots, output_dir(spark, output_root, "exports", data_dir), csv_copies)
    return written["cleaned_customers_export"]


def table_layout(
    spark: SparkSession, data_dir: str, output_root: str | None = None, buckets: int | None = None, table: str | None = None
) -> DataFrame:
    """Write ``layout/orders`` (by order month) and the bucketed ``layout/order_items``,
    known to the catalogue as ``table`` (by default a name of its own for each
    folder).  Returns the laid-out orders."""
    t = load_sales(spark, data_dir)
    items = output_dir(spark, output_root, "layout/order_items", data_dir)
    table = table or f"order_items_by_order_{hashlib.sha1(items.encode()).hexdigest()[:12]}"
    exports.layout_order_items(t.order_items, table, new_run(items), buckets)
    return exports.layout_orders(t.orders, new_run(output_dir(spark, output_root, "layout/orders", data_dir)))


def sql_query(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    args: dict | None = None,
    params: Params = _DEFAULT,
) -> DataFrame:
    """Run SQL text with named parameters over the tables and derived views
    (by default, value per country of customers with two or more orders)."""
    t = load_sales(spark, data_dir)
    if text is None:
        text, args = sqlq.COUNTRY_VALUE_QUERY, {"min_orders": 2}
    return sqlq.run_sql(t, text, args, params.as_of)


def generate_sales_tables(
    spark: SparkSession,
    data_dir: str,
    n_customers: int | None = None,
    n_products: int | None = None,
    n_orders: int | None = None,
    seed: int = 42,
    output_root: str | None = None,
) -> DataFrame:
    """Generate customers, products, orders and order lines of the given sizes,
    by default those of the tables in ``data_dir``; write all four under
    ``<output_root>/generated`` and return the orders."""
    t = load_sales(spark, data_dir)
    made = generate.generate_sales_tables(
        spark,
        t,
        t.customers.count() if n_customers is None else n_customers,
        t.products.count() if n_products is None else n_products,
        t.orders.select("order_id").distinct().count() if n_orders is None else n_orders,
        seed,
    )
    written = {
        name: publish(df, output_dir(spark, output_root, f"generated/{name}", data_dir)) for name, df in vars(made).items()
    }
    return written["orders"]


def refresh_dashboards(
    spark: SparkSession, data_dir: str, params: Params = _DEFAULT, output_root: str | None = None
) -> DataFrame:
    """The daily run: load the new deliveries, merge them into the tables, clean
    the result and publish every dashboard export from that one state.  Returns
    the monthly figures.

    The exports and the cleaned tables switch together under
    ``<output_root>/dashboards`` (``shopsight.session.current_tables`` reads them), so
    a run that fails leaves all of the previous ones.  Without new deliveries a
    rerun gives the same rows.  Each cleaned table is written once, where it is
    published, and the exports are computed from there."""
    t = load_sales(spark, data_dir)
    drops = {kind.name: _ingest(spark, data_dir, kind, output_root) for kind in DROP_KINDS}
    run = new_run(output_dir(spark, output_root, "dashboards", data_dir))
    accounts = write_table(loading.merge_customer_drops(t.customers, drops["customers"]), run, "customers")
    products = write_table(loading.merge_catalogue(t.products, drops["products"]), run, "products")
    orders = loading.merge_order_drops(t.orders, drops["orders"])
    orders = write_table(cleaning.clean_orders(orders, accounts, params.as_of, params.min_date), run, "orders")
    items = loading.merge_item_drops(t.order_items, drops["order_items"])
    items = write_table(cleaning.clean_order_items(items, orders, products), run, "order_items")
    state = SalesTables(customers=accounts, products=products, orders=orders, order_items=items)
    exported = _dashboard_tables(state, params) | {"monthly_figures": sales.kpi_trends(orders)}
    written = {name: write_table(df, run, name) for name, df in exported.items()}
    commit_run(spark, run, [*vars(state), *written])
    return written["monthly_figures"]


def csv_export_reload(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the four sales tables as headed CSV files under ``<output_root>/csv``,
    load those files back into typed tables under ``<output_root>/from_csv``, beside
    the number of rows in each, and return the customers."""
    names = ("customers", "products", "shop_orders", "order_items")
    files = output_dir(spark, output_root, "csv", data_dir)
    with exclusive(files):
        export_csv({name: read_table(spark, data_dir, name) for name in names}, files)
        loaded = load_csv(spark, files, {name: TABLE_SCHEMAS[name] for name in names})
        written = row_counts({name: read_table(spark, data_dir, name) for name in names})
        tables = publish_together(loaded | {"rows_written": written}, output_dir(spark, output_root, "from_csv", data_dir))
    return tables["customers"]


# ---------------------------------------------------------------- streams


def _run_order_stream(spark: SparkSession, data_dir: str, output_root: str | None) -> str:
    """Process the orders table as a stream (all rows available now) and
    return the stream's folder.  A second call finds nothing new."""
    root = output_dir(spark, output_root, "streams/orders", data_dir)
    with exclusive(root):
        stream.run_order_stream(stream.order_stream_source(spark, f"{data_dir.rstrip('/')}/shop_orders.parquet"), root)
    return root


def stream_daily_revenue(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Bring the order stream up to date; return completed orders and revenue
    per order date."""
    return stream.daily_revenue(spark, _run_order_stream(spark, data_dir, output_root))


def stream_customer_value(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Bring the order stream up to date; return the customer value table:
    each buyer's completed orders, value and latest order date."""
    return stream.customer_value(spark, _run_order_stream(spark, data_dir, output_root))


# ---------------------------------------------------------------- further reports


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month split between buyers in their first purchase month (new) and
    buyers who bought in an earlier month (returning), with distinct buyers of each kind and the
    new share."""
    return sales.new_vs_returning_revenue(load_sales(spark, data_dir).orders)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's completed line revenue per month and its share of the month's total, in
    percent. Built on ``category_trend``; the window runs over one month's categories, a handful of
    rows."""
    t = load_sales(spark, data_dir)
    return prod.category_revenue_share(t.products, t.order_items, t.orders)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers, units and revenue by month, country and category, with all totals."""
    t = load_sales(spark, data_dir)
    return cube.sales_cube(t.order_items, t.orders, t.customers, t.products)


def customer_history(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Load the new customer deliveries, and publish and return every version of
    every account with the time it was valid."""
    drops = _ingest(spark, data_dir, CUSTOMER_DROPS, output_root)
    versions = history.customer_history(read_table(spark, data_dir, "customers"), drops)
    return publish(versions, output_dir(spark, output_root, "customer_history", data_dir))


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How later loads changed each month's completed revenue."""
    return history.revenue_revisions(load_sales(spark, data_dir).orders)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on the same orders, with support, confidence and lift."""
    t = load_sales(spark, data_dir)
    return baskets.products_bought_together(t.order_items, t.products)


def churn_prediction(spark: SparkSession, data_dir: str, params: Params = _DEFAULT, horizon: int = 90) -> DataFrame:
    """Each buyer's probability, as of ``horizon`` days before the as-of date, of not
    buying again within them, and whether they did."""
    t = load_sales(spark, data_dir)
    return churn.churn_prediction(t.orders, t.customers, params.as_of - dt.timedelta(days=horizon), horizon)
