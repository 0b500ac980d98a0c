"""shopsight: retail sales and customer analytics on Apache Spark.

The library turns four sales tables (customers, products, orders and order
lines) plus the raw CSV drops that feed them into the analyses a retail data
team runs every day: data-quality checks, cleaning, customer value, RFM
segments, cohort retention and churn, product and category performance, sales
trends and dashboard exports.

Every analysis is a plain function from DataFrames to a DataFrame, built from
Spark's own expressions so Catalyst can prune, push down and plan it.  The
``shopsight.jobs`` module wraps each analysis as ``job(spark, data_dir)``,
reading the tables from a folder of Parquet files.
"""

from shopsight.settings import Params

__all__ = ["Params"]
