"""RFM (recency, frequency, monetary) quintile scores and segments.

Quintiles are exact ``ntile(5)`` values computed without a single-partition
window (see ``shopsight.operators.ranking``).  Ties are broken by
customer_id, so tied customers may land in different quintiles, as with
``ntile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions import money, money_mean, percent
from shopsight.operators.ranking import SortKey, with_ntiles
from shopsight.plans._sql import div_half_up, pct_half_up
from shopsight.plans.customers import CUSTOMER_METRICS_SQL


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quintile scores with 1 as best: recency by days since last purchase
    ascending, frequency and monetary value descending.

    Only customers with a last-purchase date are scored; non-buyers are
    scored through their signup date.
    """
    base = metrics.where(F.col("last_purchase_date").isNotNull()).select(
        "customer_id",
        F.col("days_since_last_purchase").alias("recency_days"),
        "purchase_frequency",
        "customer_lifetime_value",
    )
    scored = with_ntiles(
        base,
        {
            "recency_score": [SortKey("recency_days")],
            "frequency_score": [SortKey("purchase_frequency", descending=True)],
            "monetary_score": [SortKey("customer_lifetime_value", descending=True)],
        },
        tiebreak="customer_id",
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "recency_score",
        "purchase_frequency",
        "frequency_score",
        "customer_lifetime_value",
        "monetary_score",
    )


RFM_SCORES_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL})
SELECT customer_id, days_since_last_purchase AS recency_days,
       ntile(5) OVER (ORDER BY days_since_last_purchase, customer_id)::INT AS recency_score,
       purchase_frequency,
       ntile(5) OVER (ORDER BY purchase_frequency DESC, customer_id)::INT AS frequency_score,
       customer_lifetime_value,
       ntile(5) OVER (ORDER BY customer_lifetime_value DESC, customer_id)::INT AS monetary_score
FROM m WHERE last_purchase_date IS NOT NULL
"""


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Segment labels from the quintile scores, with the dashboard's rules
    kept as written: the rules treat 5 as best although the scores make 1
    best, so the best customers are labelled ``Lost``.  ``rfm_segments_documented``
    is the version to use for decisions."""
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    segment = (
        F.when((r == 5) & (f == 5) & (m == 5), "Champions")
        .when((r == 5) & (f >= 4) & (m >= 4), "Loyal Customers")
        .when((f >= 4) & (m >= 4), "Can't Lose Them")
        .when((r >= 4) & (f >= 3) & (m >= 3), "At Risk")
        .when((r <= 2) & (f >= 3), "Need Attention")
        .when(r <= 2, "Lost")
        .when((f <= 1) & (m <= 1), "New Customers")
        .otherwise("Other")
    )
    combined = F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
    return scores.select(
        "customer_id",
        "recency_score",
        "frequency_score",
        "monetary_score",
        segment.alias("rfm_segment"),
        combined.alias("rfm_score_combined"),
    )


RFM_SEGMENTS_SQL = f"""
WITH s AS ({RFM_SCORES_SQL})
SELECT customer_id, recency_score, frequency_score, monetary_score,
       CASE WHEN recency_score = 5 AND frequency_score = 5 AND monetary_score = 5 THEN 'Champions'
            WHEN recency_score = 5 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Loyal Customers'
            WHEN frequency_score >= 4 AND monetary_score >= 4 THEN 'Can''t Lose Them'
            WHEN recency_score >= 4 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'At Risk'
            WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'Need Attention'
            WHEN recency_score <= 2 THEN 'Lost'
            WHEN frequency_score <= 1 AND monetary_score <= 1 THEN 'New Customers'
            ELSE 'Other' END AS rfm_segment,
       recency_score::VARCHAR || frequency_score::VARCHAR || monetary_score::VARCHAR AS rfm_score_combined
FROM s
"""


def _segment_value(segments: DataFrame, metrics: DataFrame, distinct: bool) -> DataFrame:
    joined = segments.select("customer_id", "rfm_segment").join(
        metrics.select("customer_id", "customer_lifetime_value"), "customer_id"
    )
    v = F.col("customer_lifetime_value")
    count = F.count_distinct("customer_id") if distinct else F.count(F.lit(1))
    total = segments.agg(F.count(F.lit(1)).alias("_total"))
    return (
        joined.groupBy("rfm_segment")
        .agg(count.alias("customer_count"), money_mean(v).alias("_mean"), F.max(v).alias("_max"), F.min(v).alias("_min"))
        .crossJoin(F.broadcast(total))
        .select(
            "rfm_segment",
            "customer_count",
            percent("customer_count", "_total").alias("percentage"),
            F.col("_mean").alias("avg_ltv"),
            money("_max").alias("max_ltv"),
            money("_min").alias("min_ltv"),
        )
    )


def rfm_segment_distribution(segments: DataFrame, metrics: DataFrame) -> DataFrame:
    """Customers, share and lifetime-value range per segment, highest mean first."""
    return _segment_value(segments, metrics, distinct=False).orderBy(F.desc("avg_ltv"))


def rfm_summary(segments: DataFrame, metrics: DataFrame) -> DataFrame:
    """Dashboard feed of the segment summary, counting distinct customers."""
    return _segment_value(segments, metrics, distinct=True)


RFM_SEGMENT_DISTRIBUTION_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}), m AS ({CUSTOMER_METRICS_SQL})
SELECT s.rfm_segment, count(*) AS customer_count,
       {pct_half_up("count(*)", "(SELECT count(*) FROM s)")}::DECIMAL(9,2) AS percentage,
       {div_half_up("sum(m.customer_lifetime_value)", "count(m.customer_lifetime_value)")}::DECIMAL(22,2) AS avg_ltv,
       max(m.customer_lifetime_value)::DECIMAL(22,2) AS max_ltv,
       min(m.customer_lifetime_value)::DECIMAL(22,2) AS min_ltv
FROM s JOIN m ON s.customer_id = m.customer_id GROUP BY s.rfm_segment
"""

RFM_SUMMARY_SQL = RFM_SEGMENT_DISTRIBUTION_SQL


def rfm_segments_documented(
    scores: DataFrame,
    metrics: DataFrame,
    high: int = 4,
    low: int = 2,
    new_days: int = 90,
    lost_days: int = 180,
) -> DataFrame:
    """RFM segments as documented, with 5 as the best score: Champions,
    Loyal Customers, At-Risk, New Customers, Lost, else Other (first match)."""
    r = (F.lit(6) - F.col("recency_score")).cast("int")
    f = (F.lit(6) - F.col("frequency_score")).cast("int")
    m = (F.lit(6) - F.col("monetary_score")).cast("int")
    joined = scores.join(metrics.select("customer_id", "days_customer", "days_since_last_purchase"), "customer_id")
    segment = (
        F.when((r == 5) & (f == 5) & (m == 5), "Champions")
        .when((f >= high) & (m >= high), "Loyal Customers")
        .when((m >= high) & (r <= low), "At-Risk")
        .when((F.col("days_customer") <= new_days) & (f <= low), "New Customers")
        .when(F.col("days_since_last_purchase") >= lost_days, "Lost")
        .otherwise("Other")
    )
    return joined.select(
        "customer_id",
        r.alias("rfm_recency_score"),
        f.alias("rfm_frequency_score"),
        m.alias("rfm_monetary_score"),
        segment.alias("rfm_segment"),
    )


RFM_SEGMENTS_DOCUMENTED_SQL = f"""
WITH s AS ({RFM_SCORES_SQL}), m AS ({CUSTOMER_METRICS_SQL}),
x AS (SELECT s.customer_id, 6 - s.recency_score AS r, 6 - s.frequency_score AS f, 6 - s.monetary_score AS mo,
             m.days_customer, m.days_since_last_purchase FROM s JOIN m ON s.customer_id = m.customer_id)
SELECT customer_id, r::INT AS rfm_recency_score, f::INT AS rfm_frequency_score, mo::INT AS rfm_monetary_score,
       CASE WHEN r = 5 AND f = 5 AND mo = 5 THEN 'Champions'
            WHEN f >= 4 AND mo >= 4 THEN 'Loyal Customers'
            WHEN mo >= 4 AND r <= 2 THEN 'At-Risk'
            WHEN days_customer <= 90 AND f <= 2 THEN 'New Customers'
            WHEN days_since_last_purchase >= 180 THEN 'Lost'
            ELSE 'Other' END AS rfm_segment
FROM x
"""
