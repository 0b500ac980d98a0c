"""How likely each buyer is not to buy again soon.

A logistic regression learns from earlier days: what was known of each buyer
then, and whether they bought within the horizon.  It then judges what is known
at the cutoff.  An order counts for a day as its latest row loaded by that day
states it, so later restatements and late loads never reach back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions import COMPLETED
from shopsight.session import materialize, tasks_for

# Earlier days, each a horizon before the next, that the model learns from.
TRAINING_DAYS = 4
RECENT_DAYS = (90, 180, 365)


def buyers_by_day(orders: DataFrame, days: list[dt.date], horizon: int) -> DataFrame:
    """What was known of every buyer at each of ``days``, and whether they bought
    within ``horizon`` days after it: (day, customer_id, orders, first, last, one
    count per RECENT_DAYS, value, churned).  ``days`` fall by ``horizon`` each; the
    outcome is read from the rows loaded by the day before in the list, and for
    the first day from all rows.

    All days are answered by one pass that keeps an order's state at each.  The
    states take several times the room of the rows, so rows are dealt out before
    they become states, to as many tasks as their number asks for."""
    row = F.struct("customer_id", "order_date", "order_amount", "order_status")
    known = [F.max_by(row, "created_at").alias("s0")]
    for i, day in enumerate(days, 1):
        loaded = F.col("created_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
        known.append(F.max_by(row, F.when(loaded, F.col("created_at"))).alias(f"s{i}"))
    rows = orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id", "order_date", "order_amount", "order_status", "created_at")
    states = rows.repartition(tasks_for(orders), "order_id").groupBy("order_id").agg(*known)

    def event(day: dt.date, state: Column, start: Column | None, end: dt.date, later: bool) -> Column:
        fits = (state["order_status"] == COMPLETED) & (state["order_date"] <= F.lit(end))
        if start is not None:
            fits &= state["order_date"] > start
        made = F.struct(
            F.lit(day).alias("day"),
            state["customer_id"].alias("customer_id"),
            F.lit(later).alias("later"),
            F.date_diff(F.lit(day), state["order_date"]).alias("ago"),
            state["order_amount"].cast("double").alias("amount"),
        )
        return F.when(fits, made)

    events = []
    for i, day in enumerate(days, 1):
        events.append(event(day, F.col(f"s{i}"), None, day, False))
        events.append(event(day, F.col(f"s{i - 1}"), F.lit(day), day + dt.timedelta(days=horizon), True))
    earlier = ~F.col("later")
    return (
        states.select(F.explode(F.array_compact(F.array(*events))).alias("e"))
        .select("e.*")
        .where(F.col("customer_id").isNotNull())
        .groupBy("day", "customer_id")
        .agg(
            F.count_if(earlier).alias("orders"),
            F.max(F.when(earlier, F.col("ago"))).alias("first"),
            F.min(F.when(earlier, F.col("ago"))).alias("last"),
            *[F.count_if(earlier & (F.col("ago") < n)).alias(f"within_{n}") for n in RECENT_DAYS],
            F.sum(F.when(earlier, F.col("amount"))).alias("value"),
            (F.count_if("later") == 0).alias("churned"),
        )
        .where(F.col("orders") > 0)
    )


def _features() -> Column:
    value = F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0))
    rate = F.log((F.col("orders") + 0.5) / (F.col("first") + 365))
    logs = [F.log1p(c) for c in (F.col("orders"), F.col("last"), F.col("first"), *(F.col(f"within_{n}") for n in RECENT_DAYS), value)]
    return array_to_vector(F.array(rate, *[c.cast("double") for c in logs]))


def churn_prediction(orders: DataFrame, customers: DataFrame, cutoff: dt.date, horizon: int = 90) -> DataFrame:
    """(customer_id, churn_probability, churned) for each known customer with a
    completed order by ``cutoff``: how likely it seemed then that they would not
    buy within ``horizon`` days, and whether they did not.

    With outcomes of one kind only to learn from, everyone gets their smoothed share."""
    days = [cutoff - dt.timedelta(days=horizon * i) for i in range(TRAINING_DAYS + 1)]
    known = customers.select("customer_id").distinct()
    buyers = materialize(buyers_by_day(orders, days, horizon).join(known, "customer_id", "left_semi"))
    past = buyers.where(F.col("day") < F.lit(cutoff)).select(F.col("churned").cast("double").alias("label"), _features().alias("features"))
    now = buyers.where(F.col("day") == F.lit(cutoff))
    n, gone = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < gone < n:
        return now.select("customer_id", F.lit((gone + 1) / (n + 2)).alias("churn_probability"), "churned")
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(past)
    judged = model.transform(now.select("customer_id", "churned", _features().alias("features")))
    return judged.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")
