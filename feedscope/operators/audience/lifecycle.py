"""Period-over-period user acquisition, retention, churn and product transitions.

Window functions run over one row per user and period, so highly active users do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.times import next_period_start, period_start
from feedscope.operators.joins import fill_missing_keys
from feedscope.operators.reporting.kpis import classify_product_group
from feedscope.operators.reshape import union_logs, explode_rows, is_feed_row
from feedscope.session import materialize

UNSEEN, INACTIVE = "unseen", "inactive"


def audience_lifecycle(feed: DataFrame, grain: str = "week") -> DataFrame:
    """Count new, returning and churned feed users for every period the log spans, including empty periods.

    `old_users` were also active in some earlier period; `gone_users` were active in the previous one but not this one.
    """
    period_col = f"{grain}_start"
    user_window = Window.partitionBy("user_id").orderBy(period_col)
    next_period = next_period_start(grain, F.col(period_col))
    active_status = F.when(F.isnull("previous"), "new_users").otherwise("old_users")
    churn_status = F.when(~F.col("next").eqNullSafe(next_period), "gone_users")
    statuses = ("new_users", "old_users", "gone_users")
    counts = materialize(
        feed.select("user_id", period_start(grain).alias(period_col))
        .distinct()
        .withColumns(
            {
                "previous": F.lag(period_col).over(user_window),
                "next": F.lead(period_col).over(user_window),
            }
        )
        .select(
            explode_rows(
                [period_col, "status"],
                [(F.col(period_col), active_status), (next_period, churn_status)],
            )
        )
        .groupBy(period_col)
        .agg(
            *[
                F.count_if(F.col("status") == status).alias(status)
                for status in statuses
            ]
        )
    )
    period_range = F.sequence(
        F.min(period_col), F.max(period_col), F.expr(f"INTERVAL 1 {grain}")
    )
    date_spine = (
        counts.filter("new_users + old_users > 0")
        .agg(period_range.alias("span"))
        .select(F.explode("span").alias(period_col))
    )
    return fill_missing_keys(counts, date_spine, zeros=statuses)


def product_transitions(
    feed: DataFrame, messages: DataFrame, grain: str = "week"
) -> DataFrame:
    """Count users per period by their product usage in the previous and current periods.

    A user with no events is 'unseen' before their first active period and 'inactive' after it.
    """
    period_col = f"{grain}_start"
    user_window = Window.partitionBy("user_id").orderBy(period_col)
    prev_active_period = F.lag(period_col).over(user_window)
    next_period = next_period_start(grain, F.col(period_col))
    prev_state = (
        F.when(prev_active_period.isNull(), UNSEEN)
        .when(
            next_period_start(grain, prev_active_period) == F.col(period_col),
            F.lag("state").over(user_window),
        )
        .otherwise(INACTIVE)
    )
    churn_state = F.when(
        ~F.lead(period_col).over(user_window).eqNullSafe(next_period), INACTIVE
    )
    keys = [period_col, "from_state", "to_state"]
    transitions = [
        (F.col(period_col), F.col("came_from"), F.col("state")),
        (next_period, F.col("state"), F.col("goes_to")),
    ]
    counts = materialize(
        union_logs(feed, messages)
        .groupBy("user_id", period_start(grain).alias(period_col))
        .agg(
            F.count_if(is_feed_row()).alias("feed_rows"),
            F.count_if(~is_feed_row()).alias("message_rows"),
        )
        .withColumn("state", classify_product_group())
        .withColumns({"came_from": prev_state, "goes_to": churn_state})
        .select(explode_rows(keys, transitions))
        .filter(F.isnotnull("to_state"))
        .groupBy(*keys)
        .agg(F.count("*").alias("users"))
    )
    # Exclude the period after the logs end, in which every user would appear to churn.
    return counts.filter(F.col(period_col) < counts.agg(F.max(period_col)).scalar())
