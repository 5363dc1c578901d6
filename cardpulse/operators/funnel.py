"""Offer funnel metrics from impression to click: counts, attribution and reach."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.dates import seconds_since_year_one_sql
from cardpulse.functions.numbers import safe_rate
from cardpulse.operators.skew import skewed_lookup_join

# 2^14 registers per sketch give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def offer_funnel(views: DataFrame, opens: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute views, distinct viewers, opens, clicks and click rate per offer category and channel."""
    group_keys = ["offer_category", F.lower("channel").alias("channel")]
    view_counts_df = views.groupBy(*group_keys).agg(
        F.count("*").alias("view_count"),
        F.count_distinct("customer_id").alias("viewers"),
        F.sum("was_clicked").alias("clicked_views"),
    )
    open_counts_df = (
        opens.withColumn("channel", F.lit("email"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("open_count"))
    )
    click_counts_df = clicks.groupBy(*group_keys).agg(F.count("*").alias("click_count"))
    count_columns = [
        "view_count",
        "viewers",
        "clicked_views",
        "open_count",
        "click_count",
    ]
    return (
        view_counts_df.unionByName(open_counts_df, allowMissingColumns=True)
        .unionByName(click_counts_df, allowMissingColumns=True)
        .groupBy("offer_category", "channel")
        .agg(*[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns])
        .withColumn("click_rate", safe_rate("clicked_views", "view_count"))
    )


def count_daily_views(views: DataFrame) -> DataFrame:
    """Count views and clicked views per day, offer category and channel."""
    return (
        views.filter("viewed_at IS NOT NULL")
        .groupBy(
            F.expr("date(viewed_at) AS view_date"),
            "offer_category",
            F.lower("channel").alias("channel"),
        )
        .agg(
            F.count("*").alias("view_count"),
            F.sum("was_clicked").alias("clicked_views"),
        )
    )


def attribute_clicks(
    clicks: DataFrame, views: DataFrame, max_seconds: int = 600
) -> DataFrame:
    """Attribute each click to the latest view with the same customer, category and channel in the prior ``max_seconds``.

    This is an as-of join that avoids generating click-view pairs. Time is split into buckets of ``max_seconds``,
    each of which also carries over the previous bucket's last view. Views and clicks are reduced to one row per
    second, and a running maximum over each small bucket finds the view. Pass ``clicks`` as a materialized DataFrame.
    """
    join_keys = ["customer_id", "offer_category", "channel"]

    def normalize_events(df: DataFrame, time_column: str) -> DataFrame:
        return df.withColumns(
            {
                "channel": F.lower("channel"),
                "second": F.expr(seconds_since_year_one_sql(time_column)),
            }
        )

    view_struct_sql = (
        "struct(second AS viewed_second, view_id, offer_id, placement_id) AS view"
    )
    bucket_sql = f"second div {max_seconds}"
    current_and_next_bucket_sql = (
        f"stack(2, {bucket_sql}, second, {bucket_sql} + 1, -1L)"
    )
    normalized_clicks_df = normalize_events(clicks, "clicked_at")
    bucketed_views_df = normalize_events(views, "viewed_at").selectExpr(
        *join_keys, f"{current_and_next_bucket_sql} AS (slot, mark)", view_struct_sql
    )
    bucketed_clicks_df = normalized_clicks_df.selectExpr(
        *join_keys, f"{bucket_sql} AS slot", "second AS mark", "true AS clicked"
    )
    per_second_df = (
        bucketed_views_df.unionByName(bucketed_clicks_df, allowMissingColumns=True)
        .dropna(subset=[*join_keys, "slot"])
        .groupBy(*join_keys, "slot", "mark")
        .agg(F.max("view").alias("view"), F.max("clicked").alias("clicked"))
    )
    attributed_df = (
        per_second_df.withColumn(
            "view",
            F.max("view").over(Window.partitionBy(*join_keys, "slot").orderBy("mark")),
        )
        .filter(f"clicked AND mark - view.viewed_second <= {max_seconds}")
        .selectExpr(*join_keys, "mark AS second", "view.*")
    )
    return skewed_lookup_join(
        normalized_clicks_df, attributed_df, [*join_keys, "second"]
    ).selectExpr(
        "click_id",
        "customer_id",
        "clicked_at",
        "view_id",
        "offer_id",
        "placement_id",
        "second - viewed_second AS seconds_to_click",
    )


def estimate_campaign_reach(events: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers per offer category, for each day and for that day plus the preceding ``days``.

    Each day's HyperLogLog sketch is built once and merged into the rolling windows of the following days.
    """
    daily_df = (
        events.filter("offer_category IS NOT NULL")
        .groupBy("offer_category", F.expr("date(event_time) AS day"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("sketch"),
        )
        .withColumn("reach", _estimate_distinct_count(F.col("sketch")))
    )
    return (
        daily_df.selectExpr("*", f"explode(sequence(0, {days})) AS lag")
        .groupBy("offer_category", F.expr("date_add(day, lag) AS event_date"))
        .agg(
            F.expr("max(events) FILTER (WHERE lag = 0) AS event_count"),
            F.expr("max(reach) FILTER (WHERE lag = 0) AS reach_1d"),
            _estimate_distinct_count(F.hll_union_agg("sketch")).alias(f"reach_{days}d"),
        )
        .filter("event_count IS NOT NULL")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # A merged sketch is estimated from its registers alone, so the self-union removes any dependence on input order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
