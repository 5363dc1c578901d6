"""Streaming jobs over the marketing logs."""

from pyspark.sql import DataFrame

from cardpulse.operators import cleaning, engagement, funnel
from cardpulse.operators.purchases import with_score_dates
from cardpulse.sources.scratch import materialize
from cardpulse.streaming.incremental import update_running_totals, deduplicate_stream
from cardpulse.streaming.runtime import Live, LiveTable


def engagement_multiplier(live: Live) -> LiveTable:
    """Maintain engagement and channel multipliers. Late events are ordered by event time."""
    rules = live.rules
    events = live.customer_journal("engagement_events")
    multipliers = live.customer_table("engagement_multipliers")

    def refresh(customers_df: DataFrame) -> None:
        affected = multipliers.affected_by(customers_df)
        summary_df = engagement.summarise_engagement(
            with_score_dates(events.rows_for(affected.keys), [live.static.as_of]), rules
        )
        multipliers.replace(
            affected,
            engagement.compute_multipliers(summary_df, rules).drop("score_date"),
        )

    logs = [
        cleaning.standardise_log(live.read(log), log)
        for log in ("campaign_clicks", "email_opens")
    ]
    deduped_df = deduplicate_stream(
        engagement.build_event_timeline(*logs, rules), ["event_type", "event_id"]
    )
    return live.start(
        deduped_df.filter(engagement.IS_USABLE),
        multipliers.table,
        on_batch=lambda batch_df, batch_id: refresh(events.add(batch_df, batch_id)),
        on_later_date=lambda: refresh(events.customers()),
        on_consent_change=refresh,
    )


def daily_engagement(live: Live) -> LiveTable:
    """Maintain daily offer view and click counts. Late views count towards their event date."""
    keys = ["view_date", "offer_category", "channel"]
    counts = live.table("daily_engagement")

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_views_df = materialize(funnel.count_daily_views(batch_df), live.spark)
        totals_df = update_running_totals(
            counts.read() if counts.exists() else None, new_views_df, keys, batch_id
        )
        counts.merge(remove=totals_df.select(*keys), insert=totals_df)

    views_df = cleaning.standardise_log(live.read("offer_views"), "offer_views")
    columns = [
        "view_id",
        "viewed_at",
        "offer_category",
        "channel",
        "was_clicked",
        "seq_no",
    ]
    return live.start(
        deduplicate_stream(views_df.select(*columns), ["view_id"]),
        counts,
        upsert_counts,
        on_later_date=lambda: None,
    )
