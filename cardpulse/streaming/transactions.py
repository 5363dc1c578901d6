"""Streaming jobs over the transaction feed and the correction files.

Every job can be resumed with a later score date. Future-dated rows are stored in a journal or in the quarantine
table, and are included once the score date reaches them.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.dates import months_before, parse_date
from cardpulse.functions.numbers import money_sum
from cardpulse.jobs.ledger import Ledger
from cardpulse.operators import (
    campaigns,
    cleaning,
    features,
    ledger,
    life_events,
    velocity,
)
from cardpulse.operators.cleaning import PURCHASE_KEY
from cardpulse.operators.dedup import first_per_key
from cardpulse.operators.purchases import (
    IS_ATTRIBUTABLE,
    IS_COMPLETED,
    with_score_dates,
    summarise_purchases,
)
from cardpulse.plans.inputs import CleanedFeeds
from cardpulse.sources.scratch import materialize
from cardpulse.streaming.incremental import Journal, deduplicate_stream
from cardpulse.streaming.runtime import Live, LiveTable


def clean_transactions(live: Live) -> LiveTable:
    """Clean transactions as they arrive, deduplicating across batches and quarantining invalid rows.

    Future-dated rows are revalidated when the job resumes with a score date on or after their date.
    """
    raw_df = live.read("transactions")
    as_of = live.static.as_of
    day_first = live.static.day_first
    clean = live.journal("transactions")
    quarantine = live.journal("quarantine/transactions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, live.spark)
        validated_df = cleaning.validate_transactions(
            _extract_stream(batch_df, "row"), as_of, day_first
        )
        quarantine.add(
            validated_df.filter("reason IS NOT NULL").drop("parsed_date"), batch_id
        )
        valid_df = first_per_key(
            cleaning.filter_valid_transactions(
                _extract_stream(batch_df, "row"), as_of, day_first
            ),
            ["seq_no"],
        )
        deduped_df = valid_df.join(
            _extract_stream(batch_df, "first"), "seq_no", "left_semi"
        ).select(*raw_df.columns)
        clean.add(
            cleaning.recode_unknown_categories(deduped_df, live.static.categories),
            batch_id,
        )

    # State never expires, so store only each purchase's key and seq_no rather than the full row.
    keys_df = cleaning.filter_valid_transactions(raw_df, date.max, day_first).select(
        *PURCHASE_KEY, "seq_no"
    )
    first_seq_df = deduplicate_stream(keys_df, PURCHASE_KEY).select("seq_no")
    combined_df = _multiplex_streams(first=first_seq_df, row=raw_df)
    return live.start(
        combined_df,
        clean.table,
        process_batch,
        on_later_date=lambda: _release_due_rows(quarantine, clean, live.static),
    )


def ledger_merge(live: Live) -> LiveTable:
    """Merge correction files into the ledger as they arrive, in any order, and quarantine invalid lines.

    Future-dated changes are stored in ``deferred_changes``. When the job resumes on or after their date, they are
    merged like any late-arriving file, so they never overwrite a change that was delivered later.
    """
    target = Ledger(live.static, live.warehouse)
    quarantine = live.journal("quarantine/transaction_files")
    deferred = live.journal("deferred_changes")
    is_due = F.col("txn_date") <= live.static.as_of

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df, live.spark)
        quarantine.add(ledger.filter_rejected_lines(parsed_df), batch_id)
        changes_df = ledger.filter_valid_changes(
            parsed_df, live.static.categories, date.max
        )
        deferred.add(
            changes_df.filter(~is_due).select(*ledger.LINE_FIELDS.names, "line_id"),
            batch_id,
        )
        target.merge(ledger.get_latest_changes(changes_df.filter(is_due)))

    def merge_due_changes() -> None:
        target.catch_up()
        if batch_ids := deferred.batches_with(is_due):
            deferred_df = deferred.table.read_partitions(batch_ids)
            target.merge(ledger.get_latest_changes(deferred_df.filter(is_due)))
            deferred.table.rewrite_partitions(deferred_df.filter(~is_due), batch_ids)

    return live.start(
        ledger.parse_lines(live.read("transaction_files")),
        target.table,
        merge_batch,
        merge_due_changes,
    )


def life_event_alerts(live: Live) -> LiveTable:
    """Maintain an alert per customer and life event that meets its threshold, removing it if the score drops below."""
    rules, as_of = live.rules, live.static.as_of
    recent_spend = live.customer_journal("recent_spend")
    alerts = live.customer_table("life_event_alerts")

    def rescore(customers_df: DataFrame) -> None:
        affected = alerts.affected_by(customers_df)
        spend_df = with_score_dates(recent_spend.rows_for(affected.keys), [as_of])
        summary_df = summarise_purchases(
            spend_df, *features.build_aggregates(rules, weight="txn_count")
        )
        profiles_df = live.static.raw("customers").join(
            affected.keys, "customer_id", "left_semi"
        )
        signals_df = features.with_signals(
            summary_df, cleaning.clean_customers(profiles_df), rules
        ).filter("consents")
        scored_df = life_events.with_event_scores(signals_df, rules)
        alerts.replace(
            affected, life_events.qualified_events(scored_df, rules).drop("score_date")
        )

    encoded_df = features.encode(
        _read_valid_transactions(live), live.static.categories, rules
    )
    start_date = as_of - timedelta(features.lookback_days(rules))
    return live.start(
        _get_new_purchases(encoded_df, start_date, "category_code", "city_code"),
        alerts.table,
        on_batch=lambda batch_df, batch_id: rescore(
            recent_spend.add(features.preaggregate_purchases(batch_df), batch_id)
        ),
        on_later_date=lambda: rescore(recent_spend.customers()),
        on_consent_change=rescore,
    )


def spend_velocity(live: Live) -> LiveTable:
    """Maintain monthly spend and velocity per customer. Late rows update the month of their transaction date."""
    rules, as_of = live.rules, live.static.as_of
    daily_spend = live.customer_journal("daily_spend")
    scores = live.customer_table("spend_velocity")

    def rescore(customers_df: DataFrame) -> None:
        affected = scores.affected_by(customers_df)
        spend_df = summarise_purchases(
            with_score_dates(daily_spend.rows_for(affected.keys), [as_of]),
            *velocity.build_monthly_aggregates(rules),
        )
        scored_df = velocity.with_velocity(spend_df.filter(velocity.HAS_SPENT), rules)
        scores.replace(affected, scored_df.drop("score_date", "month_spends"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rescore(
            daily_spend.add(
                batch_df.groupBy("customer_id", "txn_date").agg(
                    money_sum().alias("amount")
                ),
                batch_id,
            )
        )

    new_purchases_df = _get_new_purchases(
        _read_valid_transactions(live), months_before(as_of, rules.velocity.months)
    )
    return live.start(
        new_purchases_df,
        scores.table,
        process_batch,
        on_later_date=lambda: rescore(daily_spend.customers()),
        on_consent_change=rescore,
    )


def conversion_tracking(live: Live) -> LiveTable:
    """Maintain each offer's outcome, whether its purchases arrive before or after the offer."""
    key_cols = ["customer_id", "top_event"]
    categories = live.static.categories
    offers = live.customer_journal("offers")
    spend = live.customer_journal("daily_event_spend")
    outcomes = live.customer_table("offer_outcomes")

    def update_outcomes(keys_df: DataFrame) -> None:
        offers_df = materialize(offers.rows_for(keys_df))
        spend_to_date_df = spend.rows_for(offers_df.select(*key_cols)).filter(
            F.col("day") <= live.static.as_of
        )
        attributed_df = campaigns.attribute_purchases(
            offers_df, spend_to_date_df, live.rules
        )
        outcomes.replace(
            outcomes.affected_by(offers_df, "top_event"),
            attributed_df.select(*campaigns.ATTRIBUTION_COLUMNS),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, live.spark)
        purchases_df = cleaning.with_category_name(
            _extract_stream(batch_df, "purchase"), categories
        )
        new_spend_df = spend.add(
            campaigns.daily_event_spend(purchases_df, categories), batch_id
        )
        new_offers_df = offers.add(_extract_stream(batch_df, "offer"), batch_id)
        update_outcomes(
            new_offers_df.select(*key_cols).union(new_spend_df.select(*key_cols))
        )

    new_purchases_df = _get_new_purchases(
        cleaning.with_category_key(_read_valid_transactions(live), categories),
        date.min,
        "category_key",
    )
    combined_df = _multiplex_streams(
        offer=live.read("offer_conversions"), purchase=new_purchases_df
    )
    return live.start(
        combined_df,
        outcomes.table,
        process_batch,
        on_later_date=lambda: update_outcomes(spend.customers()),
        on_consent_change=update_outcomes,
    )


def _release_due_rows(quarantine: Journal, clean: Journal, feeds: CleanedFeeds) -> None:
    """Clean quarantined rows that are no longer future-dated and append them to their original batch partitions.

    Duplicates share a date, so all copies of a purchase are processed together. Clean rows are only appended, and
    before their removal from quarantine, so this is safe to retry after a failure.
    """
    as_of, day_first = feeds.as_of, feeds.day_first
    is_due = (F.col("reason") == "future_date") & (
        parse_date(F.col("txn_date"), day_first) <= as_of
    )
    if not (batch_ids := quarantine.batches_with(is_due)):
        return
    quarantined_df = quarantine.table.read_partitions(batch_ids)
    valid_df = cleaning.filter_valid_transactions(
        quarantined_df, as_of, day_first
    ).withColumn("arrival", F.struct("batch_id", "seq_no"))
    deduped_df = materialize(first_per_key(valid_df, PURCHASE_KEY, order="arrival"))
    (min_date,) = deduped_df.agg(F.min("txn_date")).first()
    released_df = clean.table.read_partitions(batch_ids).filter(
        F.col("txn_date") >= min_date
    )
    missing_df = deduped_df.join(released_df, "seq_no", "left_anti").hint(
        "rebalance", "batch_id"
    )
    clean.table.append(cleaning.recode_unknown_categories(missing_df, feeds.categories))
    still_invalid_df = cleaning.validate_transactions(
        quarantined_df, as_of, day_first
    ).filter("reason IS NOT NULL")
    quarantine.table.rewrite_partitions(still_invalid_df, batch_ids)


def _read_valid_transactions(live: Live) -> DataFrame:
    raw_df = live.read("transactions").filter(IS_ATTRIBUTABLE)
    return cleaning.filter_valid_transactions(raw_df, date.max, live.static.day_first)


def _get_new_purchases(
    valid_df: DataFrame, start_date: date, *extra_cols: str
) -> DataFrame:
    """Return completed purchases on or after ``start_date``, deduplicating before filtering on status."""
    columns = [*PURCHASE_KEY, *extra_cols, "seq_no", f"{IS_COMPLETED} AS is_completed"]
    deduped_df = deduplicate_stream(
        valid_df.filter(f"txn_date >= DATE '{start_date}'").selectExpr(*columns),
        PURCHASE_KEY,
    )
    return deduped_df.filter("is_completed").select(
        "customer_id", "amount", "txn_date", *extra_cols
    )


def _multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union two streams so they share a checkpoint. Each row is wrapped in a struct named after its stream."""
    first_df, second_df = (
        df.select(F.struct("*").alias(name)) for name, df in streams.items()
    )
    return first_df.unionByName(second_df, allowMissingColumns=True)


def _extract_stream(batch_df: DataFrame, name: str) -> DataFrame:
    return batch_df.filter(F.isnotnull(name)).select(f"{name}.*")
