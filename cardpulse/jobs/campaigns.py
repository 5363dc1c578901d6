"""Campaign jobs: lead export and offer outcome attribution."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.dates import months_before
from cardpulse.jobs.loading import load_tables, loaded_warehouse
from cardpulse.operators import campaigns, dashboards
from cardpulse.operators.purchases import GRAIN
from cardpulse.operators.ranking import with_position
from cardpulse.plans.inputs import (
    CleanedFeeds,
    Inputs,
    LoadedTables,
    read_blocked_customers,
    get_cleaned_feeds,
    get_warehouse_tables,
    exclude_blocked,
)
from cardpulse.plans.scoring import Part, Scoring
from cardpulse.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from cardpulse.sources import files
from cardpulse.sources.csv_files import write_csv
from cardpulse.sources.scratch import discards_scratch, materialize
from cardpulse.sources.warehouse import Warehouse

# One file per campaign sent from this warehouse, holding the date through which outcomes have been attributed.
_ATTRIBUTION_WATERMARK_DIR = "offer_conversions/_followed_up"


@discards_scratch
def target_leads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    events: list[str] | None = None,
    products: list[str] | None = None,
) -> DataFrame:
    """Export complete, ranked lead lists as CSV for the campaign tool, partitioned by life event."""
    warehouse = Warehouse(spark, output_dir)
    scoring = Scoring.for_warehouse(warehouse, data_dir, as_of, Part.SCORES, rules)
    scored_customers = scoring.scores.join(scoring.inputs.customers, "customer_id")
    leads = warehouse.publish(
        "target_leads", dashboards.rank_leads(scored_customers, events, products)
    )
    write_csv(leads, warehouse.path(f"leads/{as_of}"), folder_per="top_event")
    return leads


@discards_scratch
def campaign_feedback_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    score_date: date | None = None,
) -> DataFrame:
    """Assign a date's flagged customers to A/B groups, attribute purchases to their offers and store the outcomes.

    Includes purchases through ``as_of``. Defaults to the latest campaign whose attribution window closed before then.
    """
    score_date = score_date or as_of - timedelta(rules.campaign.window_days + 1)
    warehouse = Warehouse(spark, output_dir)
    feeds = get_cleaned_feeds(warehouse, data_dir, as_of)
    seed_offers(warehouse, feeds)
    recommendations = Scoring(feeds, [score_date], Part.EVENTS, rules).recommendations
    return store_campaign(
        warehouse, feeds, recommendations, score_date, as_of, rules
    ).drop("conversion_id")


@discards_scratch
def update_outcomes(
    spark: SparkSession,
    warehouse_dir: str,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    score_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Update stored offer outcomes from the loaded purchases, without rescoring or reassigning customers.

    If ``score_dates`` is omitted, updates the campaigns sent from this warehouse whose attribution window was still
    open at their last update. Externally observed outcomes are left unchanged. Customers blocked since the campaign
    are excluded from updates and reports; their offers are retained until a purge.
    """
    warehouse = loaded_warehouse(spark, warehouse_dir)
    table = warehouse.table("offer_conversions")
    campaign_dates = (
        _get_open_campaign_dates(warehouse, as_of, rules)
        if score_dates is None
        else list(score_dates)
    )
    if campaign_dates:
        offers = _read_unblocked_offers(warehouse, campaign_dates)
        table.upsert(
            _compute_offer_outcomes(offers, LoadedTables(warehouse), as_of, rules),
            ["conversion_id"],
            partitions=campaign_dates,
        )
    for score_date in campaign_dates:
        _report_campaign(warehouse, score_date, as_of, rules)
    return campaigns.with_is_final(
        _read_unblocked_offers(warehouse, campaign_dates), as_of, rules
    )


@discards_scratch
def offer_outcome_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = DEFAULT_RULES,
    first_update_days: int = 15,
) -> DataFrame:
    """Replay the last two monthly campaigns: store their offers, then update outcomes as purchases arrive.

    Outcomes are updated ``first_update_days`` after the second campaign, and again on ``as_of``.
    """
    feeds = CleanedFeeds(spark, data_dir, as_of)
    warehouse = Warehouse(spark, output_dir)
    load_tables(feeds, warehouse)
    seed_offers(warehouse, feeds)

    loaded_tables = LoadedTables(warehouse)
    score_dates = [months_before(as_of, 2), months_before(as_of, 1)]
    recommendations = Scoring(
        get_warehouse_tables(warehouse), score_dates, Part.EVENTS, rules
    ).recommendations
    flagged_df = materialize(
        recommendations.select(*GRAIN, "top_event", "recommended_product").dropna()
    )
    for day in score_dates:
        store_campaign(
            warehouse,
            loaded_tables,
            flagged_df.filter(F.col("score_date") == day),
            day,
            day,
            rules,
        )

    update_outcomes(
        spark, warehouse.folder, score_dates[-1] + timedelta(first_update_days), rules
    )
    return update_outcomes(spark, warehouse.folder, as_of, rules, score_dates).drop(
        "conversion_id"
    )


def seed_offers(warehouse: Warehouse, feeds: CleanedFeeds) -> None:
    """Seed the offers table from historical campaigns, excluding blocked customers. No-op if already populated."""
    table = warehouse.table("offer_conversions")
    table.seed(
        lambda: exclude_blocked(
            feeds.raw("offer_conversions"), read_blocked_customers(warehouse)
        )
    )


def store_campaign(
    warehouse: Warehouse,
    inputs: Inputs,
    recommendations: DataFrame,
    score_date: date,
    as_of: date,
    rules: Rules,
) -> DataFrame:
    """Overwrite a date's offers, with outcomes through ``as_of``. IDs continue from the maximum of all other dates."""
    offers = materialize(
        campaigns.build_campaign_offers(recommendations, score_date, rules)
    )
    table = warehouse.table("offer_conversions")
    (max_id,) = (
        table.read()
        .filter(F.col("score_date") != score_date)
        .agg(F.max("conversion_id"))
        .first()
    )
    numbered_offers = with_position(offers, ["score_date"], ["customer_id"])
    numbered_offers = numbered_offers.withColumn(
        "conversion_id", F.col("position") + (max_id or 0)
    )
    table.replace_partitions(
        _compute_offer_outcomes(numbered_offers, inputs, as_of, rules), [score_date]
    )
    _report_campaign(warehouse, score_date, as_of, rules)
    return table.read_partition(score_date)


def _read_unblocked_offers(
    warehouse: Warehouse, score_dates: Sequence[date]
) -> DataFrame:
    return exclude_blocked(
        warehouse.table("offer_conversions").read_partitions(score_dates),
        read_blocked_customers(warehouse),
    )


def _compute_offer_outcomes(
    offers: DataFrame, inputs: Inputs, as_of: date, rules: Rules
) -> DataFrame:
    """Attribute purchases through ``as_of`` to offers, reading only the months their attribution windows span."""
    first_sent, last_sent = offers.selectExpr(
        f"min({campaigns.OFFER_DAY})", f"max({campaigns.OFFER_DAY})"
    ).first()
    if first_sent is None or first_sent >= as_of:
        return campaigns.to_conversions(campaigns.with_empty_outcomes(offers))
    start_date = first_sent + timedelta(1)
    end_date = min(as_of, last_sent + timedelta(rules.campaign.window_days))
    purchases = inputs.between(start_date, end_date).categorised_purchases()
    window_purchases = purchases.transform(
        lambda df: df.filter(F.col("txn_date").between(start_date, end_date))
    )
    return campaigns.to_conversions(
        campaigns.attribute_raw_purchases(
            offers, window_purchases, inputs.categories, rules
        )
    )


def _report_campaign(
    warehouse: Warehouse, score_date: date, as_of: date, rules: Rules
) -> None:
    offers = _read_unblocked_offers(warehouse, [score_date])
    warehouse.report(
        f"campaign/{score_date}",
        precision=campaigns.event_precision(offers, rules),
        uplift=campaigns.ab_uplift(offers, rules),
    )
    files.write_text(
        warehouse.spark,
        warehouse.path(f"{_ATTRIBUTION_WATERMARK_DIR}/{score_date}"),
        str(as_of),
    )


def _get_open_campaign_dates(
    warehouse: Warehouse, as_of: date, rules: Rules
) -> list[date]:
    spark = warehouse.spark
    watermark_dir = warehouse.path(_ATTRIBUTION_WATERMARK_DIR)
    watermarks = {
        date.fromisoformat(name): date.fromisoformat(
            files.read_text(spark, f"{watermark_dir}/{name}") or name
        )
        for name in files.list_names(spark, watermark_dir)
    }
    window = timedelta(rules.campaign.window_days)
    return [
        score_date
        for score_date, watermark in watermarks.items()
        if watermark <= as_of and watermark < score_date + window
    ]
