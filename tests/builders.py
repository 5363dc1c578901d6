"""Builders for small test input tables. All names, IDs and amounts are synthetic."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardpulse.rules import DEFAULT_RULES
from cardpulse.sources.feeds import dataset_name
from cardpulse.sources.schemas import INPUTS

AS_OF = date(2026, 6, 5)
NOON = datetime.combine(AS_OF, time(12))

_TAGS = {
    signal.feature: event.name
    for event in DEFAULT_RULES.events
    for signal in event.signals
}
CATEGORIES = [
    {"category_name": "GROCERIES"},
    *[
        {"category_name": f.category, "life_event_tag": _TAGS[f.name]}
        for f in DEFAULT_RULES.features
    ],
]

_EVENT = {
    "customer_id": 1,
    "offer_category": "home",
    "campaign_id": "spring",
    "channel": "app",
}
DEFAULTS = {
    "merchant_categories": {
        "life_event_tag": "neutral",
        "signal_weight": 0,
        "signal_type": "neutral",
    },
    "customers": {
        "age": 40,
        "city": "Aldport",
        "income_band": "HIGH",
        "card_type": "Elite",
        "join_date": date(2020, 1, 1),
        "opted_out": 0,
        "created_at": datetime(2020, 1, 1, 9, 30),
    },
    "merchants": {"merchant_name": "Corner Shop", "category_id": 1, "is_partner": 0},
    "transactions": {
        "customer_id": 1,
        "merchant_id": 1,
        "merchant_category": "GROCERIES",
        "amount": 10,
        "txn_date": AS_OF,
        "txn_city": "Aldport",
        "channel": "online",
        "status": "completed",
        "created_at": NOON,
    },
    "transaction_files": {"file_name": "late.csv", "line_no": 2},
    "offer_views": {
        **_EVENT,
        "offer_id": "offer-1",
        "viewed_at": NOON,
        "was_clicked": "0",
    },
    "email_opens": {**_EVENT, "opened_at": NOON},
    "campaign_clicks": {**_EVENT, "clicked_at": NOON},
    "reward_redemptions": {
        "customer_id": 1,
        "points_redeemed": 100,
        "redemption_category": "travel",
        "redeemed_at": NOON,
        "dollar_value": 1,
    },
    "offer_conversions": {
        "customer_id": 1,
        "score_date": date(2026, 1, 5),
        "top_event": "marriage",
        "converted": 0,
        "group_type": "treatment",
    },
    "offer_trials": {
        "customer_id": 1,
        "score_date": date(2026, 1, 20),
        "offered_event": "marriage",
        "converted": 0,
    },
    "transaction_history": {"status": "completed"},
    "opt_out_requests": {
        "customer_id": 1,
        "opted_out_at": NOON,
        "opt_out_channel": "web",
    },
}


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days)


def make_transaction(
    customer_id: int | None,
    amount,
    days: int = 0,
    category: str | None = "GROCERIES",
    **overrides,
) -> dict:
    """Build a raw transaction dated ``days`` days before the score date."""
    row = {
        "customer_id": customer_id,
        "amount": amount,
        "txn_date": days_ago(days),
        "merchant_category": category,
    }
    return {**row, **overrides}


def make_arrow_table(feed: str, rows: list[dict], first_number: int = 1) -> pa.Table:
    """Build an Arrow table for a feed. Omitted fields use ``DEFAULTS``, or the row number for the ID and ``seq_no``."""
    schema = to_arrow_schema(INPUTS[feed])

    def cast_value(value, data_type: pa.DataType):
        if value is None or not (
            pa.types.is_decimal(data_type) or pa.types.is_string(data_type)
        ):
            return value
        return Decimal(str(value)) if pa.types.is_decimal(data_type) else str(value)

    records = [
        {schema.names[0]: n, "seq_no": n, **DEFAULTS[feed], **row}
        for n, row in enumerate(rows, first_number)
    ]
    return pa.Table.from_pylist(
        [
            {f.name: cast_value(row.get(f.name), f.type) for f in schema}
            for row in records
        ],
        schema,
    )


def make_feed_df(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(feed, rows), INPUTS[feed])


def write_inputs(folder: Path, **feeds: list[dict]) -> str:
    """Write each feed to ``folder`` as Parquet and return the folder path.

    Omitted feeds are empty, except for the default categories, one merchant and one customer.
    """
    folder.mkdir(parents=True, exist_ok=True)
    rows_by_feed = {
        "merchant_categories": CATEGORIES,
        "merchants": [{}],
        "customers": [{}],
        **feeds,
    }
    for feed in INPUTS:
        pq.write_table(
            make_arrow_table(feed, rows_by_feed.get(feed, [])),
            folder / f"{dataset_name(feed)}.parquet",
        )
    return str(folder)
