"""Explicit schemas for the input feeds. Schema inference is never used.

The last column of an exported feed is ``seq_no``, the row's position in the export. It records file order,
which a distributed read does not preserve: lower values came earlier, and equal values indicate duplicates.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    return StructType([*base, *schema(**columns)])


# The seven feeds that need cleaning. Their datasets are named ``<name>_raw``.
RAW_FEEDS = {
    "customers": schema(
        customer_id=BIGINT,
        age=INT,
        city=TEXT,
        income_band=TEXT,
        card_type=TEXT,
        join_date=DATE,
        life_stage=TEXT,
        opted_out=INT,
        created_at=TIME,
        seq_no=BIGINT,
    ),
    "merchants": schema(
        merchant_id=BIGINT,
        merchant_name=TEXT,
        category_id=BIGINT,
        city=TEXT,
        is_partner=INT,
        seq_no=BIGINT,
    ),
    "transactions": schema(
        txn_id=BIGINT,
        customer_id=BIGINT,
        merchant_id=BIGINT,
        merchant_category=TEXT,
        amount=DecimalType(12, 2),
        txn_date=TEXT,
        txn_city=TEXT,
        channel=TEXT,
        status=TEXT,
        created_at=TIME,
        seq_no=BIGINT,
    ),
    "offer_views": schema(
        view_id=BIGINT,
        customer_id=BIGINT,
        offer_id=TEXT,
        offer_category=TEXT,
        channel=TEXT,
        viewed_at=TIME,
        was_clicked=TEXT,
        placement_id=TEXT,
        seq_no=BIGINT,
    ),
    "email_opens": schema(
        open_id=BIGINT,
        customer_id=BIGINT,
        campaign_id=TEXT,
        offer_category=TEXT,
        opened_at=TIME,
        device_type=TEXT,
        seq_no=BIGINT,
    ),
    "campaign_clicks": schema(
        click_id=BIGINT,
        customer_id=BIGINT,
        campaign_id=TEXT,
        offer_category=TEXT,
        channel=TEXT,
        clicked_at=TIME,
        seq_no=BIGINT,
    ),
    "reward_redemptions": schema(
        redemption_id=BIGINT,
        customer_id=BIGINT,
        points_redeemed=BIGINT,
        redemption_category=TEXT,
        redeemed_at=TIME,
        dollar_value=DecimalType(8, 2),
        seq_no=BIGINT,
    ),
}

# Schemas of all input datasets, keyed by name.
INPUTS = {
    **RAW_FEEDS,
    "merchant_categories": schema(
        category_id=BIGINT,
        category_name=TEXT,
        life_event_tag=TEXT,
        signal_weight=INT,
        signal_type=TEXT,
        spend_threshold=DecimalType(10, 2),
        description=TEXT,
    ),
    "transaction_files": schema(
        line_id=BIGINT, file_name=TEXT, line_no=INT, line_text=TEXT
    ),
    "offer_conversions": schema(
        conversion_id=BIGINT,
        customer_id=BIGINT,
        score_date=DATE,
        top_event=TEXT,
        recommended_product=TEXT,
        offer_sent_at=TIME,
        converted=INT,
        converted_at=TIME,
        conversion_window_days=INT,
        group_type=TEXT,
    ),
    "offer_trials": schema(
        trial_id=BIGINT,
        customer_id=BIGINT,
        score_date=DATE,
        offered_event=TEXT,
        converted=INT,
    ),
    "transaction_history": schema(
        txn_id=BIGINT,
        customer_id=BIGINT,
        merchant_category=TEXT,
        amount=DecimalType(12, 2),
        txn_date=DATE,
        status=TEXT,
    ),
    "opt_out_requests": schema(
        opt_out_id=BIGINT,
        customer_id=BIGINT,
        opted_out_at=TIME,
        opt_out_channel=TEXT,
        reinstated_at=TIME,
        seq_no=BIGINT,
    ),
}

# Columns whose data type changes during cleaning.
_CLEAN_TYPES = {
    ("customers", "created_at"): DATE,
    ("transactions", "txn_date"): DATE,
    ("offer_views", "was_clicked"): INT,
}

CLEAN_FEEDS = {
    name: schema(
        **{
            field.name: _CLEAN_TYPES.get((name, field.name), field.dataType)
            for field in raw_schema
        }
    )
    for name, raw_schema in RAW_FEEDS.items()
}
