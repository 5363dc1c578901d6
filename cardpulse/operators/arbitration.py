"""Select one life event, and its product, for customers who qualify for several."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.columns import evaluate_once, translate
from cardpulse.rules import LifeEvent, Rules


def event_codes(categories: DataFrame, rules: Rules) -> DataFrame:
    """Map each ``category_id`` tagged with a life event to that event's numeric ``event_code``."""
    codes = {event.name: code for code, event in enumerate(rules.events)}
    return categories.select(
        "category_id", translate("life_event_tag", codes).alias("event_code")
    ).dropna()


def latest_signal_column(event: LifeEvent) -> str:
    return f"{event.score_column}_latest"


def latest_signal_aggregates(rules: Rules) -> list[Column]:
    """Build the aggregates for each event's latest signal date, as required by :func:`arbitrate`.

    Apply them to purchases that carry their merchant's ``event_code``.
    """
    return [
        F.expr(
            f"max(if(event_code = {code}, txn_date, NULL)) AS {latest_signal_column(event)}"
        )
        for code, event in enumerate(rules.events)
    ]


def arbitrate(scored: DataFrame, rules: Rules) -> DataFrame:
    """Pick each customer's ``top_event`` from their event scores and latest signal dates.

    Events that reach their threshold qualify, and those within ``close_gap`` of the top score are
    contenders. A sole contender wins. Otherwise the strictly latest signal wins, and if that date is
    tied, business priority decides among all contenders. Adds the winner's score and product,
    ``qualified_count``, ``conflict_flag``, ``decided_by`` and an ``arbitration_reason`` for auditors.
    """
    candidates = F.array(
        *[
            _candidate_struct(event, position)
            for position, event in enumerate(rules.events)
        ]
    )
    qualified = F.sort_array(F.array_compact(candidates))
    recency_sort_key = "struct(c.latest IS NULL AS missing, -unix_date(c.latest) AS age, c.place, c AS candidate)"
    column_exprs = {
        "qualified_count": "size(qualified)",
        "conflict_flag": "int(qualified_count > 1)",
        "contenders": f"filter(qualified, c -> qualified[0].score - c.score <= {float(rules.close_gap)}D)",
        "by_recency": f"sort_array(transform(contenders, c -> {recency_sort_key})).candidate",
        "decided_by": """CASE
            WHEN qualified_count = 0 THEN NULL
            WHEN qualified_count = 1 THEN 'only'
            WHEN size(contenders) = 1 THEN 'gap'
            WHEN by_recency[0].latest IS DISTINCT FROM by_recency[1].latest THEN 'recency'
            ELSE 'priority' END""",
        "winner": """if(decided_by = 'priority',
            array_min(transform(contenders, c -> struct(c.priority, c AS candidate))).candidate,
            get(by_recency, 0))""",
        "top_event": "winner.event",
        "top_score": "winner.score",
        "arbitration_reason": _build_reason_sql(rules),
    }
    arbitrated = scored.withColumn("qualified", evaluate_once(qualified)).selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in column_exprs.items()]
    )
    product = translate(
        "top_event", {event.name: event.product for event in rules.events}
    )
    return arbitrated.withColumn("recommended_product", product).drop(
        "qualified", "contenders", "by_recency", "winner"
    )


def _candidate_struct(event: LifeEvent, position: int) -> Column:
    """Return the event as a struct that sorts by descending score, or null if it does not qualify."""
    fields = [
        f"-{event.score_column} AS rank",
        f"{position} AS place",
        f"{event.score_column} AS score",
        f"{latest_signal_column(event)} AS latest",
        f"{event.priority} AS priority",
    ]
    candidate = F.struct(*map(F.expr, fields), F.lit(event.name).alias("event"))
    return F.when(
        F.expr(f"{event.score_column} >= {float(event.threshold)}D"), candidate
    )


def _build_reason_sql(rules: Rules) -> str:
    def format_with_score(candidate: str) -> str:
        return (
            f"concat({candidate}.event, ' (', format_number({candidate}.score, 1), ')')"
        )

    def format_with_date(candidate: str) -> str:
        return f"concat({candidate}.event, ' (', coalesce(string({candidate}.latest), ''), ')')"

    gap = f"{rules.close_gap:g} points"
    contender_labels = f"sort_array(transform(contenders, c -> struct(c.place, {format_with_score('c')} AS text))).text"
    return f"""CASE decided_by
        WHEN 'only' THEN concat('Only event at or over its threshold: ', {format_with_score("winner")})
        WHEN 'gap' THEN concat('Score gap rule: ', {format_with_score("winner")},
            ' is more than {gap} ahead of ', {format_with_score("qualified[1]")})
        WHEN 'recency' THEN concat('Recency rule: the last purchase for ', {format_with_date("winner")},
            ' came after that for ', {format_with_date("by_recency[1]")})
        WHEN 'priority' THEN concat('Business priority rule: ', winner.event,
            ' goes first among ', array_join({contender_labels}, ', '))
        END"""
