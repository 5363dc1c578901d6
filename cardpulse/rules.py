"""Declarative business rules for scoring.

Operators take a :class:`Rules` value and build their expressions from it, so a team can add a
feature, a signal or a whole life event without editing an operator. Rules can be serialised to JSON,
which is how the tuning jobs pass their results to the scoring jobs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

DEFAULT_AS_OF = date(2026, 6, 5)

FEATURE_KINDS = ("spend", "count", "flag", "new_city", "spike")
SIGNAL_KINDS = ("saturating", "stepped", "above")


@dataclass(frozen=True)
class CategoryFeature:
    """A feature over a customer's purchases in one category, looking back ``days`` from the score date.

    ``spend`` sums the amounts, ``count`` counts the purchases and ``flag`` is 1 for any purchase.
    ``new_city`` is 1 for a purchase outside the home city. ``spike`` is 1 if the spend is more than
    twice the average of the three preceding periods.
    """

    name: str
    category: str
    kind: str
    days: int = 90

    def __post_init__(self) -> None:
        if self.kind not in FEATURE_KINDS:
            raise ValueError(
                f"feature {self.name}: kind must be one of {FEATURE_KINDS}"
            )


@dataclass(frozen=True)
class Signal:
    """One term of a life-event score: ``weight`` times a strength between 0 and 1.

    ``saturating`` scales linearly with the feature, capped at ``limit``. ``stepped`` is 1 at or above
    ``limit`` and 0.5 at ``limit - 1``. ``above`` is 1 when the feature exceeds ``limit``.
    """

    feature: str
    weight: float
    kind: str = "above"
    limit: float = 0

    def __post_init__(self) -> None:
        if self.kind not in SIGNAL_KINDS:
            raise ValueError(
                f"signal {self.feature}: kind must be one of {SIGNAL_KINDS}"
            )
        if self.kind == "saturating" and self.limit <= 0:
            raise ValueError(
                f"signal {self.feature}: a saturating signal needs a positive limit"
            )


@dataclass(frozen=True)
class LifeEvent:
    """Detection rules and offer details for a life event. ``priority`` breaks ties, with 1 ranked first."""

    name: str
    score_column: str
    signals: tuple[Signal, ...]
    threshold: int
    priority: int
    offer_category: str
    product: str
    yearly_increment: int
    precision_target: float


@dataclass(frozen=True)
class EngagementRules:
    """Settings for deriving a life-event score's engagement and channel multipliers from clicks and opens."""

    click_value: int = 2
    open_value: int = 1
    smoothing: float = 0.5
    min_multiplier: float = 0.5
    max_multiplier: float = 2.0
    channel_days: int = 30
    channel_bonus: float = 0.15
    max_channels: int = 3


@dataclass(frozen=True)
class VelocityRules:
    """Settings for the spend velocity lookback window and the mapping from z-score to weight."""

    months: int = 7
    min_months: int = 3
    weight_per_deviation: float = 0.15
    min_weight: float = 0.5
    max_weight: float = 1.5


@dataclass(frozen=True)
class PriorityRules:
    """Settings for combining the three scoring engines into the priority index.

    The opportunity score already includes the engagement and channel multipliers;
    ``repeat_multipliers`` applies them a second time. With ``consent_first`` the RFM quintile
    boundaries are computed from consenting customers only; otherwise they use all buyers.
    """

    # Weight of each RFM segment in the index.
    segment_weights: tuple[tuple[str, float], ...] = (
        ("Champions", 1.5),
        ("Cannot Lose", 1.4),
        ("Loyal", 1.35),
        ("Potential Loyalist", 1.2),
        ("At Risk", 1.1),
        ("Promising", 1.05),
        ("New Customer", 1.0),
        ("Hibernating", 0.85),
        ("Lost", 0.7),
    )
    # Action tiers and their minimum priority index, most urgent first.
    tiers: tuple[tuple[str, float], ...] = (
        ("IMMEDIATE", 75),
        ("HIGH", 50),
        ("MEDIUM", 25),
        ("LOW", 0),
    )
    repeat_multipliers: bool = True
    consent_first: bool = False


@dataclass(frozen=True)
class CampaignRules:
    """Settings for the treatment/control split, offer send time and conversion window."""

    treatment_share: float = 0.8
    seed: int = 42
    send_hour: int = 8
    window_days: int = 60


# Spend features and the merchant category each is computed from.
CATEGORY_FEATURES = (
    CategoryFeature("furniture_spend_90d", "FURNITURE_STORES", "spend"),
    CategoryFeature("appliance_spend_90d", "APPLIANCES", "spend"),
    CategoryFeature("real_estate_visits_90d", "REAL_ESTATE_PORTALS", "count"),
    CategoryFeature("insurance_payment_flag", "HOME_INSURANCE", "flag"),
    CategoryFeature("moving_spend_90d", "MOVING_COMPANIES", "spend"),
    CategoryFeature("new_city_utility_flag", "NEW_CITY_UTILITIES", "new_city"),
    CategoryFeature("jewelry_spend_90d", "JEWELRY_STORES", "spend"),
    CategoryFeature("wedding_spend_90d", "WEDDING_VENUES", "spend"),
    CategoryFeature("hospital_payment_flag", "MATERNITY_HOSPITAL", "flag"),
    CategoryFeature("baby_product_spend_30d", "BABY_PRODUCTS", "spend", days=30),
    CategoryFeature("pharmacy_spend_spike", "PHARMACY", "spike", days=30),
    CategoryFeature("university_fee_flag", "UNIVERSITY_FEES", "flag"),
    CategoryFeature("test_prep_spend_90d", "TEST_PREP", "spend"),
)

GROWTH_BONUS = Signal("spend_growth_3m", 10, "above", 0.30)

# The five life events with their weights, thresholds, products and campaign parameters.
LIFE_EVENTS = (
    LifeEvent(
        name="home_purchase",
        score_column="home_score",
        signals=(
            Signal("furniture_spend_90d", 30, "saturating", 50000),
            Signal("appliance_spend_90d", 25, "saturating", 30000),
            Signal("real_estate_visits_90d", 20, "stepped", 2),
            Signal("insurance_payment_flag", 15),
            GROWTH_BONUS,
        ),
        threshold=70,
        priority=1,
        offer_category="home",
        product="Elite tier Card & Home Loan Referral",
        yearly_increment=45000,
        precision_target=0.70,
    ),
    LifeEvent(
        name="relocation",
        score_column="relocation_score",
        signals=(
            Signal("moving_spend_90d", 35, "saturating", 20000),
            Signal("new_city_utility_flag", 25),
            Signal("distinct_cities_90d", 30, "stepped", 3),
            GROWTH_BONUS,
        ),
        threshold=65,
        priority=4,
        offer_category="travel",
        product="Explorer Travel Card & Lounge Access Package",
        yearly_increment=35000,
        precision_target=0.72,
    ),
    LifeEvent(
        name="marriage",
        score_column="marriage_score",
        signals=(
            Signal("jewelry_spend_90d", 30, "saturating", 40000),
            Signal("wedding_spend_90d", 60, "saturating", 80000),
            GROWTH_BONUS,
        ),
        threshold=60,
        priority=3,
        offer_category="lifestyle",
        product="Premium Rewards Card & Luxury Partners Pack",
        yearly_increment=35000,
        precision_target=0.65,
    ),
    LifeEvent(
        name="new_child",
        score_column="child_score",
        signals=(
            Signal("hospital_payment_flag", 35),
            Signal("baby_product_spend_30d", 25, "saturating", 15000),
            Signal("pharmacy_spend_spike", 30),
            GROWTH_BONUS,
        ),
        threshold=60,
        priority=2,
        offer_category="rewards",
        product="Cashback Essentials Card & Family Benefits Plan",
        yearly_increment=25000,
        precision_target=0.75,
    ),
    LifeEvent(
        name="higher_education",
        score_column="edu_score",
        signals=(
            Signal("university_fee_flag", 65),
            Signal("test_prep_spend_90d", 25, "saturating", 10000),
            GROWTH_BONUS,
        ),
        threshold=55,
        priority=5,
        offer_category="education",
        product="Student Cashback Card & Education Loan Referral",
        yearly_increment=20000,
        precision_target=0.68,
    ),
)


@dataclass(frozen=True)
class Rules:
    """Full configuration of a scoring run. Events scoring within ``close_gap`` points are treated as near ties."""

    features: tuple[CategoryFeature, ...] = CATEGORY_FEATURES
    events: tuple[LifeEvent, ...] = LIFE_EVENTS
    close_gap: float = 15
    engagement: EngagementRules = EngagementRules()
    velocity: VelocityRules = VelocityRules()
    priority: PriorityRules = PriorityRules()
    campaign: CampaignRules = CampaignRules()

    @property
    def event_names(self) -> list[str]:
        return [event.name for event in self.events]

    @property
    def score_columns(self) -> list[str]:
        return [event.score_column for event in self.events]

    @property
    def offer_categories(self) -> list[str]:
        return list(dict.fromkeys(event.offer_category for event in self.events))

    def with_weights(self, weights: Mapping[str, Sequence[float]]) -> Rules:
        """Return a copy with new signal weights for the named events. Weights must be in signal order."""

        def reweight(event: LifeEvent) -> LifeEvent:
            signal_weights = zip(event.signals, weights[event.name], strict=True)
            return replace(
                event,
                signals=tuple(
                    replace(signal, weight=w) for signal, w in signal_weights
                ),
            )

        return replace(
            self,
            events=tuple(reweight(e) if e.name in weights else e for e in self.events),
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON document. Omitted sections and settings keep their defaults."""
        parsers = {
            "features": lambda items: tuple(CategoryFeature(**item) for item in items),
            "events": lambda items: tuple(_parse_event(**item) for item in items),
            "close_gap": float,
            "engagement": lambda section: EngagementRules(**section),
            "velocity": lambda section: VelocityRules(**section),
            "priority": lambda section: PriorityRules(
                **{k: _freeze(v) for k, v in section.items()}
            ),
            "campaign": lambda section: CampaignRules(**section),
        }
        config = json.loads(text)
        if unknown_sections := config.keys() - parsers.keys():
            raise ValueError(f"unknown rule sections: {sorted(unknown_sections)}")
        return cls(**{name: parsers[name](section) for name, section in config.items()})


def _parse_event(signals: list[dict], **fields) -> LifeEvent:
    return LifeEvent(signals=tuple(Signal(**signal) for signal in signals), **fields)


def _freeze(value):
    return tuple(map(_freeze, value)) if isinstance(value, list) else value


DEFAULT_RULES = Rules()
