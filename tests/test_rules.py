from dataclasses import replace

import pytest

from cardpulse.rules import DEFAULT_RULES, CategoryFeature, PriorityRules, Rules, Signal


def test_default_weights_sum_to_100():
    assert {
        sum(signal.weight for signal in event.signals) for event in DEFAULT_RULES.events
    } == {100}


def test_rules_round_trip_through_json():
    tuned = DEFAULT_RULES.with_weights({"marriage": [12.5, 80, 7.5]})
    assert tuned != DEFAULT_RULES
    assert Rules.from_json(tuned.to_json()) == tuned


def test_omitted_json_fields_fall_back_to_defaults():
    expected = replace(DEFAULT_RULES, priority=PriorityRules(consent_first=True))
    assert Rules.from_json('{"priority": {"consent_first": true}}') == expected


@pytest.mark.parametrize(
    "build",
    [
        lambda: Rules.from_json('{"priorities": {}}'),
        lambda: Signal("x", 10, "linear"),
        lambda: Signal("x", 10, "saturating", 0),
        lambda: CategoryFeature("x", "SHOPS", "median"),
        lambda: DEFAULT_RULES.with_weights({"marriage": [50, 50]}),
    ],
)
def test_invalid_rules_raise_value_error(build):
    with pytest.raises(ValueError):
        build()
