import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardpulse.llm import jobs, quality
from cardpulse.llm.quality import DEFAULT_RULES, MEASURES, Rule, RuleProfile
from cardpulse.llm.words import Words
from cardpulse.sql_definitions import get_sql
from tests.llm.texts import EDGE_CASE_TEXTS, collect_column, documents, make_prose
from tests.support import assert_matches_sql

CLEAN_TEXT = make_prose(1, 120)
# Synthetic low-quality texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "too_short": make_prose(2, 19),
    "repeated_passages": f"{CLEAN_TEXT} {make_prose(3, 40)} {make_prose(3, 40)}",
    "repeated_lines": "\n".join([CLEAN_TEXT, *["menu"] * 6]),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "$$ "),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "few_letters": f"{CLEAN_TEXT} {' '.join(map(str, range(100, 200)))}",
    "shouting": CLEAN_TEXT.replace("e", "é").upper(),
}


def reference_quality_counts(text: str) -> dict[str, int]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_letter_words": sum(
            bool(re.search(r"[A-Za-z]|[^\0-\x7f]", word)) for word in words
        ),
        "n_upper_words": sum(word.isupper() for word in words),
        "n_lines": len(lines),
        "n_doubled_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


FRAGMENTS = st.sampled_from(
    ["a ", "a a a a ", "B ", "é漢\u00a0", "averylongwordindeed ", *"#7\n\r\t\0"]
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=6))
def test_measures_match_reference_counts(texts):
    words = Words(pa.array(texts))
    subset_words = words.of_texts(np.arange(len(texts)) % 2 == 1)
    for name, measure in MEASURES.items():
        expected = [reference_quality_counts(text)[name] for text in texts]
        assert (measure(words).tolist(), measure(subset_words).tolist()) == (
            expected,
            expected[1::2],
        ), name


def test_low_quality_texts_fail_expected_rule_and_verdicts_ignore_rule_order(spark):
    docs = documents(spark, [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    assert collect_column(quality.with_verdict(docs, DEFAULT_RULES), "rejected_by") == [
        None,
        *LOW_QUALITY_TEXTS,
    ]
    assert collect_column(quality.with_verdict(docs, DEFAULT_RULES[::-1]), "kept") == [
        True,
        *[False] * len(LOW_QUALITY_TEXTS),
    ]


def test_rule_bounds_are_inclusive(spark):
    thirty_percent_repeated = (
        f"{make_prose(1, 15)} {make_prose(2, 70)} {make_prose(1, 15)}"
    )
    docs = documents(
        spark,
        [
            make_prose(1, 20),
            thirty_percent_repeated,
            f"{make_prose(1, 15)} {make_prose(2, 69)} {make_prose(1, 15)}",
        ],
    )
    assert collect_column(quality.with_verdict(docs, DEFAULT_RULES), "kept") == [
        True,
        True,
        False,
    ]


def test_later_rules_skip_rejected_texts(monkeypatch):
    seen_words = []
    monkeypatch.setitem(
        MEASURES,
        "spy",
        lambda words: seen_words.extend(words.strings().to_pylist()) or words.counts,
    )
    stop_indexes = quality._apply_cascade(
        [DEFAULT_RULES[0], Rule("spy", "spy")],
        quality._Batch(pa.array(["short", CLEAN_TEXT, ""])),
    )
    assert (stop_indexes.tolist(), seen_words) == ([0, 2, 0], CLEAN_TEXT.split())


def test_rules_are_ordered_by_rejection_per_cost(spark):
    noop_rule = Rule("never", "n_words")
    costly_rule = DEFAULT_RULES[1]
    cheap_rule = Rule("long", "n_words", at_most=150)
    docs = documents(spark, [CLEAN_TEXT, LOW_QUALITY_TEXTS["repeated_passages"]] * 300)
    assert [
        profile.selectivity
        for profile in quality.profile_rules(docs, [noop_rule, costly_rule, cheap_rule])
    ] == [0, 0.5, 0.5]
    assert quality.plan_cascade(docs, [noop_rule, costly_rule, cheap_rule]) == [
        cheap_rule,
        costly_rule,
        noop_rule,
    ]
    assert (
        RuleProfile(costly_rule, 0.9, 2.0).rejection_per_cost
        > RuleProfile(cheap_rule, 0.1, 1.0).rejection_per_cost
    )


def test_handles_edge_case_long_and_duplicate_texts_with_column_collisions(spark):
    long_text = make_prose(4, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        CLEAN_TEXT,
        CLEAN_TEXT,
        long_text,
        long_text + " %%%" * 10_000,
    ]
    docs = documents(spark, texts).withColumns(
        {"kept": F.lit("stale"), "keep": F.lit(1), "N_WORDS": F.lit(-1)}
    )
    rows = (
        quality.with_verdict(docs, quality.plan_cascade(docs), report=list(MEASURES))
        .orderBy("doc_id")
        .collect()
    )
    assert [{name: row[name] for name in MEASURES} for row in rows] == [
        reference_quality_counts(text or "") for text in texts
    ]
    assert [row.kept for row in rows] == [
        *[False] * len(EDGE_CASE_TEXTS),
        True,
        True,
        True,
        False,
    ]
    assert (
        quality.filter_by_quality(docs, DEFAULT_RULES).collect()
        == docs.collect()[-4:-1]
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert quality.plan_cascade(docs) == list(DEFAULT_RULES)
    assert quality.with_verdict(docs, DEFAULT_RULES).collect() == []


def test_job_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        jobs.quality_verdicts(spark, small_data),
        get_sql("quality_verdicts"),
        small_data,
    )
