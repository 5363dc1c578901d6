import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardpulse.llm import jobs, source_divergence
from cardpulse.llm.source_divergence import compute_source_divergence, terms_of
from cardpulse.sources.scratch import create_small_dataframe
from cardpulse.sql_definitions import get_sql
from tests.llm.plans import get_executed_plan
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose
from tests.support import assert_matches_sql, collect_sorted_rows


def table(spark, rows):
    return create_small_dataframe(
        spark, rows, "lang string, source string, text string"
    )


def reference_terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def compute_smoothed_shares(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 5 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}


def reference_source_divergence(
    rows, min_documents: int, top_terms: int = 50
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    result = []
    for lang, source, text in rows:
        counts[lang or ""][source or ""].update(reference_terms(text))
        doc_frequencies[lang or ""].update(set(reference_terms(text)))
    for lang, counts_by_source in counts.items():
        vocabulary = [
            term for term, n in doc_frequencies[lang].items() if n >= min_documents
        ]
        lang_shares = compute_smoothed_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares = {
            source: compute_smoothed_shares(term_counts, vocabulary)
            for source, term_counts in counts_by_source.items()
        }
        for source, source_shares in shares.items():
            distances = {
                other: sum(abs(source_shares[t] - shares[other][t]) for t in vocabulary)
                for other in shares
                if other != source
            }
            excess_shares = {
                t: source_shares[t] - lang_shares[t]
                for t in vocabulary
                if counts_by_source[source][t] and source_shares[t] > lang_shares[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", excess_shares, top_terms),
            ):
                ranked_items = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                result += [
                    (lang, source, part, item, values[item], rank)
                    for rank, item in enumerate(ranked_items, 1)
                ]
    return sorted(result)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text("aZ@[`{ \x1c\x85\xa0É1"))
def test_translation_table_tokenizer_matches_reference_regex(text):
    assert terms_of(text.encode()) == Counter(
        term.encode() for term in reference_terms(text)
    )


def test_terms_in_long_text_are_not_split():
    text = f"{make_prose(1, 200_000)} {'x' * 700_000} end"
    assert terms_of(text.encode()) == Counter(text.encode().split())


def test_flushed_partial_counts_sum_to_totals(monkeypatch):
    monkeypatch.setattr(source_divergence, "_HELD_COUNTS", 100)
    texts = [make_prose(seed, 60) for seed in range(30)]
    batches = [
        pa.record_batch({"lang": ["en"], "source": ["web"], "text": [text.encode()]})
        for text in texts
    ]
    flushed_batches = list(source_divergence._count_terms(iter(batches)))
    totals = Counter()
    for row in pa.Table.from_batches(flushed_batches).to_pylist():
        totals[row["term"]] += row["n"]
    assert (
        +totals == Counter(" ".join(texts).split())
        and max(map(len, flushed_batches)) < 300
    )


@pytest.mark.parametrize(
    "tiles", [{}, {"tile_terms": 16, "tile_sources": 4}], ids=["one tile", "many tiles"]
)
def test_matches_reference_with_skewed_sources(spark, tiles):
    rng, rows = random.Random(3), []
    for seed in range(600):
        source = 0 if seed % 3 == 0 else rng.randrange(1, 14)
        syllables = random.Random(source).sample(["ba", "De", "fi", "gö", "😀", "￮"], 3)
        rows.append(
            (
                rng.choice(["aa", "bb"]),
                f"site {source}",
                make_prose(seed, rng.randrange(40), syllables),
            )
        )
    result = compute_source_divergence(
        table(spark, rows).repartition(5), min_documents=6, top_terms=7, **tiles
    )
    assert collect_sorted_rows(result) == reference_source_divergence(rows, 6, 7)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit .*Partial", get_executed_plan(result)
    )
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", get_executed_plan(result)
    )


def test_handles_edge_case_long_and_duplicate_rows_with_ties_and_column_collisions(
    spark,
):
    rows = [
        (lang, source, text)
        for text in EDGE_CASE_TEXTS
        for lang, source in [(None, None), ("", ""), ("", "web")]
    ]
    rows += [
        ("", "long", make_prose(2, 100_000) + " one"),
        ("", "silent", None),
        ("alone", "web", "one one"),
    ] * 2
    rows += [("rare", source, f"only {source}" * (source == "a")) for source in "abc"]
    colliding_columns = dict.fromkeys(
        ["term", "n", "item", "value", "rank", "part", "share"], F.lit("mine")
    )
    result = collect_sorted_rows(
        compute_source_divergence(
            table(spark, rows).withColumns(colliding_columns), min_documents=2
        )
    )
    assert result == reference_source_divergence(rows, 2)
    assert [row[2:] for row in result if row[:2] == ("rare", "b")] == [
        ("pair", "a", 0, 1),
        ("pair", "c", 0, 2),
    ]
    assert compute_source_divergence(table(spark, [])).collect() == []


def test_shares_stay_exact_with_trillions_of_occurrences(spark, monkeypatch):
    counts = {"a": Counter(x=7 * 10**15, y=3), "b": Counter(x=10**13, y=2 * 10**13 + 5)}
    lang_counts = counts["a"] + counts["b"]
    rows = [
        ("en", source, term, term_counts[term], lang_counts[term])
        for source, term_counts in counts.items()
        for term in ("", "x", "y")
    ]
    counts_df = create_small_dataframe(
        spark, rows, "lang string, source string, term string, n long, lang_n long"
    )
    monkeypatch.setattr(source_divergence, "term_counts", lambda *_: counts_df)
    shares_a, shares_b = (
        compute_smoothed_shares(term_counts, ["x", "y"])
        for term_counts in counts.values()
    )
    distance = sum(abs(shares_a[term] - shares_b[term]) for term in shares_a)
    assert (
        collect_sorted_rows(
            compute_source_divergence(table(spark, [])).filter("part = 'pair'"), "value"
        )
        == [(distance,)] * 2
    )


def test_job_matches_reference_sql(spark, medium_data):
    result = jobs.source_divergence_audit(spark, medium_data)
    assert [dtype for _, dtype in result.dtypes] == [*["string"] * 4, "bigint", "int"]
    assert_matches_sql(result, get_sql("source_divergence_audit"), medium_data)
