import random
import re
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cardpulse.llm import jobs, license_scan
from cardpulse.llm.license_texts import PHRASES
from cardpulse.sources.scratch import create_small_dataframe
from tests.llm.plans import assert_no_python_operators
from tests.llm.texts import EDGE_CASE_TEXTS, documents, apply_random_edits, make_prose
from tests.support import assert_same_rows, collect_sorted_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def reference_phrase_matches(text: str | None) -> list[tuple[int, str]]:
    words = split_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


def reference_window_tokens(text: str, start: int = 0) -> set[tuple[str, ...]]:
    """Return the unigrams and bigrams that begin within the 20-word window at ``start``."""
    words = text.split()
    return {
        tuple(words[pos : pos + size])
        for pos in range(len(words))[start : start + 20]
        for size in (1, 2)
    }


@pytest.mark.parametrize("containment", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, containment):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(25)]
    templates = [
        (f"label{size}", " ".join(rng.sample(vocabulary, size)))
        for size in (1, 2, 3, 5, 6, 8, 10, 10)
    ]
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 26), k=rng.randrange(60)))
        for _ in range(80)
    ]
    texts += [
        f"{text} {apply_random_edits(templates[seed % 8][1], seed, seed // 8 % 2)} w3"
        for seed, text in enumerate(texts)
    ]
    expected = [
        (doc_id, start, template_id, label, score)
        for doc_id, text in enumerate(texts)
        for start in range(0, len(text.split()), 10)
        for template_id, (label, template) in enumerate(templates)
        if (
            score := fmean(
                token in reference_window_tokens(text, start)
                for token in reference_window_tokens(template)
            )
        )
        >= containment
    ]
    assert len(expected) > 50
    assert_same_rows(
        license_scan.find_template_matches(
            documents(spark, texts), templates, containment
        ),
        expected,
    )


def test_classifies_notices_including_wrapped_and_reworded_variants(spark):
    notices = {
        "Released under the MIT License.": (["mit"], 1.0),
        "Licensed under the Apache License, Version 2.0.": (["apache-2.0"], 1.0),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 1.0),
        "ALL\nRIGHTS -- reserved": (["reserved"], 1.0),
        "# Permission is granted, free of charge, to any person\n# obtaining a copy of this software and associated\n"
        "# documentation files": (["mit"], (18 + 17) / (19 + 19)),
        "Nobody reserved the rights to a license.": ([], 0.0),
        "Mach mit.\nLicensed under the Apache License, Version 2.0.": (
            ["apache-2.0"],
            1.0,
        ),
        "Fargo, ND\nLicensed under CC BY-SA 4.0.": (["cc-by", "cc-by-sa"], 1.0),
        "The MIT student found a driving license under the desk.": ([], 0.0),
    }
    texts = [
        f"{make_prose(seed, 15 + 7 * seed)}\n{notice} {make_prose(seed, 50)}"
        for seed, notice in enumerate(notices)
    ]
    rows = (
        license_scan.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.labels, row.score) for row in rows] == list(notices.values())


def test_labels_creative_commons_variants_and_spdx_identifiers(spark):
    notices = {
        "Photo: CC BY-NC 4.0": "cc-by cc-by-nc",
        "(CC BY-ND 2.0)": "cc-by cc-by-nd",
        "Licensed under CC BY-NC-ND 4.0": "cc-by cc-by-nc cc-by-nc-nd",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by cc-by-nc cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": "cc-by-nc cc-by-nc-nd",
        "Creative Commons Attribution-Non-Commercial-Share Alike 3.0": "cc-by-nc cc-by-nc-sa",
        "Creative Commons Attribution-NoDerivs 2.0": "cc-by-nd",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0 gpl-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only OR LGPL-3.0": "gpl-2.0 lgpl-3.0",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0 mit",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "We ran Apache 2.0 with zlib at MIT.": "",
    }
    texts = [
        f"{make_prose(seed, 15 + 7 * seed)}\n{notice} {make_prose(seed, 50)}"
        for seed, notice in enumerate(notices)
    ]
    rows = (
        license_scan.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [" ".join(row.labels) for row in rows] == list(notices.values())


def test_supports_full_license_text_as_template(spark):
    full_text = make_prose(1, 5_000)
    texts = [
        f"{make_prose(2, 700)} {apply_random_edits(full_text, 3, 50)}",
        apply_random_edits(full_text, 4, 1_000),
    ]
    result_df = license_scan.scan_licenses(
        documents(spark, texts), {}, [("long", full_text)]
    )
    assert collect_sorted_rows(result_df, "doc_id", "labels") == [
        (0, ["long"]),
        (1, []),
    ]


def test_handles_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "cc cc by CC-BY cc", "écc by; cc byé; General Public"]
    texts.append(f"{make_prose(1, 100_000)} all rights reserved")
    rows = (
        license_scan.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.n_words, row.phrase_places) for row in rows] == [
        (len(split_words(t)), reference_phrase_matches(t)) for t in texts
    ]


def test_handles_duplicate_and_null_keys_with_conflicting_columns(spark):
    mit_notice = "under the MIT license"
    rows = [
        (1, mit_notice),
        (1, mit_notice),
        (1, "nothing"),
        (None, mit_notice),
        (None, None),
    ]
    docs = create_small_dataframe(spark, rows, "doc_id long, text string")
    result_df = license_scan.scan_licenses(
        docs.withColumns(
            {name: F.lit(0) for name in ("key", "words", "labels", "score")}
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "labels") == [
        (None, []),
        (None, ["mit"]),
        (1, []),
        (1, ["mit"]),
        (1, ["mit"]),
    ]


def test_handles_empty_input_and_no_phrases_or_templates(spark):
    assert license_scan.scan_licenses(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        license_scan.scan_licenses(documents(spark, ["cc by"]), {}, [])
    ) == [(0, 2, [], [], 0.0)]


def test_job_matches_reference_scan(spark, medium_data):
    result_df = jobs.license_labels(spark, medium_data)
    assert_no_python_operators(result_df)
    for row in (
        jobs.read_table(spark, medium_data, "documents")
        .join(result_df, "doc_id", "left")
        .collect()
    ):
        matches = reference_phrase_matches(row.text)
        starts = [pos for pos, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert (row.n_words, row.n_base) == (len(split_words(row.text)), len(matches))
        assert (row.first_word, row.last_word, row.base_labels) == (
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(","))
        assert ("mit" in row.labels.split(",")) == (
            "under the mit license" in " ".join(split_words(row.text))
        )


def test_job_labels_match_licenses_named_in_text(spark, large_data):
    license_names = {
        "mit": "MIT License",
        "apache-2.0": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "cc-by-nd": "CC BY-ND",
    }
    labelled_df = jobs.read_table(spark, large_data, "documents").join(
        jobs.license_labels(spark, large_data), "doc_id"
    )
    for text, labels in labelled_df.select("text", F.split("labels", ",")).collect():
        assert license_names.keys() & set(labels) == {
            label for label, name in license_names.items() if name in text
        }
