"""Tests for license notices, SPDX tags and license expressions. All notices are synthetic."""

import random
import re
import string

import pytest

from emberline.llm.license_terms import TERMS, evaluate_expression
from emberline.llm.licenses import NOTICE_PHRASES, scan_licenses
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
)


def test_finds_all_occurrences_of_notice_phrases(spark):
    fragments = [
        "GNU General Public License",
        "MIT",
        "license",
        "cc",
        "CC-BY",
        "by",
        "nc",
        "Apache",
        "é",
        "K",
    ]
    separators = [" ", "\n", "_", "", ", ", " ", "\x00", "\x7f"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(40))
        for _ in range(60)
    ]
    result = scan_licenses(
        documents(spark, [*enumerate(texts), *make_edge_case_rows(100)])
    )
    for row in result.collect():
        lowercase_text = (row.text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = [
            (start, phrase, label)
            for start in range(len(words))
            for phrase, label in NOTICE_PHRASES.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        assert (row.n_words, row.notices) == (len(words), sorted(matches))
        assert row.labels == sorted({label for _, _, label in matches})
        assert (
            (0.5 <= row.score <= 1 and row.terms)
            if matches
            else (row.score, row.terms) == (0, None)
        )
    assert_extra_columns_preserved(result, "score")


def test_spdx_tags_determine_terms_and_license_overrides_rights_reserved(spark):
    texts = [
        "é /* SPDX-License-Identifier: GPL-2.0+ OR MIT */\nSee the GNU General Public License.",
        "spdx-license-identifier: MIT SPDX-License-Identifier: MPL-2.0",
        "The SPDX license identifier is MIT. SPDX-License-Identifier: (MIT",
        "All rights reserved. Released under the MIT License.",
        "All rights reserved.",
    ]
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [(row.expressions, row.labels, row.terms) for row in rows] == [
        (["(gpl-2.0+ or mit)"], ["gpl", "mit"], "permissive"),
        (["mit", "mpl-2.0"], ["mit", "mpl"], "weak-copyleft"),
        ([], [], None),
        ([], ["mit", "rights-reserved"], "permissive"),
        ([], ["rights-reserved"], "proprietary"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "source, text, terms",
    [
        (
            "MIT OR Apache-2.0 AND GPL-3.0-only",
            "(mit or (apache-2.0 and gpl-3.0-only))",
            "permissive",
        ),
        (
            "(MIT OR Apache-2.0) AND GPL-3.0-only",
            "((mit or apache-2.0) and gpl-3.0-only)",
            "copyleft",
        ),
        (
            "ISC AND GPL-2.0 WITH Font-exception-2.0",
            "(isc and (gpl-2.0 with font-exception-2.0))",
            "weak-copyleft",
        ),
        ("MIT or ISC or CC0-1.0", "((mit or isc) or cc0-1.0)", "public-domain"),
        ("CC-BY-NC-SA-4.0. More text", "cc-by-nc-sa-4.0", "restricted"),
        ("Mitten AND MIT)", "(mitten and mit)", "unknown"),
        ("(" * 5000 + "MIT" + ")" * 5000, "mit", "permissive"),
    ],
    ids=range(7),
)
def test_normalizes_and_classifies_expressions(source, text, terms):
    expression = evaluate_expression(source)
    assert (expression.text, TERMS[expression.terms]) == (text, terms)


@pytest.mark.parametrize(
    "source",
    ["", "MIT OR", "OR MIT", "(MIT", "()", "MIT AND OR ISC", "(MIT OR ISC) WITH x"],
)
def test_malformed_expressions_return_none(source):
    assert evaluate_expression(source) is None
