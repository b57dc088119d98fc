"""Licence detection. A single Aho-Corasick pass per text finds all notice phrases and SPDX tags."""

import math
import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from emberline.llm.corpus import flatten_row_struct, row_struct, text_or_empty
from emberline.llm.license_terms import (
    FAMILIES,
    PROPRIETARY,
    TERMS,
    UNKNOWN,
    LicenseExpression,
    evaluate_expression,
)

NOTICE_PHRASES = {
    phrase: label for label, family in FAMILIES.items() for phrase in family.phrases
}

# Each word in a matched phrase halves the uncertainty that it is a licence statement. A valid SPDX tag scores 1.
_UNCERTAINTY_PER_WORD = 0.5

_TAG_PHRASE = "spdx license identifier"
_TAG = re.compile(
    rb"spdx-license-identifier[ \t]*:((?:(?!spdx-license-identifier)[^\r\n])*)"
)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_LOWER_CASE_OR_SPACE = bytes(
    byte if _WORD.match(bytes([byte])) else 0x20 for byte in bytes(range(256)).lower()
)

_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})
        ),
        "expressions": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Add licence detection columns without a shuffle. ``phrases`` maps notice phrases to labels.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased; ``n_words`` counts them.
    ``notices`` lists every phrase match with the index of its first word. ``expressions`` holds the well-formed
    values of ``SPDX-License-Identifier`` tags, and ``labels`` the sorted families from both notices and tags.
    ``terms`` holds the most restrictive terms found, using only the tags if there are any; "all rights reserved"
    applies only when no other licence is found. ``score`` is the detection confidence, from 0 to 1.

    Null or empty text yields zero words, empty lists, null terms and a score of 0. Rows are scanned independently,
    regardless of id. Empty input returns no rows. Output columns overwrite existing columns of the same name.
    """

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase, label in {**phrases, _TAG_PHRASE: None}.items():
            words = _words(phrase.encode())
            automaton.add_word(_join_with_padding(words), (len(words), phrase, label))
        automaton.make_automaton()
        for texts in batches:
            yield pa.array(
                [_scan_text(text.as_py(), automaton) for text in texts],
                _SCAN_RESULT_TYPE,
            )

    scanned = docs.select(
        row_struct(), scan_texts(text_or_empty().cast("binary")).alias("found")
    )
    return flatten_row_struct(
        scanned,
        **{field.name: F.col("found")[field.name] for field in _SCAN_RESULT_TYPE},
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_LOWER_CASE_OR_SPACE).split()


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that substring matches align with word boundaries."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    words = _words(text)
    padded_text = _join_with_padding(words)
    notices = []
    tag_word_indices = []
    uncertainty_by_phrase = {}
    n_words_scanned = position = 0
    for end, (n_phrase_words, phrase, label) in automaton.iter(padded_text):
        n_words_scanned += padded_text.count(" ", position, end)
        position = end
        if label is None:
            tag_word_indices.append(n_words_scanned - n_phrase_words)
        else:
            notices.append((n_words_scanned - n_phrase_words, phrase, label))
            uncertainty_by_phrase[phrase] = _UNCERTAINTY_PER_WORD**n_phrase_words

    expressions = (
        list(_parse_spdx_tags(text, tag_word_indices)) if tag_word_indices else []
    )
    notice_labels = {label for _, _, label in notices}
    detected_terms = {expression.terms for expression in expressions} or {
        FAMILIES[label].terms if label in FAMILIES else UNKNOWN
        for label in notice_labels
    }
    return {
        "n_words": len(words),
        "notices": sorted(notices),
        "expressions": [expression.text for expression in expressions],
        "labels": sorted(
            notice_labels.union(*(expression.labels for expression in expressions))
        ),
        "terms": (
            TERMS[max(detected_terms - {PROPRIETARY} or detected_terms)]
            if detected_terms
            else None
        ),
        "score": (
            1.0 if expressions else 1.0 - math.prod(uncertainty_by_phrase.values())
        ),
    }


def _parse_spdx_tags(
    text: bytes, tag_word_indices: list[int]
) -> Iterator[LicenseExpression]:
    """Locate each matched SPDX tag in the original punctuated text and yield its expression if well-formed."""
    lower_text = text.lower()
    word_matches = _WORD.finditer(lower_text)
    n_consumed = 0
    for word_index in tag_word_indices:
        word_match = next(islice(word_matches, word_index - n_consumed, None))
        n_consumed = word_index + 1
        if (tag := _TAG.match(lower_text, word_match.start())) and (
            expression := evaluate_expression(tag[1].decode("latin-1"))
        ):
            yield expression
