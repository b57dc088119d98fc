"""Tests for exact deduplication: grouping duplicates and selecting the row to keep."""

from collections import Counter

from emberline.llm.exact_dedup import (
    PREFIX_CHARACTERS,
    drop_exact_duplicates,
    flag_exact_duplicates,
)
from tests.llm.corpora import assert_extra_columns_preserved, documents

SHARED_PREFIX = "o" * PREFIX_CHARACTERS
LONG_TEXT = "long " * 100_000

# Each case pairs an input (doc_id, text) with the expected (keep_id, group_size, kept).
CASES = [
    ((1, "ab c"), (2, 4, False)),
    ((3, "a\x0bb\x0cc"), (2, 4, False)),
    ((2, "a\tb\nc"), (2, 4, True)),
    ((None, "a b c"), (2, 4, False)),
    ((4, "ab c"), (4, 1, True)),
    ((5, "ABC"), (5, 1, True)),
    ((6, f"{SHARED_PREFIX}x"), (6, 1, True)),
    ((6, f"{SHARED_PREFIX}y"), (6, 1, True)),
    ((7, None), (9, 3, False)),
    ((8, ""), (9, 3, False)),
    ((9, "\r"), (9, 3, True)),
    ((10, LONG_TEXT), (10, 2, True)),
    ((10, LONG_TEXT), (10, 2, False)),
    ((11, f"{LONG_TEXT}!"), (11, 1, True)),
    ((None, "😀"), (None, 1, True)),
    *(((doc_id, "popular"), (100, 50, doc_id == 100)) for doc_id in range(100, 150)),
]


def test_flags_duplicate_groups_and_retained_rows(spark, tiny_tasks):
    result = flag_exact_duplicates(documents(spark, [row for row, _ in CASES]))
    actual = map(
        tuple, result.select("doc_id", "keep_id", "group_size", "kept").collect()
    )
    assert Counter(actual) == Counter((row[0], *expected) for row, expected in CASES)
    assert_extra_columns_preserved(result, "kept")


def test_drop_duplicates_leaves_retained_rows_unchanged(spark):
    result = drop_exact_duplicates(documents(spark, [row for row, _ in CASES]))
    assert Counter(row[:2] for row in result.collect()) == Counter(
        row for row, (_, _, is_kept) in CASES if is_kept
    )
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert flag_exact_duplicates(documents(spark, [])).collect() == []
