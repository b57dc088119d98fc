"""Tests that substring and suffix-array deduplication exactly match a brute-force comparison of all windows."""

from collections import Counter
from itertools import compress, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import arrays, blocks, bwt, suffix_dedup
from emberline.llm.substring_dedup import (
    doubling_levels,
    level_lengths,
    remove_repeated_windows,
)
from emberline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import flag_repeated_ngrams, find_true_spans, split_words
from tests.llm.corpora import (
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    make_repetitive_rows,
)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(blocks, "BUCKET_PLACES", 10_000)
    monkeypatch.setattr(suffix_dedup, "MERGE_BYTES", 20_000)


@pytest.mark.parametrize("window", [35, 3])
def test_remove_repeated_windows_matches_brute_force(spark, small_blocks, window):
    rows = make_repetitive_rows()
    tokenized = [tuple(split_words(text)) for _, text in rows]
    expected = [
        (*row, tuple(compress(words, (not flag for flag in flags))))
        for row, words, flags in zip(
            rows, tokenized, flag_repeated_ngrams(tokenized, window)
        )
    ]
    result = remove_repeated_windows(documents(spark, rows), window)
    assert Counter(
        (row.doc_id, row.text, tuple(split_words(row.kept_text)))
        for row in result.collect()
    ) == Counter(expected)
    assert_extra_columns_preserved(result)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a\tb  x y z\nc\n"), (2, "x y\tz")]
    result = {
        row.doc_id: row
        for row in remove_repeated_windows(documents(spark, rows), 3).collect()
    }
    assert (result[1].kept_text, result[1].removed) == (" a\tb  c\n", [(6, 12)])
    assert (result[2].kept_text, result[2].removed) == ("", [(0, 5)])


def test_window_length_doubles_until_no_repeats_remain(spark):
    assert list(islice(level_lengths(35), 5)) == [9, 18, 35, 70, 140]
    generator = TextGenerator()
    long_text = generator.prose(20)
    short_text = generator.prose(9)
    segments = blocks.documents_to_segments(
        blocks.assign_blocks(
            documents(spark, enumerate([long_text, long_text, short_text, short_text]))
        )
    )
    assert [
        (length, repeats.count()) for length, repeats in doubling_levels(segments, 8)
    ] == [(8, 4), (16, 2), (32, 0)]


@pytest.mark.parametrize(
    "min_length, crowded_bytes", [(400, 1 << 30), (400, 12_000), (16, 12_000)]
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, small_blocks, tiny_tasks, monkeypatch, min_length, crowded_bytes
):
    monkeypatch.setattr(suffix_dedup, "CROWDED_HOME_BYTES", crowded_bytes)
    rows = make_repetitive_rows()
    encoded = [(text or "").encode() for _, text in rows]
    expected = [
        (
            *row,
            bytes(compress(text_bytes, (not flag for flag in flags))),
            *find_true_spans(flags),
        )
        for row, text_bytes, flags in zip(
            rows, encoded, flag_repeated_ngrams(encoded, min_length)
        )
    ]
    result = remove_repeated_bytes(documents(spark, rows), min_length)
    actual = [
        (row.doc_id, row.text, bytes(row.kept_bytes), *map(tuple, row.removed))
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(None, None), (1, "")]])
def test_removes_nothing_from_empty_or_null_input(spark, operator, rows):
    assert [row.removed for row in operator(documents(spark, rows)).collect()] == [
        []
    ] * len(rows)


@settings(deadline=None)
@given(
    shards=st.lists(
        st.lists(st.text("ab\x00", max_size=30), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    depth=st.integers(1, 40),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    merged = bwt.merge(
        [bwt.transform(*arrays.flatten(pa.array(shard))) for shard in shards], depth
    )
    strings = [string for shard in shards for string in shard]
    suffix_by_row = {
        row: string[position:][:depth]
        for string, rows in zip(strings, bwt.inverse_suffix_array(merged, 31))
        for position, row in enumerate(rows)
    }
    suffixes = [suffix_by_row[row] for row in merged.interleave]
    assert np.array_equal(
        np.sort(merged.interleave), np.arange(sum(map(len, strings)) + len(strings))
    )
    assert suffixes == sorted(suffixes)
    assert merged.common.tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
