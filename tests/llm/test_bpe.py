"""Tests that the BPE codec matches tiktoken's token IDs and decodes them to the original text."""

import os
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm.bpe import SPLIT_PATTERN, BytePairCodec, PairMerger, read_ranks
from emberline.llm.perfect_hash import build_perfect_hash
from emberline.llm.recipe import RANKS_FILE
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
)
from tests.support import evaluate_column_function


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(str(Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    texts = [text for _, text in make_edge_case_rows(0)]
    texts += [
        "it's  I'LL \n\n 12345 <|endoftext|>  ",
        "a" * 30_000,
        " " * 3000 + "x",
        "é" * 999,
        "\x1c \x85  　a",
    ]
    # Exclude unassigned code points: whether they count as letters depends on each library's Unicode version.
    assigned_chars = (
        char
        for char in map(chr, range(0x110000))
        if unicodedata.category(char) not in ("Cn", "Cs")
    )
    texts.append("'s".join(assigned_chars))
    codec = BytePairCodec(ranks)
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = evaluate_column_function(spark, codec.encode, texts, "string")
    assert [
        ids == reference.encode_ordinary(text or "")
        for text, ids in zip(texts, encoded)
    ] == [True] * len(texts)
    assert evaluate_column_function(spark, codec.decode, encoded, "array<int>") == [
        (text or "").encode() for text in texts
    ]


def test_decode_returns_null_for_invalid_token_ids(spark, ranks):
    id_lists = [None, [1, None], [10**6], [-1], [], [ranks[b"a"]]]
    assert evaluate_column_function(
        spark, BytePairCodec(ranks).decode, id_lists, "array<int>"
    ) == [None, None, None, None, b"", b"a"]


def test_round_trip_handles_empty_input_and_missing_text(spark, ranks):
    codec = BytePairCodec(ranks)
    assert codec.round_trip(documents(spark, [])).collect() == []
    result = codec.round_trip(documents(spark, [(None, None), (1, "")]))
    assert [(row.token_ids, row.decoded) for row in result.collect()] == [([], b"")] * 2
    assert_extra_columns_preserved(result)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5}
    assert PairMerger(ranks).merge(
        pa.array([b"abc", b"aaa", b"b", b"c"])
    ).to_pylist() == [[0, 3], [5, 0], [1], [2]]


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=200))
def test_hash_is_minimal_and_perfect(key_set):
    keys = np.array(list(key_set), np.uint64)
    assert sorted(build_perfect_hash(keys).slots(keys)) == list(range(len(keys)))
