"""Byte-level BPE encoding and decoding without a shuffle.

Text is split into pre-tokens, which are deduplicated per section before lookup. A minimal perfect hash resolves
those that are already in the vocabulary. The rest are merged pair by pair using a heap over a linked list.
"""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.corpus import (
    row_struct_without_text,
    schema_with_row,
    flatten_row_struct,
    text_or_empty,
)
from emberline.llm.perfect_hash import build_perfect_hash

# The pre-tokenization pattern used to train the public byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Identical pre-tokens within a section of this many bytes are encoded only once.
_SECTION_BYTES = 1 << 24
_MERGE_BYTES = 1 << 13
_RESULT_TYPES = {"token_ids": "array<int>", "ids_sha256": "string", "decoded": "binary"}


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


class PairMerger:
    """Merges adjacent symbols of a pre-token, lowest rank first and leftmost on ties, in ``O(n log n)`` time."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._priorities = {token: rank << 32 for token, rank in ranks.items()}
        self._byte_ids = np.array([ranks.get(bytes([byte]), -1) for byte in range(256)])
        self._pair_ranks = np.full((256, 256), -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._pair_ranks[tuple(token)] = rank

    def merge(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token.

        Symbols form a doubly linked list indexed by start offset. A candidate merge of a symbol with the next is
        packed into one integer, with the rank in the high bits and the position in the low bits. Candidates are
        queued in the pre-token's heap and become stale if either symbol changes.
        """
        data, offsets = arrays.flatten(pretokens)
        initial_candidates = self._pair_ranks[
            data, np.roll(data, -1)
        ] << 32 | np.arange(len(data))
        initial_candidates[offsets[1:] - 1] = -1
        mergeable = np.flatnonzero(initial_candidates >= 0)
        heaps = initial_candidates[mergeable].tolist()
        heap_offsets = np.searchsorted(mergeable, offsets).tolist()
        text = data.tobytes()
        ids = self._byte_ids[data].tolist()
        candidates = initial_candidates.tolist()
        positions = list(range(-1, len(data) + 1))
        get_priority = self._priorities.get
        prev_pos, next_pos = positions[:-2], positions[2:]

        for (first, stop), (heap_start, heap_end) in zip(
            pairwise(offsets.tolist()), pairwise(heap_offsets)
        ):
            heapify(heap := heaps[heap_start:heap_end])
            while heap:
                candidate = heappop(heap)
                if candidates[start := candidate & 0xFFFFFFFF] != candidate:
                    continue
                middle = next_pos[start]
                end = next_pos[start] = next_pos[middle]
                ids[start] = candidate >> 32
                ids[middle] = candidates[middle] = -1
                if end < stop:
                    prev_pos[end] = start
                    if (
                        priority := get_priority(text[start : next_pos[end]])
                    ) is not None:
                        candidates[start] = candidate = priority | start
                        heappush(heap, candidate)
                if start > first:
                    candidates[left := prev_pos[start]] = -1
                    if (priority := get_priority(text[left:end])) is not None:
                        candidates[left] = candidate = priority | left
                        heappush(heap, candidate)

        ids = np.array(ids, np.int32)
        token_starts = np.flatnonzero(ids >= 0)
        return arrays.to_list_array(
            ids[token_starts], np.searchsorted(token_starts, offsets)
        )


class BytePairCodec:
    """A BPE codec in which a token's rank is both its id and its merge priority. It is serialized with the tasks."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary has a token for every byte.")
        tokens = pa.array(list(ranks), pa.binary())
        self._pattern = pattern
        self._hash = build_perfect_hash(_hash_binary_array(tokens))
        slot_order = np.argsort(self._hash.slots(_hash_binary_array(tokens)))
        self._tokens = tokens.take(slot_order)
        self._ids = np.array(list(ranks.values()), np.int32)[slot_order]

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, with no special tokens. Null or empty text yields an empty array.

        Invalid UTF-8 bytes are encoded as the replacement character. Which characters count as letters
        depends on the Unicode version of the ``regex`` package.
        """

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merger = self._merger()
            for texts in batches:
                yield pa.concat_arrays(list(self._encode(texts, merger)))

        return encode_texts(F.make_valid_utf8(text))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with its ``token_ids``, their ``ids_sha256``, and the ``decoded`` bytes.

        The digest is computed over the ids as little-endian unsigned 32-bit integers. Unlike :meth:`encode` followed
        by :meth:`decode`, this uses one Python worker per task, which returns its results in small batches.

        Null text is treated as empty, and each row is encoded independently, regardless of its id. Empty input
        returns no rows. Result columns overwrite existing columns with the same name.
        """

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merger = self._merger()
            for batch in batches:
                rows = batch["row"]
                for ids in self._encode(batch["text"], merger):
                    digests = [
                        hashlib.sha256(
                            token_ids.values.to_numpy().astype("<u4")
                        ).hexdigest()
                        for token_ids in ids
                    ]
                    yield pa.record_batch(
                        [rows[: len(ids)], ids, digests, self._decode(ids)],
                        ["row", *_RESULT_TYPES],
                    )
                    rows = rows[len(ids) :]

        texts = docs.select(
            row_struct_without_text(), F.make_valid_utf8(text_or_empty()).alias("text")
        )
        results = texts.mapInArrow(
            encode_and_decode, schema_with_row(texts, _RESULT_TYPES)
        )
        return flatten_row_struct(
            results, **{name: F.col(name) for name in _RESULT_TYPES}
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""

        @F.arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self._decode(id_lists)

        return decode_ids(ids.cast("array<int>"))

    def _merger(self) -> PairMerger:
        return PairMerger(dict(zip(self._tokens.to_pylist(), self._ids.tolist())))

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        slots = pc.index_in(id_lists.values, pa.array(self._ids))
        tokens = pa.ListArray.from_arrays(id_lists.offsets, self._tokens.take(slots))
        return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)

    def _encode(self, texts: pa.Array, merger: PairMerger) -> Iterator[pa.Array]:
        """Yield the token ids of the texts, one chunk at a time."""
        pretokenize = partial(regex.compile(self._pattern).findall, concurrent=False)
        for section in arrays.iter_chunks(texts.fill_null(""), _SECTION_BYTES):
            chunks = [
                pa.array(map(pretokenize, chunk.to_pylist()), pa.list_(pa.string()))
                for chunk in arrays.iter_chunks(section)
            ]
            dict_encoded = (
                pa.chunked_array([pretokens.values for pretokens in chunks])
                .dictionary_encode()
                .combine_chunks()
            )
            id_lookup = self._look_up(dict_encoded.dictionary.cast(pa.binary()), merger)
            indices = dict_encoded.indices
            for pretokens in chunks:
                token_ids = id_lookup.take(indices[: len(pretokens.values)])
                indices = indices[len(pretokens.values) :]
                yield pa.ListArray.from_arrays(
                    token_ids.offsets.take(pretokens.offsets), token_ids.values
                )

    def _look_up(self, pretokens: pa.Array, merger: PairMerger) -> pa.Array:
        """Return each pre-token's ids, from the perfect hash if it is in the vocabulary and the merger otherwise."""
        slots = self._hash.slots(_hash_binary_array(pretokens))
        is_token = pc.equal(self._tokens.take(slots), pretokens).to_numpy(
            zero_copy_only=False
        )
        matched_ids = arrays.to_list_array(
            self._ids[slots[is_token]], np.arange(is_token.sum() + 1)
        )
        merged_ids = map(
            merger.merge, arrays.iter_chunks(pretokens.filter(~is_token), _MERGE_BYTES)
        )
        position = (
            np.where(
                is_token, np.cumsum(is_token), len(matched_ids) + np.cumsum(~is_token)
            )
            - 1
        )
        return pa.concat_arrays([matched_ids, *merged_ids]).take(position)


def _hash_binary_array(values: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten(values)
    return arrays.hash_slices(data, offsets[:-1], offsets[1:])
