"""Remove duplicate word sequences, found by doubling the window length at each level.

A long window can only be a duplicate if every shorter window inside it is. The first level compares all short
windows in the corpus. Each later level doubles the length and searches only the remaining *passages*: the
maximal runs of duplicate windows. The first level prunes most of the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.blocks import (
    NOT_REPEATED,
    find_duplicate_segments,
    assign_blocks,
    remove_spans,
    total_bytes,
    documents_to_segments,
)
from emberline.llm.corpus import flatten_row_struct
from emberline.llm.staging import workspace

WINDOW_WORDS = 35

# Shorter windows match by chance too often to prune much text.
MIN_WINDOW_WORDS = 8
_BYTES_PER_WORD = 6


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at another position in the input.

    Adds ``kept_text`` and ``removed``, the deleted byte ranges. Words are split on ASCII whitespace and compared
    exactly. Each word is removed with its trailing whitespace; the remaining text keeps its layout.

    All occurrences are removed, including overlapping ones within a document and those in duplicate rows. Nothing is
    removed from null, empty or shorter texts, and ids are ignored. Full-length windows are compared by
    fingerprints of more than 96 bits. Empty input returns no rows; output columns overwrite same-named columns.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    corpus = assign_blocks(docs)
    with workspace(docs.sparkSession) as save_result:
        for length, passages in doubling_levels(documents_to_segments(corpus), window):
            # Longer duplicates consist of duplicate windows of this length, so they cover no additional words.
            if length == window:
                break
        spans = save_result(
            passages.select(
                "block", "start", (F.col("start") + F.octet_length("text")).alias("end")
            )
        )
    deduped = remove_spans(corpus, spans)
    return flatten_row_struct(
        deduped, kept_text=F.col("kept").cast("string"), removed=F.col("removed")
    )


def doubling_levels(pieces: DataFrame, window: int) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and its passages of at least ``window`` words, until a level is empty."""
    n_bytes = total_bytes(pieces)
    for length in level_lengths(window):
        # Below the target length, a hash collision only retains an extra candidate, so short fingerprints suffice.
        build_windows = partial(
            _Windows,
            length=length,
            shortest_passage=window,
            n_hashes=1 if length < window else 2,
        )
        pieces = find_duplicate_segments(
            pieces, build_windows, n_bytes / _BYTES_PER_WORD
        )
        yield length, pieces
        if not (n_bytes := total_bytes(pieces)):
            return


def level_lengths(window: int) -> Iterator[int]:
    """Yield doubling window lengths, rounded to include ``window``: for 35, that is 9, 18, 35, 70, 140 and so on."""
    for halvings in range((window // MIN_WINDOW_WORDS).bit_length() - 1, 0, -1):
        yield -(-window >> halvings)
    while True:
        yield window
        window *= 2


class _Windows:
    """Fixed-length sliding word windows over a batch of text segments."""

    def __init__(
        self, pieces: pa.Table, length: int, shortest_passage: int, n_hashes: int
    ):
        self._length = length
        self._shortest_passage = shortest_passage
        self._words = words = arrays.split_words(pieces["text"])
        window_counts = np.maximum(np.diff(words.offsets) - length + 1, 0)
        self._piece = np.repeat(np.arange(len(window_counts)), window_counts)
        self._first_word = arrays.concat_ranges(words.offsets[:-1], window_counts)

        offset_deltas = pieces["start"].to_numpy() - words.byte_offsets[:-1]
        self.places = words.starts[self._first_word] + offset_deltas[self._piece]
        word_hashes = words.hashes()
        window_hashes = [
            arrays.hash_windows(word_hashes, length, seed)[self._first_word]
            for seed in range(n_hashes)
        ]
        self.prints = np.stack(window_hashes, axis=1)

    def cut(self, matches: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        words = self._words
        duplicates = np.flatnonzero(matches != NOT_REPEATED)
        is_run_start = arrays.run_start_mask(
            duplicates - np.arange(len(duplicates))
        ) | arrays.run_start_mask(self._piece[duplicates])
        first, last = (duplicates[bound] for bound in arrays.run_bounds(is_run_start))
        meets_min_length = last - first + self._length >= self._shortest_passage
        first = first[meets_min_length]
        last = last[meets_min_length]

        next_word_starts = np.append(words.starts, len(words.data))[
            self._first_word[last] + self._length
        ]
        ends = np.minimum(next_word_starts, words.byte_offsets[self._piece[last] + 1])
        text = arrays.slices_to_binary_array(
            words.data, words.starts[self._first_word[first]], ends
        )
        return {"start": self.places[first], "text": text}
