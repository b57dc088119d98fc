"""BagMinHash (Ertl, 2018): signatures whose slots match with probability equal to the weighted Jaccard similarity.

Every element has one Poisson process of rate 1 per unit of weight, and each point is assigned to a random slot.
A slot holds the minimum arrival time over all units in the bag. Rather than being enumerated, the units are
grouped into the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, each with one process at the sum of their
rates. A point is mapped to its unit by one random bit per bisection, and is accepted if the element's weight
covers that unit. A process stops once it exceeds the largest slot value, since it can no longer lower any slot.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm import arrays


class Multisets(NamedTuple):
    """A batch of multisets (bags), stored as distinct 64-bit ``elements`` with positive integer ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def build_shingle_multisets(texts: pa.Array, length: int) -> Multisets:
    """Count each text's shingles of ``length`` lowercased words. A shorter or empty text yields one shingle."""
    words = arrays.split_words(pc.utf8_lower(texts))
    n_words = np.diff(words.offsets)
    padded_offsets = arrays.lengths_to_offsets(np.maximum(n_words, length))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_shingles = np.diff(padded_offsets) - length + 1
    shingles = arrays.hash_windows(padded, length)[
        arrays.concat_ranges(padded_offsets[:-1], n_shingles)
    ]

    offsets = arrays.lengths_to_offsets(n_shingles)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = arrays.run_start_mask(shingles)
    is_run_start[offsets[:-1]] = True
    first, last = arrays.run_bounds(is_run_start)
    return Multisets(shingles[first], last - first + 1, np.searchsorted(first, offsets))


def as_sets(bags: Multisets) -> pa.Array:
    """Expand bags to sets with one integer per unit of weight, so that set Jaccard equals weighted Jaccard."""
    unit_index = arrays.concat_ranges(0, bags.weights).view(np.uint64)
    members = np.repeat(bags.elements, bags.weights) + unit_index * arrays.GOLDEN_GAMMA
    return arrays.to_list_array(
        members.view(np.int64), arrays.lengths_to_offsets(bags.weights)[bags.offsets]
    )


def outlines(bags: Multisets, n_words: int) -> pa.Array:
    """Sketch each set from :func:`as_sets` as its size plus 64-bit parity words, with one bit flipped per member."""
    sets = as_sets(bags)
    members = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy()
    sketches = np.zeros((len(sets), 1 + n_words), np.int64)
    sketches[:, 0] = np.diff(offsets)
    np.bitwise_xor.at(
        sketches,
        (arrays.parent_indices(offsets), 1 + (members >> 6) % n_words),
        1 << (members & 63),
    )
    return arrays.to_list_array(
        sketches.reshape(-1), np.arange(len(sets) + 1) * (1 + n_words)
    )


def compute_signatures(bags: Multisets, n_slots: int, seed: int = 0) -> np.ndarray:
    """Return a matrix of minimum arrival times by bag and slot. Each iteration draws one point per active process."""
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    level = arrays.concat_ranges(0, n_ranges)
    lower_bound = (1 << level) >> 1
    rate = (1 << level) - lower_bound
    residual_weight = np.repeat(bags.weights, n_ranges) - lower_bound
    bag = np.repeat(arrays.parent_indices(bags.offsets), n_ranges)
    state = arrays.mix64(
        np.repeat(arrays.mix64(bags.elements + np.uint64(seed)), n_ranges)
        + level.view(np.uint64)
    )
    time = np.zeros(len(state))

    signatures = np.full((len(bags.offsets) - 1, n_slots), np.inf)
    max_time = np.full(len(signatures), np.inf)
    while len(state):
        state += arrays.GOLDEN_GAMMA
        time_bits = arrays.mix64(state)
        position_bits = (arrays.mix64(time_bits) >> 1).view(np.int64)
        time -= np.log(((time_bits >> 11) + 1) * 2.0**-53) / rate
        accepted = (position_bits & rate - 1) < residual_weight
        slot = (position_bits >> 32) * n_slots >> 31
        np.minimum.at(
            signatures.reshape(-1),
            bag * n_slots + slot,
            np.where(accepted, time, np.inf),
        )

        active_bags = bag[arrays.run_start_mask(bag)]
        max_time[active_bags] = signatures[active_bags].max(axis=1)
        active = np.flatnonzero(time < max_time[bag])
        if len(active) < len(state):
            state, time, rate, residual_weight, bag = (
                values[active] for values in (state, time, rate, residual_weight, bag)
            )
    return signatures


def band_buckets(signatures: np.ndarray, band_rows: int) -> pa.Array:
    """Return each signature's LSH bucket hashes, one per band of ``band_rows`` slots."""
    slot_hashes = arrays.mix64(
        signatures.view(np.uint64)
        + np.arange(signatures.shape[1], dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    buckets = slot_hashes.reshape(-1, band_rows).sum(axis=1).view(np.int64)
    return arrays.to_list_array(
        buckets, np.arange(len(signatures) + 1) * (signatures.shape[1] // band_rows)
    )
