"""Brute-force reference implementations of the deduplication operators."""

import re
from collections import Counter
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def flag_repeated_ngrams(sequences: list, length: int) -> list[list[bool]]:
    """Flag each item covered by an n-gram of size ``length`` that occurs more than once across all sequences."""
    counts = Counter(
        items[i : i + length]
        for items in sequences
        for i in range(len(items) - length + 1)
    )
    result = []
    for items in sequences:
        flags, span_end = [], 0
        for i in range(len(items)):
            if counts[items[i : i + length]] > 1:
                span_end = i + length
            flags.append(i < span_end)
        result.append(flags)
    return result


def find_true_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for flag, indices in groupby(range(len(flags)), flags.__getitem__)
        if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def shingles(items, length: int) -> Counter:
    return Counter(
        items[i : i + length] for i in range(max(len(items) - length + 1, 1))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def find_connected_components(
    multisets: list[Counter], threshold: float = 0.8
) -> list[int]:
    """Label each multiset with the lowest index in its connected component.

    An edge requires a Jaccard similarity of at least ``threshold``.
    """
    labels, sizes = list(range(len(multisets))), [
        multiset.total() for multiset in multisets
    ]
    for i, j in combinations(range(len(multisets)), 2):
        min_size, max_size = sorted((sizes[i], sizes[j]))
        if (
            min_size >= 0.5 * max_size
            and labels[i] != labels[j]
            and jaccard_similarity(multisets[i], multisets[j]) >= threshold
        ):
            new_label, old_label = sorted((labels[i], labels[j]))
            labels = [new_label if label == old_label else label for label in labels]
    return labels


def sort_by_id(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
