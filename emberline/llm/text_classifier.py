"""Logistic regression classifiers that detect defects, such as junk or abusive content, from text alone.

Features are document-level statistics (character classes, word lengths and repetition) and counts of *marker
words*, which are words associated with the defect in the labelled data.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays
from emberline.llm.staging import save
from emberline.sources.scratch import scratch_scope

MAX_TRAINING_ROWS = 20_000
MAX_MARKERS = 512

# A marker must occur mostly in positive examples, with a likelihood ratio of at least e ** 9 against chance.
_MIN_MARKER_PRECISION = 0.8
_MARKER_LOG_LIKELIHOOD = 9.0
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50

_PROSE, _UPPER_CASE, _DIGIT, _STOP, _LINE_END, _SYMBOL = range(6)
_BYTE_CLASS = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100), *b" \t\r'\"-()"]] = (
    _PROSE
)
_BYTE_CLASS[ord("A") : ord("Z") + 1] = _UPPER_CASE
_BYTE_CLASS[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASS[list(b".,;:?")] = _STOP
_BYTE_CLASS[ord("\n")] = _LINE_END
_LOWER_CASE_OR_SPACE = np.array(
    [b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()],
    np.uint8,
)


class TextDefectModel(NamedTuple):
    """A fitted classifier: sorted word hashes (``markers``), per-feature ``weights`` and the log-odds ``bias``."""

    markers: np.ndarray
    weights: np.ndarray
    bias: float


def fit_fault_models(
    examples: DataFrame, label_cols: Sequence[str], max_rows: int = MAX_TRAINING_ROWS
) -> dict[str, TextDefectModel]:
    """Fit a model for each boolean column in ``label_cols``, on at most ``max_rows`` rows with a ``text`` column.

    Rows with a null label are excluded from that label's model. Labels without both positive and negative
    examples are skipped. Words are counted on the executors; only a dozen features per row and model are collected.
    """

    @F.arrow_udf("array<long>")
    def hash_words(texts: pa.Array) -> pa.Array:
        tokenized = (_tokenize(chunk) for chunk in arrays.iter_chunks(texts))
        return pa.concat_arrays(
            [
                arrays.to_list_array(words.hashes().view(np.int64), words.offsets)
                for words in tokenized
            ]
        )

    with scratch_scope():
        examples = save(examples.select("text", *label_cols))
        label_counts = examples.groupBy(*label_cols).count().collect()
        if sum(row["count"] for row in label_counts) > max_rows:
            raise ValueError(f"More than {max_rows} training rows.")
        class_counts = {
            label: [
                sum(row["count"] for row in label_counts if row[label] is value)
                for value in (False, True)
            ]
            for label in label_cols
        }
        base_rates = {
            label: n_pos / (n_neg + n_pos)
            for label, (n_neg, n_pos) in class_counts.items()
            if n_neg and n_pos
        }
        if not base_rates:
            return {}
        words = examples.select(
            *base_rates, F.explode(F.array_distinct(hash_words("text"))).alias("word")
        )
        count_aggs = (
            F.struct(F.count_if(label).alias("faulty"), F.count(label).alias("all"))
            for label in base_rates
        )
        word_counts = save(
            words.groupBy("word").agg(
                *(agg.alias(label) for agg, label in zip(count_aggs, base_rates))
            )
        )
        markers = {
            label: _select_marker_words(word_counts.select("word", f"{label}.*"), rate)
            for label, rate in base_rates.items()
        }

        @F.arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            matrix = np.hstack(_features(texts, list(markers.values())))
            return arrays.to_list_array(
                matrix.reshape(-1), np.arange(len(texts) + 1) * matrix.shape[1]
            )

        table = examples.select(
            *base_rates, extract_features("text").alias("features")
        ).toArrow()

    matrices = np.hsplit(
        pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1),
        len(base_rates),
    )
    models = {}
    for label, matrix in zip(base_rates, matrices):
        labelled = matrix[table[label].is_valid().to_numpy()]
        models[label] = TextDefectModel(
            markers[label],
            *_fit_logistic(labelled, table[label].drop_null().to_numpy()),
        )
    return models


def fault_log_odds(text: Column, models: dict[str, TextDefectModel]) -> Column:
    """Return a struct column with each model's predicted log-odds for the text."""

    @F.arrow_udf(", ".join(f"{label} double" for label in models))
    def score_texts(texts: pa.Array) -> pa.Array:
        matrices = _features(texts, [model.markers for model in models.values()])
        log_odds = [
            (matrix * model.weights).sum(axis=1) + model.bias
            for matrix, model in zip(matrices, models.values())
        ]
        return pa.StructArray.from_arrays(log_odds, list(models))

    # The UDF is deterministic. Marking it otherwise only stops Catalyst from re-evaluating it for each filter.
    return score_texts.asNondeterministic()(text)


def _select_marker_words(word_counts: DataFrame, base_rate: float) -> np.ndarray:
    """Return sorted hashes of the words whose share of ``faulty`` documents most significantly exceeds ``base_rate``."""
    n_pos = F.col("faulty")
    n_neg = F.col("all") - F.col("faulty")
    precision = F.try_divide("faulty", "all")
    log_likelihood_ratio = n_pos * F.log(precision / base_rate) + F.coalesce(
        n_neg * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    candidates = word_counts.filter(
        (precision >= max(_MIN_MARKER_PRECISION, base_rate))
        & (log_likelihood_ratio >= _MARKER_LOG_LIKELIHOOD)
    )
    top_words = (
        candidates.orderBy(log_likelihood_ratio.desc(), "word")
        .limit(MAX_MARKERS)
        .collect()
    )
    return np.sort(
        np.array([row["word"] for row in top_words], np.int64).view(np.uint64)
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression by Newton's method. Rows are sorted so input order has no effect."""
    order = np.lexsort([labels, *features.T])
    features, labels = features[order], labels[order]
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights[:-1] / scale, float(weights[-1] - weights[:-1] @ (mean / scale))


def _tokenize(texts: pa.Array) -> arrays.WordSpans:
    data, offsets = arrays.flatten(texts)
    return arrays.split_words(
        arrays.to_binary_array(_LOWER_CASE_OR_SPACE.take(data), offsets)
    )


def _features(texts: pa.Array, marker_sets: list[np.ndarray]) -> list[np.ndarray]:
    """Return a feature matrix for each marker set, with one row per text."""
    by_chunk = [
        _chunk_features(chunk, marker_sets) for chunk in arrays.iter_chunks(texts)
    ]
    return [np.vstack(parts) for parts in zip(*by_chunk)]


def _chunk_features(texts: pa.Array, marker_sets: list[np.ndarray]) -> list[np.ndarray]:
    data, byte_offsets = arrays.flatten(texts)
    words = _tokenize(texts)
    byte_classes = _BYTE_CLASS.take(data)
    hashes = words.hashes()
    text_idx = arrays.parent_indices(words.offsets)
    lengths = words.ends - words.starts
    n_bytes = np.diff(byte_offsets) + 1
    n_words = np.diff(words.offsets) + 1

    def count_per_text(
        mask: np.ndarray, offsets: np.ndarray = words.offsets
    ) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def count_duplicates(values: np.ndarray, parent_idx: np.ndarray) -> np.ndarray:
        keys = np.sort(parent_idx << 32 | (values >> 32).view(np.int64))
        return np.bincount(
            keys[~arrays.run_start_mask(keys)] >> 32, minlength=len(texts)
        )

    within_text = text_idx[:-2] == text_idx[2:]
    text_stats = [
        *(
            np.sqrt(count_per_text(byte_classes == byte_class, byte_offsets) / n_bytes)
            for byte_class in range(_UPPER_CASE, _SYMBOL + 1)
        ),
        count_per_text(lengths <= 3) / n_words,
        count_per_text(lengths > 20) / n_words,
        count_duplicates(hashes, text_idx) / n_words,
        count_duplicates(
            arrays.hash_windows(hashes, 3)[within_text], text_idx[2:][within_text]
        )
        / n_words,
        np.minimum(np.log(n_words), 8.0),
        1 / np.sqrt(n_words),
    ]
    matrices = []
    for markers in marker_sets:
        is_marker = pc.is_in(hashes, pa.array(markers)).to_numpy(zero_copy_only=False)
        n_distinct = count_per_text(is_marker) - count_duplicates(
            hashes[is_marker], text_idx[is_marker]
        )
        matrices.append(
            np.column_stack(
                [
                    *text_stats,
                    np.log1p(n_distinct),
                    np.sqrt(count_per_text(is_marker) / n_words),
                ]
            )
        )
    return matrices
