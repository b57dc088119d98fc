"""Shuffle-free scoring. Only model ids and feature values are sent to Python workers, in Arrow batches."""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache, reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.detector.model import MODELS_PER_PASS, Model
from emberline.detector.trees import Scorer
from emberline.functions.grading import prediction_columns


def score(df: DataFrame, model: Model | None) -> DataFrame:
    """Add ``raw_score``, ``anomaly_score``, ``ml_prediction``, ``is_ml_anomaly`` and ``severity``.

    All of them are null if there is no model or the row has a missing feature value.
    """
    raw_score_col = F.lit(None).cast("double") if model is None else raw_score(model)
    return classify_scores(df.withColumn("raw_score", raw_score_col), model)


def classify_scores(raw_scored_df: DataFrame, model: Model | None) -> DataFrame:
    """Add the prediction columns to rows that already have the model's ``raw_score``."""
    return raw_scored_df.withColumns(
        prediction_columns(F.col("raw_score") - F.lit(model and model.score_offset))
    )


def score_by_model(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Like :func:`score`, but score each row with the model matching its ``model_id``, if any."""
    model_id = F.col("model_id")
    if not models:
        return score(df, None)
    model_batches = list(batched(models, MODELS_PER_PASS))
    batch_index = F.coalesce(
        lookup_by_model_id(
            {
                model.model_id: i
                for i, batch in enumerate(model_batches)
                for model in batch
            }
        ),
        F.lit(0),
    )
    scored_dfs = [
        df.filter(batch_index == i).withColumn("raw_score", _raw_score(batch, model_id))
        for i, batch in enumerate(model_batches)
    ]
    return classify_scores_by_model(reduce(DataFrame.unionByName, scored_dfs), models)


def classify_scores_by_model(
    raw_scored_df: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Like :func:`classify_scores`, but look up each row's score offset by ``model_id``."""
    offset = lookup_by_model_id(
        {model.model_id: model.score_offset for model in models}
    )
    return raw_scored_df.withColumns(prediction_columns(F.col("raw_score") - offset))


def lookup_by_model_id(values: Mapping[int, float]) -> Column:
    """Look up the row's ``model_id`` in ``values``, returning null if there is no match."""
    return (
        F.create_map(*map(F.lit, chain(*values.items())))[F.col("model_id")]
        if values
        else F.lit(None)
    )


def raw_score(model: Model, features: Sequence[Column] | None = None) -> Column:
    """Return the model's raw score, using its own feature columns or the given unscaled ``features``."""
    return _raw_score([model], F.lit(model.model_id), features)


def _raw_score(
    models: Sequence[Model], model_id: Column, features: Sequence[Column] | None = None
) -> Column:
    @F.arrow_udf("double")
    def isolation_score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        get_scorer = cache(lambda model: Scorer(model.forest, model.sample_size))
        for ids, *feature_arrays in batches:
            points = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in feature_arrays]
            )
            valid_mask = ids.is_valid().to_numpy(zero_copy_only=False) & ~np.isnan(
                points
            ).any(axis=0)
            model_ids = ids.fill_null(0).to_numpy()
            scores = np.full(len(ids), np.nan)
            for model in models:
                if len(
                    indices := np.flatnonzero(
                        valid_mask & (model_ids == model.model_id)
                    )
                ):
                    scores[indices] = get_scorer(model)(
                        model.scaler.standardise(points.take(indices, axis=1))
                    )
            yield pa.array(scores, mask=np.isnan(scores))

    # Scores are deterministic. The flag only stops Catalyst from re-evaluating the UDF for each filter on them.
    return isolation_score.asNondeterministic()(
        model_id.cast("long"), *(features or models[0].scaler.features)
    )
