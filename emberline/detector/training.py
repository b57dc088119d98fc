"""Model training: fit the scaler by aggregation, the trees on a sample pool and the threshold by exact quantile."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.detector.model import (
    DEFAULT_SETTINGS,
    MODELS_PER_PASS,
    ForestSettings,
    Model,
)
from emberline.detector.sampling import (
    SAMPLE_KEY,
    filter_sample_pool,
    draw_sample_indices,
    with_sample_key,
)
from emberline.detector.scaler import Scaler, scaler_aggregates
from emberline.detector.scoring import (
    lookup_by_model_id,
    classify_scores,
    raw_score,
    score,
)
from emberline.detector.trees import LEAF, Forest, grow_forest
from emberline.operators.joins import GROUP_SIZE
from emberline.operators.quantiles import exact_quantiles, overall_quantiles
from emberline.session import run_concurrently
from emberline.sources.scratch import stage
from emberline.sources.tables import SCHEMAS


class Fit(NamedTuple):
    """A fitted model (``None`` for empty input) and its training rows with predictions."""

    model: Model | None
    scored: DataFrame


def fit(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_SETTINGS,
    n_rows: int | None = None,
) -> Fit:
    """Fit the scaler, forest and threshold. ``df`` is scanned three times and should be materialised.

    Rows are scored once, and the staged scores are reused for the threshold and the predictions. Passing the
    exact row count as ``n_rows`` avoids a separate count and lets the scaler and trees be fitted concurrently.
    """
    model = fit_model(df, id_cols, features, settings, n_rows)
    if model is None:
        return Fit(None, score(df, None))
    raw_scored_df = stage(df.withColumn("raw_score", raw_score(model)))
    (offset,) = overall_quantiles(
        raw_scored_df, "raw_score", [settings.contamination], n_rows
    )
    model = replace(model, score_offset=offset)
    return Fit(model, classify_scores(raw_scored_df, model))


def fit_without_anomalies(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    n_fits: int = 3,
    settings: ForestSettings = DEFAULT_SETTINGS,
    n_rows: int | None = None,
) -> Fit:
    """Fit iteratively, removing each round's anomalies from the training set before the next round.

    The final model scores all rows. ``dropped_round`` records the round after which a row was removed.
    """
    train_df, dropped_dfs = df, []
    for round_no in range(1, n_fits):
        scored_df = fit(train_df, id_cols, features, settings).scored
        dropped_dfs.append(
            scored_df.filter("is_ml_anomaly").select(
                *df.columns, F.lit(round_no).alias("dropped_round")
            )
        )
        train_df = scored_df.filter(~F.col("is_ml_anomaly")).select(df.columns)
    model, scored_df = fit(
        train_df, id_cols, features, settings, None if dropped_dfs else n_rows
    )
    scored_df = scored_df.withColumn("dropped_round", F.lit(None).cast("int"))
    for dropped_df in dropped_dfs:
        scored_df = scored_df.unionByName(score(dropped_df, model))
    return Fit(model, scored_df)


def fit_model(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_SETTINGS,
    n_rows: int | None = None,
) -> Model | None:
    """Fit the scaler and forest without a threshold. The model id is the fit time in epoch milliseconds."""
    model_id = time.time_ns() // 1_000_000
    group_sizes = None if n_rows is None else {model_id: n_rows}
    models = fit_models(
        df.withColumn("model_id", F.lit(model_id)),
        id_cols,
        features,
        settings,
        group_sizes,
    )
    return next(iter(models), None)


def fit_models(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings,
    group_sizes: Mapping[int, int] | None = None,
) -> dict[Model, int]:
    """Like :func:`fit_model`, but fit one model per ``model_id`` in two shared scans. Map each to its row count."""

    def collect_group_stats() -> list[Row]:
        stats_df = df.groupBy("model_id").agg(
            F.count("*").alias(GROUP_SIZE), *scaler_aggregates(features)
        )
        if (
            len(stats_rows := stats_df.orderBy("model_id").take(MODELS_PER_PASS + 1))
            > MODELS_PER_PASS
        ):
            raise ValueError(f"Fit at most {MODELS_PER_PASS} models in one pass.")
        return stats_rows

    def fit_and_collect_trees(known_sizes: Mapping[int, int]) -> pa.Table:
        sized_df = df.withColumn(
            GROUP_SIZE, lookup_by_model_id(known_sizes).cast("long")
        )
        return fit_trees(
            with_sample_key(sized_df, id_cols, settings),
            ["model_id"],
            features,
            settings,
        ).toArrow()

    if group_sizes is None:
        group_stats = collect_group_stats()
        trees = fit_and_collect_trees(
            {stats.model_id: stats[GROUP_SIZE] for stats in group_stats}
        )
    else:
        group_stats, trees = run_concurrently(
            df.sparkSession,
            collect_group_stats,
            partial(fit_and_collect_trees, group_sizes),
        )
    models = {}
    trained_micros = time.time_ns() // 1000
    for stats in group_stats:
        scaler = Scaler.from_row(features, stats)
        forest = _standardise_cuts(
            Forest.from_arrow(trees.filter(pc.field("model_id") == stats.model_id)),
            scaler,
        )
        model = Model(
            stats.model_id,
            trained_micros,
            settings.described(),
            scaler,
            forest,
            int(forest.node_size[0]),
        )
        models[model] = stats[GROUP_SIZE]
    return models


def calibrate_thresholds(
    models: Sequence[Model], raw_scored_df: DataFrame, settings: ForestSettings
) -> list[Model]:
    """Set each model's threshold from the materialised ``raw_score`` of the rows with its ``model_id``."""
    quantiles_df = exact_quantiles(
        raw_scored_df, "raw_score", [settings.contamination], by=["model_id"]
    )
    offsets = dict(quantiles_df.select("model_id", "quantile").collect())
    return [replace(model, score_offset=offsets[model.model_id]) for model in models]


def fit_trees(
    keyed_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Fit a forest per group and return one row per tree, with unscaled splits. Only sample pools are shuffled."""

    def fit_group(pool: pa.Table) -> pa.Table:
        trees = fit_forest_from_pool(pool, features, settings).to_arrow()
        for name in group_cols:
            trees = trees.append_column(name, pa.repeat(pool[name][0], len(trees)))
        return trees

    tree_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["model_trees"])
        if field.name in Forest._fields
    ]
    pools_df = filter_sample_pool(
        keyed_df.select(*group_cols, GROUP_SIZE, SAMPLE_KEY, *features), settings
    )
    return pools_df.groupBy(*group_cols).applyInArrow(
        fit_group, StructType([*tree_fields, *keyed_df.select(*group_cols).schema])
    )


def fit_forest_from_pool(
    pool: pa.Table,
    features: Sequence[str],
    settings: ForestSettings,
    rank_cache: dict | None = None,
) -> Forest:
    """Sample and fit one group's trees on unscaled values. For ``rank_cache``, see :func:`draw_sample_indices`.

    A uniform split between a feature's minimum and maximum is scale-invariant. Skipping the scaler here
    keeps the trees independent of its rounding errors, which vary with Spark's summation order.
    """
    rng = np.random.default_rng(settings.random_state)
    return grow_forest(
        to_feature_array(pool, features),
        draw_sample_indices(pool, settings, rng, rank_cache),
        rng,
    )


def to_feature_array(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Return the feature values as an array of shape (features, rows)."""
    return np.stack([table[name].to_numpy() for name in features])


def _standardise_cuts(forest: Forest, scaler: Scaler) -> Forest:
    mean, scale = (
        np.take(values, forest.split_feature) for values in (scaler.mean, scaler.scale)
    )
    return forest._replace(
        split_value=np.where(
            forest.split_feature == LEAF, 0.0, (forest.split_value - mean) / scale
        )
    )
