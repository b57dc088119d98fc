"""DuckDB SQL equivalent of the only query in :mod:`emberline.plans.training` that involves no randomness."""

from emberline.plans.inputs_sql import FEATURES, READING_FEATURES

MODEL_INFO_DOCUMENT = f"WITH {READING_FEATURES} " + " UNION ALL ".join(f"""
SELECT {position} AS feature_pos, '{name}' AS feature, avg({name}) AS scaler_mean,
    if(stddev_pop({name}) < 1e-12, 1, stddev_pop({name})) AS scaler_scale,
    'IsolationForest' AS model_type, 100 AS n_estimators, 0.05::DOUBLE AS contamination, 42 AS random_state
FROM matrix""" for position, name in enumerate(FEATURES.split(", ")))
