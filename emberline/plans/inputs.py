"""Input loaders shared by most queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.detector.model import Model
from emberline.detector.scoring import score
from emberline.detector.store import ModelStore
from emberline.operators.features import FEATURES, filter_complete, with_features
from emberline.operators.readings import filter_valid, with_event_time
from emberline.session import run_concurrently
from emberline.sources.csv_files import write_feature_folder
from emberline.sources.scratch import scratch_path
from emberline.sources.tables import read_table

IDENTITY_COLUMNS = ("reading_id", "sensor_id", "event_time")


def load_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sensor readings."""
    return read_table(spark, data_dir, "sensor_readings")


def load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings with their event time and load date."""
    return with_event_time(filter_valid(load_stored_readings(spark, data_dir))).select(
        *IDENTITY_COLUMNS, "temperature", "load_date"
    )


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid readings with their features and ``prev_reading_id``. Catalyst prunes unused columns."""
    # Counting an unfiltered Parquet table reads only its footers.
    n_stored = load_stored_readings(spark, data_dir).count()
    return with_features(
        load_valid_readings(spark, data_dir),
        n_rows=n_stored,
        also_previous=["reading_id"],
    )


def export_features(spark: SparkSession, data_dir: str) -> str:
    """Write the features to a new CSV folder for the detector to read, and return its path."""
    output_dir = scratch_path(spark, "features")
    write_feature_folder(load_features(spark, data_dir), output_dir)
    return output_dir


def matrix_rows(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Return the readings that have all five features, including the ``extra`` columns from :func:`load_features`."""
    return filter_complete(load_features(spark, data_dir)).select(
        *IDENTITY_COLUMNS, *FEATURES, *extra
    )


def load_matrix_and_model(
    spark: SparkSession, data_dir: str, *extra: str
) -> tuple[DataFrame, Model]:
    """Load the feature matrix and the latest saved model. The model loads while the readings are sampled for skew."""
    return tuple(
        run_concurrently(
            spark,
            partial(matrix_rows, spark, data_dir, *extra),
            ModelStore(spark, data_dir).newest,
        )
    )


def load_scored_readings(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Load the feature matrix and score it with the latest saved model."""
    return score(*load_matrix_and_model(spark, data_dir, *extra))
