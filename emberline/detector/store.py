"""Model persistence: a folder with the ``model_params`` and ``model_trees`` tables and a JSON metadata file."""

import itertools
import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from emberline.detector.model import DEFAULT_SETTINGS, MAX_TREES, MODELS_PER_PASS, Model
from emberline.detector.scaler import Scaler
from emberline.detector.trees import Forest
from emberline.sources.filesystem import Location
from emberline.sources.parquet_table import ParquetTable
from emberline.sources.tables import SCHEMAS, table_path

DOCUMENT_NAME = "model_info.json"
DOCUMENT_SCHEMA = (
    "model_type string, n_estimators int, contamination double, random_state int, "
    "features array<string>, scaler_mean array<double>, scaler_scale array<double>"
)


class ModelStore:
    """Versioned storage for a detector. The newest model has the latest ``trained_at``, then the highest id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.params, self.trees = (
            ParquetTable(
                spark,
                table_path(folder, name),
                SCHEMAS[name],
                partition_by=("model_id",),
            )
            for name in ("model_params", "model_trees")
        )
        self._loaded: list[tuple[Row, Model]] = []

    def newest(self) -> Model:
        """Return the active (newest) model. Raise ``LookupError`` if the store is empty."""
        models = self.latest(1)
        if not models:
            raise LookupError(f"No model is saved in {self.folder}")
        return models[0]

    def latest(self, count: int) -> list[Model]:
        """Return up to ``count`` models, newest first."""
        return (
            self._load(self.params.read().orderBy(_newest_first()).limit(count))
            if self.params.exists()
            else []
        )

    def newest_scaler(self) -> Scaler:
        """Return the newest model's scaler without loading its trees."""
        params = self.params.read().orderBy(_newest_first()).drop("trained_at").first()
        if params is None:
            raise LookupError(f"No model is saved in {self.folder}")
        return Scaler.from_row(params.features, params)

    def in_passes(self) -> Iterator[list[Model]]:
        """Yield all models in batches of up to ``MODELS_PER_PASS``, newest first."""
        return self._in_passes(self.params.read())

    def in_force(self, start_micros: int, end_micros: int) -> Iterator[list[Model]]:
        """Like :meth:`in_passes`, but only for models that were active during the inclusive time range."""
        trained_micros = F.unix_micros("trained_at")
        params_df = self.params.read()
        initial_df = (
            params_df.filter(trained_micros <= start_micros)
            .orderBy(_newest_first())
            .limit(1)
        )
        return self._in_passes(
            params_df.filter(
                (trained_micros > start_micros) & (trained_micros <= end_micros)
            ).union(initial_df)
        )

    def save(self, models: Sequence[Model]) -> None:
        """Save each model as a separate version and write the metadata file for the last one.

        Trees are written first, so a model is complete by the time its parameters make it visible to readers.
        """
        self.trees.replace_partitions(models_to_trees_df(self.spark, models))
        rows = [
            {
                "model_id": model.model_id,
                "trained_at": model.trained_micros,
                **model.description,
                **model.scaler.described(),
                "sample_size": model.sample_size,
                "score_offset": model.score_offset,
            }
            for model in models
        ]
        params_df = self.spark.createDataFrame(pa.Table.from_pylist(rows))
        self.params.replace_partitions(
            params_df.withColumn("trained_at", F.timestamp_micros("trained_at"))
        )
        self.write_document(models[-1].description, models[-1].scaler)

    def put_in_force(self, model: Model) -> Model:
        """Save the model unless it duplicates the newest, so reruns are idempotent. Return the active model."""
        latest_models = self.latest(1)
        if latest_models and model.repeats(latest_models[0]):
            self.write_document(model.description, model.scaler)
            return latest_models[0]
        self.save([model])
        return model

    def write_document(self, description: dict, scaler: Scaler) -> None:
        """Overwrite the human-readable metadata file with the current detector's settings and scaler."""
        metadata_json = json.dumps(description | scaler.described(), indent=2)
        Location(self.spark, f"{self.folder}/{DOCUMENT_NAME}").write_text(
            metadata_json + "\n"
        )

    def read_document(self) -> DataFrame:
        """Read the metadata file as a single-row DataFrame."""
        return self.spark.read.schema(DOCUMENT_SCHEMA).json(
            f"{self.folder}/{DOCUMENT_NAME}", multiLine=True
        )

    def _in_passes(self, params_df: DataFrame) -> Iterator[list[Model]]:
        for offset in itertools.count(step=MODELS_PER_PASS):
            if models := self._load(
                params_df.orderBy(_newest_first()).offset(offset).limit(MODELS_PER_PASS)
            ):
                yield models
            if len(models) < MODELS_PER_PASS:
                return

    def _load(self, params_df: DataFrame) -> list[Model]:
        """Load the models for the given ``model_params`` rows, newest first.

        The last call's models are cached because a streaming query requests the same ones in every micro-batch.
        """
        rows = params_df.withColumn("trained_at", F.unix_micros("trained_at")).collect()
        rows.sort(key=lambda row: (row.trained_at, row.model_id), reverse=True)
        cached_models = {
            row.model_id: model for row, model in self._loaded if row in rows
        }
        models = cached_models | self._read_models(
            [row for row in rows if row.model_id not in cached_models]
        )
        self._loaded = [(row, models[row.model_id]) for row in rows]
        return [model for _, model in self._loaded]

    def _read_models(self, param_rows: Sequence[Row]) -> dict[int, Model]:
        if not param_rows:
            return {}
        max_total_trees = MAX_TREES * len(param_rows)
        trees_df = self.trees.read().filter(
            F.col("model_id").isin([row.model_id for row in param_rows])
        )
        trees = trees_df.orderBy("tree_id").limit(max_total_trees + 1).toArrow()
        if len(trees) > max_total_trees:
            raise ValueError(
                f"The models in {self.folder} have more than {MAX_TREES} trees each."
            )
        return {
            row.model_id: Model(
                model_id=row.model_id,
                trained_micros=row.trained_at,
                description={name: row[name] for name in DEFAULT_SETTINGS.described()},
                scaler=Scaler.from_row(row.features, row),
                forest=Forest.from_arrow(
                    trees.filter(pc.field("model_id") == row.model_id)
                ),
                sample_size=row.sample_size,
                score_offset=row.score_offset,
            )
            for row in param_rows
        }


def models_to_trees_df(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Convert models to ``model_trees`` rows, adding ``tree_no``, the 0-based tree index within each model."""
    tables = [
        model.forest.to_arrow()
        .append_column("model_id", pa.repeat(model.model_id, model.forest.n_trees))
        .append_column("tree_no", pa.array(range(model.forest.n_trees), pa.int32()))
        for model in models
    ]
    trees_df = spark.createDataFrame(pa.concat_tables(tables))
    return trees_df.withColumn(
        "tree_id", F.col("model_id") * MAX_TREES + F.col("tree_no")
    )


def _newest_first() -> list[Column]:
    return [F.desc("trained_at"), F.desc("model_id")]
