"""Inspect a detector's tree nodes and explain its alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.detector.model import Model
from emberline.detector.scoring import raw_score
from emberline.detector.store import models_to_trees_df
from emberline.detector.trees import LEAF

NODE_SCHEMA = "tree_no int, node_no int, depth int, node_size int, feature string, split_value double, left_no int, right_no int"


def model_to_nodes_df(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per tree node. Assumes parents precede their children, as in models trained by this library."""

    def append_depth(depths: Column, node_index: Column) -> Column:
        parent_index = (
            F.greatest(
                F.array_position("left_child", node_index),
                F.array_position("right_child", node_index),
            )
            - 1
        )
        return F.array_append(
            depths, F.coalesce(F.get(depths, parent_index.cast("int")) + 1, F.lit(0))
        )

    node_indices = F.sequence(F.lit(0), F.size("node_size") - 1)
    depths = F.aggregate(node_indices, F.array().cast("array<int>"), append_depth)
    nodes_df = models_to_trees_df(spark, [model]).select(
        "*", F.posexplode(depths).alias("node_no", "depth")
    )

    def get_split_attribute(attribute: str) -> Column:
        return F.when(
            F.get("split_feature", "node_no") != LEAF, F.get(attribute, "node_no")
        )

    return nodes_df.select(
        "tree_no",
        "node_no",
        "depth",
        F.get("node_size", "node_no").alias("node_size"),
        F.get(
            F.lit(list(model.scaler.features)), get_split_attribute("split_feature")
        ).alias("feature"),
        get_split_attribute("split_value").alias("split_value"),
        get_split_attribute("left_child").alias("left_no"),
        get_split_attribute("right_child").alias("right_no"),
    )


def explain_alerts(alerts_df: DataFrame, model: Model) -> DataFrame:
    """Return one row per alert and ``feature``, with the raw score after replacing that feature with its mean."""
    scaler = model.scaler
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("feature_value"),
            z_score.alias("z_value"),
        )
        for name, z_score in scaler.standardised().items()
    ]
    ablated_features = [
        F.when(F.col("feature") == name, mean).otherwise(F.col(name))
        for name, mean in zip(scaler.features, scaler.mean)
    ]
    return alerts_df.select("*", F.inline(F.array(*feature_structs))).withColumn(
        "raw_score_without", raw_score(model, ablated_features)
    )
