"""Tests that compare skew-safe joins and the bitmap filter against a plain join."""

import pytest
from pyspark.sql import functions as F

from emberline.llm import joins
from emberline.llm.joins import lookup_join, possibly_among
from emberline.session import spark_setting
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 3000, 9).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, rows, table, tiny_tasks):
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with spark_setting(spark, "spark.sql.adaptive.enabled", False):
            joined_df = lookup_join(rows, table, "key", "left")
            assert_same_rows(joined_df, rows.join(table, "key", "left"))
            assert (
                max(
                    row["count"]
                    for row in joined_df.groupBy(F.spark_partition_id())
                    .count()
                    .collect()
                )
                < 750
            )


@pytest.mark.parametrize("max_words, most_extra", [(1 << 21, 100), (1, 3000)])
def test_bitmap_filter_has_no_false_negatives(
    rows, table, monkeypatch, max_words, most_extra
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    candidate_ids = {row.id for row in possibly_among(rows, table, "key").collect()}
    expected_ids = {row.id for row in rows.join(table, "key").collect()}
    assert (
        expected_ids <= candidate_ids
        and len(candidate_ids - expected_ids) <= most_extra
    )
