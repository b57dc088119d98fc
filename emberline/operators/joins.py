"""Join helpers for nullable and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.scratch import stage

GROUP_SIZE = "group_size"
MAX_BROADCAST_GROUPS = 50_000


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_aliases = {name: f"_other_{name}" for name in key}
    join_condition = [
        F.col(name).eqNullSafe(F.col(right_aliases[name])) for name in key
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_group_values(
    df: DataFrame,
    groups: DataFrame,
    key: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join group-level columns onto each row. ``groups`` has one narrow row per key, including ``group_size``.

    Up to ``max_broadcast`` groups are broadcast, so ``df`` is not shuffled. Beyond that, only groups
    holding more than ``1 / max_broadcast`` of all rows are broadcast, and there can be at most
    ``max_broadcast`` of them. The remaining rows have no hot keys and use a shuffle join.
    """
    head = groups.limit(max_broadcast + 1).toArrow()
    if head.num_rows <= max_broadcast:
        return join_null_safe(
            df, F.broadcast(df.sparkSession.createDataFrame(head, groups.schema)), key
        )
    groups = stage(groups)
    (n_rows,) = groups.agg(F.sum(GROUP_SIZE)).first()
    skewed_groups = F.broadcast(
        groups.filter(F.col(GROUP_SIZE) > n_rows / max_broadcast)
    )
    non_skewed_df = join_null_safe(df, skewed_groups, key, "anti")
    return join_null_safe(df, skewed_groups, key).unionByName(
        join_null_safe(non_skewed_df, groups, key)
    )
