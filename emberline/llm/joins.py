"""Skew-resistant joins against a lookup table that has one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import task_rows

MAX_HOT_KEYS = 10_000
MAX_FILTER_WORDS = 1 << 21


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized table: broadcast up to ``spark.emberline.taskRows`` rows, salted above that."""
    if table.count() <= task_rows(rows.sparkSession):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    uses: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their rows across several tasks.

    Pass ``uses`` to count keys in a cheaper table with the same keys as ``rows``. A hot key must exceed
    ``1 / MAX_HOT_KEYS`` of all rows, so at most ``MAX_HOT_KEYS`` keys are broadcast. The salt is a hash of
    all columns except ``row``, whose content need not be hashable.
    """
    uses = rows if uses is None else uses
    n_rows = uses.count()
    rows_per_salt = max(task_rows(rows.sparkSession), n_rows / MAX_HOT_KEYS)
    if n_rows <= rows_per_salt:
        return rows.join(table, key, how)
    hot_keys = (
        uses.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_parts"))
        .filter(F.col("_parts") > 1)
    )
    n_salts = F.coalesce("_parts", F.lit(1))
    salt = F.pmod(F.xxhash64(*rows.drop("row").columns), n_salts)
    salted = rows.join(F.broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    replicated = table.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [key, "_salt"], how)
        .drop("_salt")
    )


def possibly_among(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose key is in the materialized ``table``, without shuffling them. May keep false positives."""
    return (
        with_bloom_filter_flag(rows, table, key, "_found")
        .filter("_found")
        .drop("_found")
    )


def with_bloom_filter_flag(
    rows: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add the column ``flag_col``, which is false only if the key is definitely not in the materialized ``table``.

    Keys are hashed into a broadcast bitmap of at most ``MAX_FILTER_WORDS`` 64-bit words. A table too large
    for the bitmap produces more false positives, but never a false negative.
    """
    n_words = min(table.count() // 2 + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = table.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    probed = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    return probed.withColumn(
        flag_col, F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")
