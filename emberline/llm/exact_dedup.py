"""Exact deduplication by progressive refinement: by length, then by prefix hash, then by full content hash.

Each stage considers only the groups that still have multiple members. Only lengths and hashes are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.corpus import (
    document_key,
    deduplicate_by_key,
    row_struct_without_text,
    flatten_row_struct,
    text_or_empty,
)
from emberline.llm.joins import with_bloom_filter_flag, lookup_join, possibly_among
from emberline.llm.staging import save, workspace

PREFIX_CHARACTERS = 64


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing ASCII whitespace."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def flag_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return every row without its text, with its duplicate group's ``keep_id``, ``group_size`` and a ``kept`` flag.

    Texts are duplicates if they are equal ignoring ASCII whitespace, so null, empty and blank texts form one group.
    The row with the most code points is kept, with ties broken by smallest id. Identical rows are all counted, and
    exactly one row per group is kept. Empty input returns no rows. Result columns overwrite existing columns with
    the same name.
    """
    keyed = docs.select(row_struct_without_text(), document_key().alias("key"), "text")
    content = remove_whitespace(text_or_empty())
    with workspace(docs.sparkSession) as save_result:
        normalized = keyed.select("key", content.alias("content"))
        length = F.octet_length("content")
        prefix = F.substring("content", 1, PREFIX_CHARACTERS)
        candidates = save(
            normalized.select(
                "key",
                length.alias("length"),
                F.xxhash64(length, prefix).alias("opening"),
            )
        )
        for group_col in ("length", "opening"):
            duplicate_values = save(
                candidates.groupBy(group_col).count().filter(F.col("count") > 1)
            )
            candidates = possibly_among(candidates, duplicate_values, group_col)

        flagged = with_bloom_filter_flag(
            keyed, save(candidates.select("key")), "key", "survives"
        )
        digest = F.when(F.col("survives"), F.unhex(F.sha2(content, 256)))
        precedence = F.struct(
            -F.length(text_or_empty()),
            "key",
            F.monotonically_increasing_id().alias("serial"),
        )
        rows = save_result(
            flagged.select(
                "row", precedence.alias("precedence"), digest.alias("digest")
            )
        )

    hashed = rows.filter(F.isnotnull("digest"))
    unique = rows.filter(F.isnull("digest"))
    groups = save(
        hashed.groupBy("digest").agg(
            F.min("precedence").alias("winner"), F.count("*").alias("members")
        )
    )
    singletons = unique.withColumns(
        {"winner": F.col("precedence"), "members": F.lit(1).cast("long")}
    )
    return flatten_row_struct(
        lookup_join(hashed, groups, "digest").unionByName(singletons),
        keep_id=F.col("winner.key.doc_id"),
        group_size=F.col("members"),
        kept=F.col("precedence.serial") == F.col("winner.serial"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`flag_exact_duplicates` marks as kept, unchanged."""
    retained = flag_exact_duplicates(
        docs.select("doc_id", "text", document_key().alias("key"))
    ).filter("kept")
    return flatten_row_struct(
        deduplicate_by_key(docs, document_key()).join(retained, "key", "semi")
    )
