"""The standard training corpus pipeline: settings, and stages with the signature ``(spark, docs, data_dir)``.

Stages expect the nullable columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
All but the last pass extra columns through unchanged, regardless of name. Empty input produces empty output.
"""

import os
from collections.abc import Callable, Iterable
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.bpe import BytePairCodec, read_ranks
from emberline.llm.corpus import (
    read_corpus,
    flatten_row_struct,
    row_struct,
    text_or_empty,
)
from emberline.llm.line_dedup import remove_similar_lines
from emberline.llm.mixing import mix_sources
from emberline.llm.near_dedup import drop_near_duplicates
from emberline.llm.quality import classify_quality, fit_quality_models
from emberline.llm.staging import workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WEIGHT_CYCLE = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2


def default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
        )
    )


def cycling_weights(sources: list[str | None]) -> list[int]:
    """Assign the repeating weights 5, 2, 1 to the sorted sources."""
    return list(islice(cycle(WEIGHT_CYCLE), len(sources)))


def classify_corpus_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train on the ``labels`` table and classify ``docs``. With no URLs, source is the host and language the path."""
    models = fit_quality_models(docs, read_corpus(spark, data_dir, "labels"))
    return classify_quality(docs, models, host=F.col("source"), path=F.col("lang"))


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents that are junk, toxic or have no words. Other rows, including duplicates, are unchanged."""
    classified = classify_corpus_quality(
        spark, docs.select("doc_id", "text", "lang", "source", row_struct()), data_dir
    )
    return flatten_row_struct(classified.filter("keep"))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicate lines and update ``n_chars``. Drop duplicate rows and documents with every line removed.

    Null and blank texts have no lines to remove and are retained.
    """
    deduped = remove_similar_lines(
        docs.select("doc_id", "text", _row_with_empty_text())
    )
    retained = deduped.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines"))
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return flatten_row_struct(retained, text=F.col("text"), n_chars=n_chars)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Null counts as a source; texts without words are dropped."""
    packed = docs.select("doc_id", "text", "source", _row_with_empty_text())
    mixed = mix_sources(
        packed, F.array("source"), cycling_weights, MIX_SCALE, MAX_COPIES
    )
    return flatten_row_struct(mixed, text=F.col("text"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids``, ``n_tokens`` and a ``round_trips`` flag for each row.

    A null text has no tokens.
    """
    with_checksum = docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.xxhash64(text_or_empty()).alias("checksum"),
    )
    return (
        default_codec()
        .round_trip(with_checksum)
        .select(
            "doc_id",
            "lang",
            "source",
            "token_ids",
            F.size("token_ids").cast("long").alias("n_tokens"),
            (F.xxhash64("decoded") == F.col("checksum")).alias("round_trips"),
        )
    )


def run_stages(
    spark: SparkSession, stages: Iterable[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run named stages on the corpus documents. Each result is written to Parquet and read by the next stage."""
    docs = read_corpus(spark, data_dir)
    for _, stage in stages:
        with workspace(spark) as save_result:
            docs = save_result(stage(spark, docs, data_dir), bulky=True)
    return docs


def _row_with_empty_text() -> Column:
    """Pack all columns, in order, into a pass-through struct. ``text`` is blanked because it is passed separately."""
    return row_struct().withField("text", F.lit("")).alias("row")
