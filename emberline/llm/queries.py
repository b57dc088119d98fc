"""Predefined queries, each applying one operator to a full table of the corpus in ``data_dir``.

Text outputs are summarised as counts and SHA-256 digests, which are cheap to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import recipe
from emberline.llm.corpus import WORD_PATTERN, read_corpus, text_or_empty, word_count
from emberline.llm.exact_dedup import flag_exact_duplicates, remove_whitespace
from emberline.llm.licenses import scan_licenses
from emberline.llm.line_dedup import remove_similar_lines
from emberline.llm.mixing import plan_mix
from emberline.llm.near_dedup import flag_near_duplicates
from emberline.llm.neighbours import nearest_neighbours
from emberline.llm.substring_dedup import remove_repeated_windows
from emberline.llm.suffix_dedup import remove_repeated_bytes

# Base names of the four most common licences. The licence report counts their matches separately.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")
QUERY_ID_STEP = 20


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    return (
        recipe.default_codec()
        .round_trip(_read_texts(spark, data_dir))
        .select(
            "doc_id",
            F.size("token_ids").cast("long").alias("n_tokens"),
            "ids_sha256",
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word windows, and a digest of the remaining words."""
    deduped = remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id",
        word_count(text_or_empty()).alias("n_words"),
        F.regexp_extract_all("kept_text", F.lit(WORD_PATTERN), 0).alias("kept"),
    )
    return deduped.select(
        "doc_id",
        "n_words",
        (F.col("n_words") - F.size("kept")).alias("n_removed"),
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(remove_whitespace(text_or_empty()), 256)
    )
    return flag_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in duplicate 400-byte substrings, and a digest of the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions, their terms, and the positions of ``BASE_PHRASES`` matches."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return (
        scan_licenses(_read_texts(spark, data_dir))
        .withColumn("base", base_notices)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            _format_labels(F.col("base.label")).alias("base_labels"),
            _format_labels(F.col("labels")).alias("labels"),
            "score",
            "terms",
        )
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return flag_near_duplicates(_read_texts(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``keep`` flag and the probabilities it is based on."""
    classified = recipe.classify_corpus_quality(
        spark, read_corpus(spark, data_dir), data_dir
    )
    return classified.select(
        "doc_id", "keep", "quality", "text_quality", "site_prior", "toxicity"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return remove_similar_lines(_read_texts(spark, data_dir))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every vector whose id is a multiple of 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix samples from each document, with its source's size and target."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source")
    mix_plan = plan_mix(
        docs,
        F.array("source"),
        recipe.cycling_weights,
        recipe.MIX_SCALE,
        recipe.MAX_COPIES,
    )
    allocation = F.col("uses")[0]
    return mix_plan.select(
        "doc_id",
        "size",
        allocation["source_size"].alias("source_size"),
        allocation["target"].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
