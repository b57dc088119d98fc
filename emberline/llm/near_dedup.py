"""Near-duplicate document detection with BagMinHash on word shingles, verified by exact multiset Jaccard similarity.

Signatures are computed map-side. Only texts that share an LSH bucket with another text are shuffled.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays, bag_minhash
from emberline.llm.components import with_root
from emberline.llm.corpus import (
    document_key,
    deduplicate_by_key,
    row_struct_without_text,
    flatten_row_struct,
    text_or_empty,
)
from emberline.llm.joins import lookup_join, possibly_among
from emberline.llm.similarity import (
    OUTLINE_WORDS,
    JaccardCriterion,
    generate_node_id,
    cluster_similar_texts,
)
from emberline.llm.staging import save, workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With 25 bands of 5 rows, a pair becomes a candidate with probability 0.99995 at similarity 0.8.
BANDS = 25
BAND_ROWS = 5


def flag_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return every row without its text, adding its cluster's ``class_id`` and ``class_size`` and a ``kept`` flag.

    Two texts match when the multisets of their lower-cased word shingles have a Jaccard similarity of at least
    ``threshold``. Clusters are the connected components of these matches. The row with the smallest id is kept
    and provides the cluster id. Texts shorter than a shingle match only texts with the same words, so null, empty
    and blank texts form one cluster. Duplicate rows all count towards the cluster size, and exactly one row per
    cluster is kept. Empty input returns no rows. Output columns overwrite existing columns of the same name.
    """

    def compute_buckets(multisets: bag_minhash.Multisets) -> pa.Array:
        return bag_minhash.band_buckets(
            bag_minhash.compute_signatures(multisets, bands * band_rows), band_rows
        )

    sketch_udf = _make_shingle_udf(
        partial(bag_minhash.outlines, n_words=OUTLINE_WORDS), shingle_words
    )
    criterion = JaccardCriterion(
        _make_shingle_udf(bag_minhash.as_sets, shingle_words), threshold, sketch_udf
    )
    texts = docs.select(
        row_struct_without_text(),
        document_key().alias("key"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
        text_or_empty().alias("text"),
    )
    with workspace(docs.sparkSession) as save_result:
        sort_key = F.struct("key", F.monotonically_increasing_id().alias("serial"))
        buckets = _make_shingle_udf(compute_buckets, shingle_words)(F.col("text"))
        hashed_docs = save(
            texts.select(
                "row", sort_key.alias("place"), "digest", buckets.alias("buckets")
            ),
            bulky=True,
        )
        distinct_digests = hashed_docs.groupBy("digest").agg(
            F.first("buckets").alias("buckets"), F.count("*").alias("copies")
        )
        node_buckets = save(
            distinct_digests.select(
                generate_node_id(F.col("copies")).alias("node"), "digest", "buckets"
            )
        )
        nodes = node_buckets.select("digest", "node")
        clusters = cluster_similar_texts(
            node_buckets,
            lambda candidates: _get_node_texts(
                save(nodes.join(candidates, "node")), texts
            ),
            criterion,
        )

        clustered_docs = save(
            lookup_join(
                hashed_docs.drop("buckets"),
                save(with_root(nodes, clusters).drop("node")),
                "digest",
            )
        )
        representatives = save(
            clustered_docs.groupBy("root").agg(
                F.min("place").alias("winner"), F.count("*").alias("members")
            )
        )
        return save_result(
            flatten_row_struct(
                lookup_join(clustered_docs, representatives, "root"),
                class_id=F.col("winner.key.doc_id"),
                class_size=F.col("members"),
                kept=F.col("place.serial") == F.col("winner.serial"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the original rows that :func:`flag_near_duplicates` marks as ``kept``."""
    flagged = flag_near_duplicates(
        docs.select("doc_id", "text", document_key().alias("key")),
        threshold,
        shingle_words,
    )
    return flatten_row_struct(
        deduplicate_by_key(docs, document_key()).join(
            flagged.filter("kept"), "key", "semi"
        )
    )


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    distinct_texts = possibly_among(
        texts.select("digest", "text"), nodes, "digest"
    ).distinct()
    return distinct_texts.join(nodes, "digest").select("node", "text")


def _make_shingle_udf(
    transform: Callable[[bag_minhash.Multisets], pa.Array], shingle_words: int
) -> Callable[[Column], Column]:
    """Build a column function that applies ``transform`` to each text's shingle multiset, returning an array of longs."""

    @F.arrow_udf("array<long>")
    def transform_shingles(texts: pa.Array) -> pa.Array:
        multiset_chunks = (
            bag_minhash.build_shingle_multisets(chunk, shingle_words)
            for chunk in arrays.iter_chunks(texts)
        )
        return pa.concat_arrays([transform(multisets) for multisets in multiset_chunks])

    return lambda text: transform_shingles(F.make_valid_utf8(text))
