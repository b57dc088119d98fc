"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents."""

from pyspark.sql import DataFrame, SparkSession

from emberline.llm import recipe

STAGES = [
    ("quality_classifier", recipe.keep_good_documents),
    ("line_dedup", recipe.drop_repeated_lines),
    ("minhash_near_dedup", recipe.drop_near_copies),
    ("source_mix", recipe.mix_to_weights),
    ("bpe_encoding", recipe.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token IDs of the mixed corpus."""
    return recipe.run_stages(spark, STAGES, sf_dir)
