"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except tokenization preserves the input columns, regardless of their names. All stages accept an
empty DataFrame and process texts of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm import bpe
from isohyet.llm.decontamination import remove_leaks
from isohyet.llm.exact_dedup import drop_exact_duplicates
from isohyet.llm.frames import text_or_empty, temp_column_name
from isohyet.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from isohyet.llm.queries import train_toxicity_model
from isohyet.llm.toxicity import drop_toxic
from isohyet.session import build_session
from isohyet.sources.datasets import Dataset
from isohyet.sources.scratch import ScratchCopy


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity model trained on the ``labels`` table.

    Null, empty and duplicate non-toxic texts are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using an 80% similarity threshold on five-word shingles.

    Rows with no id or no words are kept without being clustered. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    ``n_chars`` is recomputed for modified texts. Uncontaminated rows, including null, empty and duplicate texts,
    are unchanged.
    """
    original_hash_col = temp_column_name()
    cleaned_df = remove_leaks(
        docs.withColumn(original_hash_col, F.xxhash64("text")),
        Dataset(spark, sf_dir).table("benchmark"),
    )
    if "n_chars" in docs.columns:
        is_modified = F.col(original_hash_col) != F.xxhash64("text")
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    return cleaned_df.drop(original_hash_col)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to the original text.

    All rows are kept, and null or empty text produces no tokens. Existing columns with these names are overwritten,
    and any ``decoded`` column is dropped.
    """
    decoded_df = bpe.round_trip(docs, bpe.load_model())
    return decoded_df.withColumn(
        "round_trip", F.col("decoded") == text_or_empty("text").cast("binary")
    ).drop("decoded")


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_leaks),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory and deleted once the next stage
    completes.
    """
    docs = Dataset(spark, sf_dir).table("documents")
    previous_output = None
    for name, stage in PIPELINE_STAGES:
        current_output = ScratchCopy(spark, name)
        docs = current_output.store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.remove()
        previous_output = current_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data", help="folder that holds the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder to write the result to, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
