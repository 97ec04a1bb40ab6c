"""Predefined jobs that take ``(spark, data_dir)`` and apply the text operators to whole tables.

``data_dir`` contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url)
and ``benchmark`` (item_id, text). Large outputs are reported as digests, so that two runs are easy to compare.
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.llm import bpe
from isohyet.llm.decontamination import find_leaks
from isohyet.llm.exact_dedup import find_exact_duplicates
from isohyet.llm.frames import text_or_empty
from isohyet.llm.language import fit_languages, identify_languages
from isohyet.llm.near_dedup import SimilarityConfig, find_near_duplicates
from isohyet.llm.quality import fit_quality, score_quality
from isohyet.llm.samples import in_fold
from isohyet.llm.sharding import write_shards
from isohyet.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from isohyet.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from isohyet.sources.datasets import Dataset
from isohyet.sources.scratch import new_folder

# (number of folds, fold held out for evaluation) for each model.
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)
QUALITY_FOLD = (4, 2)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SHARDS = 24
_ID_BYTES = 8


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out fold."""
    dataset = Dataset(spark, data_dir)
    return fit_toxicity(
        dataset.table("documents"),
        dataset.table("labels").filter(~in_fold(*TOXICITY_FOLD)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, ``predicted`` label (score >= 0.5) and highest-scoring clause."""
    scored = score_toxicity(
        Dataset(spark, data_dir).table("documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        *_prediction_columns(TOXICITY_FOLD, 0.5), "matched_clauses", "worst_clause"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its exact-duplicate group, after collapsing whitespace."""
    return find_exact_duplicates(Dataset(spark, data_dir).table("documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and the number of languages detected."""
    documents = Dataset(spark, data_dir).table("documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by ``URL_RULES``, falling back to the default vocabulary."""
    classified = classify_urls(Dataset(spark, data_dir).table("pages"), URL_RULES)
    terms = F.array_join(F.concat("strict_terms", "soft_terms"), ",").alias("terms")
    return classified.select("page_id", "host", "path", "rule", "verdict", terms)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        Dataset(spark, data_dir).table("documents"), bpe.load_model()
    ).select(
        "doc_id",
        "n_tokens",
        F.arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to ``SHARDS`` shuffled shards and return each one's shard and slot as written.

    Shards are balanced by row count (``law`` is ``rows``) and differ by at most one row. Changing the shard count
    would reassign most documents, so ``grown_shard`` is always null.
    """
    sharded = write_shards(
        Dataset(spark, data_dir).table("documents"), new_folder(spark, "shards"), SHARDS
    )
    text_bytes = text_or_empty("text").cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 over three-word shingles."""
    return find_near_duplicates(
        Dataset(spark, data_dir).table("documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``predicted`` label (score >= 0.7)."""
    dataset = Dataset(spark, data_dir)
    documents = dataset.table("documents")
    model = fit_quality(
        documents, dataset.table("labels").filter(~in_fold(*QUALITY_FOLD))
    )
    return score_quality(documents, model).select(
        *_prediction_columns(QUALITY_FOLD, 0.7)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or by a full match of a shorter item."""
    dataset = Dataset(spark, data_dir)
    return find_leaks(dataset.table("documents"), dataset.table("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", in_fold(*fold).alias("held_out"), "score", predicted]


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 of each token id list, encoded as little-endian unsigned 32-bit integers."""
    token_ids = lists.values.to_numpy().astype("<u4")
    digests = [
        hashlib.sha256(token_ids[start:end]).hexdigest()
        for start, end in pairwise(lists.offsets.to_pylist())
    ]
    return pa.array(digests, pa.string())
