"""Prepares a document corpus for training, from raw documents to packed sequences.

Documents that the quality rules reject go first, then those in no known
language. One document of each group of near-duplicates stays, repeated
passages are cut out, and what is left is tokenised and packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.jaccard import near_duplicate_groups
from netsift.llm.jobs import tokenizer_file
from netsift.llm.languages import fit_language_models, keep_accepted
from netsift.llm.packing import pack_documents
from netsift.llm.passages import remove_repeated_passages
from netsift.llm.quality import keep_quality
from netsift.session import Stager, join_small


#: Up to so many ids of dropped documents go to every task; more are joined in a shuffle.
MOST_DROPPED = 2_000_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Null and empty texts go, as they have too few words."""
    return keep_quality(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, or all if none are labelled; `lang` stays as it was given."""
    models = fit_language_models(docs)
    return keep_accepted(docs, models) if models.names else docs


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates, and documents without near-duplicates."""
    dropped = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return join_small(docs, dropped, ["doc_id"], "left_anti", MOST_DROPPED).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier; those with nothing left go. `n_chars`, if there, is counted anew."""
    left = remove_repeated_passages(docs).where("n_words > n_removed")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written
    and read again, and removed once the next one stands."""
    docs, before = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), None
    for name, stage in STAGES:
        written = Stager(spark, name.replace(" ", "-"))
        docs = written(stage(spark, docs, sf_dir))
        if before:
            before.close()
        before = written
    return docs
