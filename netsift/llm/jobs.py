"""Corpus jobs over a folder of tables (`documents.parquet`, `labels.parquet`,
`embeddings.parquet`, `pages.parquet`, `benchmark.parquet`).

Each job takes a SparkSession and the folder, applies one operator to a whole
table and returns one row per document, vector or page. Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.context_trees import score_texts
from netsift.llm.jaccard import near_duplicate_groups
from netsift.llm.languages import fit_language_models, identify_languages
from netsift.llm.packing import pack_documents
from netsift.llm.passages import remove_repeated_passages
from netsift.llm.pieces import encode_pieces
from netsift.llm.quality import SPACE, quality_verdicts
from netsift.llm.ranked_search import best_documents
from netsift.llm.token_files import read_token_files, write_token_files
from netsift.llm.trie_tokens import decode_documents, encode_documents
from netsift.llm.vectors import near_duplicate_vectors
from netsift.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    judged = quality_verdicts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document under a Jaccard similarity of 0.85 or more of 4-word shingles."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), words=4, share=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to repeated 20-word passages, and a digest of the rest."""
    left = remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE + "+"), "")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token pieces lie in training sequences of 2,048 ids."""
    documents = _table(spark, tables_dir, "documents")
    return pack_documents(documents, tokenizer_file("word_bpe_49k.json"), end=0, capacity=2048, with_ids=False)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    return read_token_files(write_token_files(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end=2))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = _table(spark, tables_dir, "documents")
    found = identify_languages(documents, fit_language_models(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of each document under models learned from nine tenths of them."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 10 = 0"
    scored = score_texts(_table(spark, tables_dir, "documents"), f"NOT {held_out}")
    return scored.withColumn("held_out", F.expr(held_out))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and report each record as read back from them."""
    return read_archives(write_archives(_table(spark, tables_dir, "pages")), with_html=False).drop("url", "record_id")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least 0.98."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), 0.98)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document: how many, their checksum, and whether they decode to its text."""
    encoded = encode_pieces(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32", "same_text")


def trie_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair ids of each document: how many, their digest, and that of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    decoded = decode_documents(encode_documents(_table(spark, tables_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), 10)
