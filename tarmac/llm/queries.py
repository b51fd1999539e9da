"""The corpus operators applied to whole tables, each as a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import language, line_dedup, main_text, merge_encoding, mixing, near_duplicates, order_minhash, packing, quality, repeated_text, top_k, whitening


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents by source weights 5, 2, 1 takes from each document."""
    return mixing.mix_sources(_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, tables_dir), vocabulary_file(), keep_ids=False)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document and whether it is worth keeping."""
    docs = _documents(spark, tables_dir)
    return quality.score_quality(docs.select("doc_id", "text"), quality.train(docs)).select("doc_id", "quality", "keep")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, before and after its end is replaced."""
    return order_minhash.fingerprint_edits(_documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_text.extract(pages, main_text.train(pages))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k.search(vectors, F.col("vec_id") % 20 == 0)


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when lines that five or more documents hold are dropped."""
    docs = line_dedup.drop_common_lines(_documents(spark, tables_dir).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def documents_without_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    found = repeated_text.drop_repeated_text(_documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 16 uncorrelated components of every vector, a row each, with their share of the variance."""
    found = whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), components=16, scale=64, offset=1_000_000)
    parts = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Number and digest of the merge-type ids of every document, and a digest of the text read out of them."""
    model = os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = merge_encoding.encode_texts(_documents(spark, tables_dir), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
