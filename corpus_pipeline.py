"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and is stored as Parquet, so a run can be looked
at, or taken up again, between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import line_dedup, mixing, near_duplicates, packing, quality
from tarmac.llm.queries import vocabulary_file
from tarmac.llm.storage import settled
from tarmac.plans.workspace import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality scorer, fitted to the same documents, finds worth keeping."""
    return quality.score_quality(docs, quality.train(docs)).where("keep").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    left = line_dedup.drop_common_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates.

    Documents without a doc_id come after all others. Rows that agree in doc_id and text are one
    document, and the smallest of them stays.
    """
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates.near_duplicate_groups(docs.select(document.alias("doc_id"), "text"))
    kept = settled(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("document")).count())
    named = docs.select(document.alias("document"), F.struct(*docs.columns).alias("row"))
    single = named.join(kept.where("count = 1"), "document", "left_semi").select("row.*")
    repeated = named.join(kept.where("count > 1"), "document", "left_semi").groupBy("document").agg(F.min("row").alias("row"))
    return single.unionByName(repeated.select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without a doc_id are drawn by their text."""
    drawn_by = F.coalesce("doc_id", F.xxhash64("text").cast(docs.schema["doc_id"].dataType))
    # Rows that agree in these three are taken equally often, so each row finds one number of copies.
    taken = mixing.mix_sources(docs.withColumn("doc_id", drawn_by)).where("copies > 0").select(F.col("doc_id").alias("drawn_by"), F.col("source").alias("of"), "size", "copies").distinct()
    same = (drawn_by == F.col("drawn_by")) & F.col("source").eqNullSafe(F.col("of")) & (mixing.n_words(F.col("text")) == F.col("size"))
    return docs.join(taken, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, laid into sequences of 2048."""
    return packing.pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality", drop_low_quality),
    ("common lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes the documents table through all stages; each is stored in a fresh shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
