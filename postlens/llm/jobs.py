"""Jobs over a folder of tables: each reads the whole table that its operator
is for and returns the operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import (
    alignment,
    byte_bpe,
    extraction,
    language,
    lines,
    minhash,
    mixing,
    quality,
    secrets,
    sharding,
    toxicity,
    vectors,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the keep or reject decision of every document."""
    return quality.quality_verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    return sharding.byte_shards(table(spark, folder, "documents")).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot", "CAST(NULL AS INT) AS grown_shard"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = table(spark, folder, "documents")
    digests = byte_bpe.token_digests(docs["text"], byte_bpe.read_ranks())
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's block, time slot and position in the mix of sources."""
    mixed = mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "source"))
    return mixed.select("row.*", "block", "slot", "position")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines, and where those occur first."""
    cut = lines.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "text", "repeats")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links, component and keep decision of every vector."""
    return vectors.link_vectors(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group and keep decision of every document."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest and all spans."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract(table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.languages(table(spark, folder, "documents"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return alignment.alignment_summaries(table(spark, folder, "documents"))
