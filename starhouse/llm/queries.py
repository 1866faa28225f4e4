"""The operators applied to the tables of a folder, each returning its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import (
    addresses,
    bpe,
    neighbours,
    packing,
    pages,
    quality,
    secrets,
    simhash,
    substring,
    token_links,
    toxicity,
    warc,
)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that another document keeps."""
    return substring.repeated_passages(_documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    ids = bpe.encode(_documents(spark, folder), "doc_id", "text")
    # Written as one text at once: an array of strings would take many times the memory of the ids.
    decimal_ids = F.translate(F.to_json("token_ids"), "[]", "")
    return ids.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_documents(spark, folder))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and quality verdict of every document."""
    return quality.judge(_documents(spark, folder)).drop("votes")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels, chosen by document id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    found = toxicity.score(_documents(spark, folder), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in documents, with their place and probability."""
    return secrets.find_secrets(_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.extract(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in the web archives written from the table."""
    return warc.archive_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def judged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return addresses.judge_addresses(spark.read.parquet(f"{folder}/pages.parquet"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, with a digest of their groups."""
    found = token_links.align_tokenizers(_documents(spark, folder), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
