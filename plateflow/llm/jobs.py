"""The operators of this package applied to whole tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import chunk_bpe, fill_middle, host_rules, licences, manifest, mixing, near_copies, perplexity, repeats, token_lengths, toxicity, vector_forest
from plateflow.sources.tables import read_table


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text decoded from them."""
    result = {"n_tokens": F.col("n_tokens"), "ids_sha256": F.sha2("ids", 256), "decoded_sha256": F.sha2(F.col("decoded").cast("binary"), 256)}
    return chunk_bpe.encode_documents(read_table(spark, root, "documents"), result=result)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.licence_notices(read_table(spark, root, "documents"))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings: links at a cosine of 0.9 and their components."""
    return vector_forest.near_vectors(read_table(spark, root, "embeddings"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules per document, with the verdict on its source."""
    return host_rules.host_quality(read_table(spark, root, "documents")).withColumnRenamed("host", "source")


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text."""
    return perplexity.text_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix at target weights takes from every document."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def context_limits(spark: SparkSession, root: str) -> DataFrame:
    """What every context limit keeps of the documents' tokens."""
    return token_lengths.context_limits(read_table(spark, root, "documents"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies: sets of three-word shingles that are 85 % alike."""
    return near_copies.near_copies(read_table(spark, root, "documents"), width=3, percent=85)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels."""
    return toxicity.toxic_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def filled_middles(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle texts of all documents: their cuts, and digests of each text and of what it turns back into."""
    return fill_middle.fill_digests(fill_middle.fill_in_middle(read_table(spark, root, "documents")))


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle manifest of all documents, with the proof of each one put to the test.

    Half of the documents, by checksum of their id, lose their line breaks
    before they are checked; those that had any must fail.
    """
    docs = read_table(spark, root, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changes = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaf = manifest.row_digest(*others, F.col("text"))
    changed = F.when(changes, manifest.row_digest(*others, F.translate("text", "\n", "")))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), changed.alias("changed"))
    return manifest.prove_rows(rows.withColumn("changed", F.coalesce("changed", "leaf")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document an earlier one holds already, and a digest of the rest."""
    kept = repeats.without_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
