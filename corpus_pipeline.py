"""From raw documents to an encoded training mix, in five stages.

Each stage takes the documents that the one before it kept.  :func:`run`
writes every stage's result as a table of its own in the cluster's shared
folder, so a lost executor costs at most the stage at work.

Documents may lack an id or share one, so the first stage gives each row a key
of its own, and the operators decide on that key instead of ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.chunk_bpe import encode_documents
from plateflow.llm.mixing import mix_sources
from plateflow.llm.near_copies import near_copies
from plateflow.llm.perplexity import text_quality
from plateflow.llm.toxicity import toxic_documents
from plateflow.session import ensure_checkpoint_dir, run_folder
from plateflow.sources.tables import read_table


ROW = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key per row, stored so that it stays the same each time the rows are read."""
    if ROW in docs.columns:
        return docs
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def _by_row(docs: DataFrame) -> DataFrame:
    """Keyed documents as the operators take them, with the row's key for an id."""
    return docs.withColumn("doc_id", F.col(ROW))


def _row_labels(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The labels of each row's document, with the row's key for an id."""
    labels = read_table(spark, root, "labels")
    return docs.select(ROW, "doc_id").join(labels, "doc_id").drop("doc_id").withColumnRenamed(ROW, "doc_id")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Keyed ``docs`` without the rows whose keys are the ids in ``rejected``."""
    return docs.join(rejected.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose perplexity no trusted text of their language has."""
    docs = _keyed(docs)
    return _without(docs, text_quality(_by_row(docs), _row_labels(spark, docs, root)).filter("not kept"))


def harmless_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents."""
    docs = _keyed(docs)
    return _without(docs, toxic_documents(_by_row(docs), _row_labels(spark, docs, root)).filter("predicted = 1"))


def single_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    docs = _keyed(docs)
    return _without(docs, near_copies(_by_row(docs)).filter("not kept"))


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their target weights: documents appear as often as the mix takes them, or not at all."""
    docs = _keyed(docs)
    times = F.col("taken") / F.greatest("size", F.lit(1))
    mix = mix_sources(_by_row(docs)).select(F.col("doc_id").alias(ROW), F.round(times).cast("int").alias("times")).filter("times > 0")
    return docs.join(mix, ROW).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("_copy")).drop("_copy")


def encoded_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the mix: ``doc_id``, ``n_tokens`` and ``ids``."""
    return encode_documents(docs, result={"n_tokens": F.col("n_tokens"), "ids": F.col("ids")})


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_text),
    ("toxicity", harmless_text),
    ("near copies", single_copies),
    ("source mix", weighted_mix),
    ("encoding", encoded_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
