"""The corpus operators as jobs over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domusflow.llm import (decontamination, divergence, licences, lines, near_duplicates,
                           neighbours, packing, quality, repeats, sharding, spelling, toxicity)
from domusflow.llm.exact_duplicates import duplicate_texts
from domusflow.llm.tables import in_fold, read


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 24 shards whose row counts differ by at most one."""
    placed = sharding.assign_shards(read(spark, root, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A calibrated quality score for every document.  A third of the keys is
    held out: their labels are never learned from."""
    held_out = in_fold("doc_id", 3, 1)
    labels = read(spark, root, "labels").where(~held_out)
    scores = quality.score_quality(read(spark, root, "documents"), labels)
    return _decided(scores, held_out)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document.  A fifth of the keys is held out:
    their labels are never learned from."""
    held_out = in_fold("doc_id", 5, 0)
    docs = read(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, root, "labels").where(~held_out))
    return _decided(toxicity.score_toxicity(docs.select("doc_id", "text"), model), held_out)


def _decided(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats ten-word windows of benchmark items."""
    return decontamination.contamination_report(read(spark, root, "documents"),
                                                read(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = read(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of alike documents that each document belongs to."""
    return near_duplicates.duplicate_classes(read(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat, nearly or exactly, an earlier
    line of the corpus."""
    return lines.remove_repeated_lines(read(spark, root, "documents")).select(
        "doc_id", "n_removed", "text")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence families whose notices each document holds."""
    return licences.document_licences(read(spark, root, "documents"))


def removed_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur
    earlier in the corpus."""
    return repeats.remove_repeats(read(spark, root, "documents"), keep_bytes=False)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far every two sources of a language differ, and by which terms each
    source stands out."""
    return divergence.source_divergence(read(spark, root, "documents"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """All frequent words with the more frequent word each may be a misspelling of."""
    return spelling.spelling_variants(read(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which of all documents with the same text stays.  The earlier half of the
    documents is the indexed history in which the later half is looked up."""
    docs = read(spark, root, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    earlier = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return duplicate_texts(docs.where(earlier), docs.where(~earlier))
