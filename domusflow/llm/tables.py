"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domusflow.operators.joins import materialize
from domusflow.settings import ensure_checkpoint_dir

__all__ = ["materialize", "stored", "read", "in_fold", "text_hash", "fresh_name"]

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a compressed table beside the session's checkpoints, for
    wide rows of which later steps read different columns."""
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a key falls in one of ``folds`` parts by the CRC-32 of its text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def text_hash(column: str) -> Column:
    return F.xxhash64(F.col(column))


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores put before it until no column of ``df``
    has that name (column names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted
