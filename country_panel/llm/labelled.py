"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def sampled(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """All of ``rows`` if there are at most ``most``, else about as many, chosen by a hash of ``key``."""
    share = most / max(most, rows.count())
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id, text, label`` of about ``most`` labelled documents at most, with null texts as empty."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    chosen = sampled(known.select("doc_id", F.col(label).cast("int").alias("label")), most)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
