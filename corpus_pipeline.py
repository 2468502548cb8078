"""From raw documents to training batches, one written table per stage.

Toxic documents go, then exact copies, then all but one of each group of near
copies, then passages that other documents have too; what is left is packed.
An id may be missing or stand for several texts: each text is then judged by itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from country_panel.llm.exact_dedup import exact_duplicates
from country_panel.llm.ngram_join import near_duplicate_components
from country_panel.llm.packing import packed_batches
from country_panel.llm.passages import without_repeated_passages
from country_panel.llm.storage import small_enough, table, written
from country_panel.llm.toxicity import without_toxic


def with_own_ids(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of ``work`` on ``docs``, which sees another id where a row has none or shares it.

    Such rows get a large id made from a hash of their id and text. ``work`` must keep all columns.
    """
    shared = written(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return work(docs)
    delivered = "_".join(["delivered", *docs.columns])  # longer than any column's name, so it clashes with none
    other = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    is_shared = docs["doc_id"].eqNullSafe(shared["doc_id"])
    marked = docs.withColumn(delivered, F.col("doc_id"))
    alone = marked.join(small_enough(shared), is_shared, "left_anti")
    others = marked.join(small_enough(shared), is_shared, "left_semi").withColumn("doc_id", other)
    return work(written(alone.union(others), "own-ids")).withColumn("doc_id", F.col(delivered)).drop(delivered)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from all labels, does not reject."""
    return without_toxic(docs, table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest id; of rows that repeat it, one."""
    kept = exact_duplicates(docs).where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("copies"))
    kept = written(kept, "exact-kept")
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256)
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (digest == kept["text_sha256"])
    once = docs.join(kept.where("copies = 1"), same, "left_semi")
    repeated = docs.join(small_enough(kept.where("copies > 1")), same, "left_semi")
    first = repeated.groupBy("doc_id", F.coalesce("text", F.lit(""))).agg(F.first(F.struct("*")).alias("document"))
    return once.union(first.select("document.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by similar word 5-grams, the one with the smallest id."""

    def kept(docs: DataFrame) -> DataFrame:
        gone = near_duplicate_components(docs).where("component_id != doc_id").select("doc_id")
        return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)

    return with_own_ids(docs, kept)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that a document with a smaller id has too."""
    return with_own_ids(docs, without_repeated_passages)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's id and cleaned text, with its batch and its place in that."""
    return with_own_ids(docs.select("doc_id", "text"), lambda docs: docs.join(packed_batches(docs), "doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``: the texts to train on, in batches of equal padded length."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
