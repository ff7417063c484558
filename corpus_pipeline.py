"""Turns a table of crawled documents into a training mix.

    run(spark, folder) -> the documents of the mix

``folder`` holds the tables ``documents``, ``labels`` and ``benchmark``. The stages run in order, each over all
that the one before kept; every stage but the last returns the columns of ``documents``. Rows without an id can't
be named in a verdict and pass the stages that judge documents as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmark.llm.decontaminate import remove_contamination
from mintmark.llm.frames import NULL_ID, stored
from mintmark.llm.jobs import MIX_WEIGHTS, not_held_out, with_domains
from mintmark.llm.line_dedup import dedup_lines
from mintmark.llm.mixture import mix
from mintmark.llm.ngram_join import similar_documents
from mintmark.llm.toxicity import score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(stored(rejected.select("doc_id").where("doc_id is not null").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def _row_key(docs: DataFrame) -> Column:
    """What tells a row from others with its id, or with none: a hash of all columns and of which are null."""
    return F.xxhash64(*[x for c in docs.columns for x in (F.col(c), F.col(c).isNull())]).alias("_row")


def _distinct_rows(docs: DataFrame) -> DataFrame:
    """One of each set of equal rows: ``_id`` and ``_row``, which are never null, and the columns in ``_doc``."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("_id"), _row_key(docs), F.struct("*").alias("_doc")).dropDuplicates(["_id", "_row"])


def _with_text(docs: DataFrame, before: DataFrame) -> DataFrame:
    """Keep the length column true to the text, and leave out documents that lost all of theirs."""
    return docs.withColumn("n_chars", F.char_length("text").cast(before.schema["n_chars"].dataType)).where(
        F.col("text").isNull() | (F.trim("text") != "") | (F.col("n_chars_before") == 0)).select(*before.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled examples call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(not_held_out())
    return _without(docs, score_toxicity(docs, labels).where("score >= 0.3"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs of fifty words or more, and documents of which nothing else is left."""
    marked = docs.withColumn("n_chars_before", F.coalesce(F.char_length("text"), F.lit(0)))
    return _with_text(dedup_lines(marked, min_words=50), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents linked by similar word shingles, keep the one with the smallest id; of equal rows, keep one."""
    kept = _without(docs, similar_documents(docs, k=5, percent=80).where("component_id != doc_id"))
    return _distinct_rows(kept).select("_doc.*")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of documents, and drop those that mostly consist of them."""
    marked = docs.withColumn("n_chars_before", F.coalesce(F.char_length("text"), F.lit(0)))
    return _with_text(remove_contamination(marked, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), n=10), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the training mix; documents of small sources appear once per epoch in which they are read."""
    drawn = mix(with_domains(docs, _row_key(docs)), MIX_WEIGHTS, carry=("_row",)).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("_id"), "_row", "domain", "epoch")
    return _distinct_rows(docs).join(drawn, ["_id", "_row"]).select("_doc.*", "domain", "epoch")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", keep_one_of_similar),
    ("decontamination", remove_benchmarks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        if stage is not STAGES[-1][1]:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
