"""Named jobs over a folder of document tables, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmark.llm.decontaminate import contamination_report
from mintmark.llm.fingerprints import fingerprint_documents
from mintmark.llm.html_text import extract_text
from mintmark.llm.language_id import identify_languages
from mintmark.llm.licenses import scan_licenses
from mintmark.llm.line_dedup import dedup_lines
from mintmark.llm.mixture import mix
from mintmark.llm.near_duplicates import near_duplicates
from mintmark.llm.ngram_join import similar_documents
from mintmark.llm.toxicity import score_toxicity
from mintmark.llm.warc import page_id_of, read_warc, write_warc
from mintmark.session import new_work_dir

# Which domain a source belongs to; sources that aren't listed are a domain of their own kind.
DOMAINS = {"web": ("src0",), "reference": tuple(f"src{i}" for i in range(1, 8)), "forums": tuple(f"src{i}" for i in range(8, 14))}
# Shares among siblings; what isn't listed weighs 1.
MIX_WEIGHTS = {("web",): 2.0, ("reference",): 3.0, ("forums",): 2.0, ("other",): 1.0,
               **{(d, "en"): 3.0 for d in ("web", "reference", "forums", "other")}}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie inside ten-word windows of benchmark items, and of which items."""
    report = contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"), n=10)
    ids = F.coalesce("item_ids", F.expr("cast(array() as array<string>)"))
    return report.select("doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
                         F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without runs of lines, fifty words or longer, that repeat an earlier run."""
    return dedup_lines(_table(spark, root, "documents"), min_words=50)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(_table(spark, root, "documents"), threshold=0.8)


def with_domains(docs: DataFrame, *carry: Column) -> DataFrame:
    """Documents with the domain of their source, their number of words as tokens, and the columns to ``carry``."""
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    # one word more than spaces and line breaks
    bare = F.replace(F.replace("text", F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    n_words = F.when(F.octet_length(bare) > 0, F.octet_length("text") - F.octet_length(bare) + 1).otherwise(0)
    return docs.select("doc_id", domain.alias("domain"), "lang", "source", n_words.alias("n_tokens"), *carry)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a training mix of the tables' own size, with the epoch in which each is read."""
    return mix(with_domains(_table(spark, root, "documents")), MIX_WEIGHTS)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group that 85 % similar sets of four-word shingles link it to."""
    return similar_documents(_table(spark, root, "documents"), k=4, percent=85)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates, of which the one with the smallest id is kept."""
    found = near_duplicates(_table(spark, root, "documents"), k=5, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, which no model here learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def not_held_out() -> Column:
    """Labelled documents to learn from."""
    return ~_held_out()


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, root, "documents")
    found = identify_languages(docs, docs.where(not_held_out()))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike the document is to it and to the next one."""
    return fingerprint_documents(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from labels of documents that are not held out."""
    labels = _table(spark, root, "labels").where(not_held_out())
    found = score_toxicity(_table(spark, root, "documents"), labels)
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record in a new shared folder, and report the records as read back.

    Length and digest are those of the payload that was read. A revisit has none, and names those of the record it refers to.
    """
    folder = new_work_dir(spark, "warc")
    write_warc(_table(spark, root, "pages"), folder)
    found = read_warc(spark, folder).where(F.col("record_type").isin("response", "revisit"))
    whole = F.col("record_type") == "response"
    return found.select(page_id_of("record_id").alias("page_id"),
                        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
                        F.when(whole, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"), "record_type",
                        page_id_of("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))
