"""The operators over a folder of tables: ``documents``, ``benchmark``, ``labels`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_leaks
from tillbook.llm.fertility import judge_fertility
from tillbook.llm.language_model import score_texts
from tillbook.llm.main_text import main_text
from tillbook.llm.mixing import mix_sources
from tillbook.llm.near_duplicates import near_duplicate_groups
from tillbook.llm.quality_grades import grade_documents, train_grades
from tillbook.llm.repeated_lines import drop_repeated_lines
from tillbook.llm.repeated_passages import drop_repeated_passages
from tillbook.llm.secrets import KINDS, find_secrets, span_text
from tillbook.llm.spelling import spelling_variants
from tillbook.llm.token_alignment import align_tokens
from tillbook.llm.web_archive import archive_and_index


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without the lines that stand elsewhere already."""
    return drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 toxic, 1 poor, 2 good.  A missing label counts as harmless."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to train on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return grade_documents(docs, train_grades(docs, ratings(table(spark, folder, "labels")))).drop("text")


def tokenizer_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    return judge_fertility(table(spark, folder, "documents")).drop("lang")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Pages archived and read back.  Pages carry no time of capture; their ids count the seconds."""
    pages = table(spark, folder, "pages").withColumn("captured_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.coalesce("page_id", F.lit(0))))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"]
    return archive_and_index(pages).select(*columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    spans = find_secrets(table(spark, folder, "documents"))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    return spans.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{name}") for k, (name, *_) in enumerate(KINDS)],
        F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, by runs of four words."""
    return near_duplicate_groups(table(spark, folder, "documents"), width=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in earlier documents."""
    return drop_repeated_passages(table(spark, folder, "documents")).drop("kept")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every text is under a model of four fifths of the documents."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(table(spark, folder, "documents"), number % 5 == 1)


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents, and the more usual form that each is one letter away from."""
    return spelling_variants(table(spark, folder, "documents"))


def token_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    return align_tokens(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(table(spark, folder, "pages"))
