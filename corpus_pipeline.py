"""Prepare a training corpus: grade, clean, deduplicate, decontaminate and mix documents.

Every stage takes the session, the documents kept so far and the folder of tables,
and returns the documents it keeps.  ``run`` writes each stage's result to the
shared checkpoint folder and reads it again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_leaked
from tillbook.llm.mixing import mix_sources
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.quality_grades import grade_documents, train_grades
from tillbook.llm.queries import ratings, table
from tillbook.llm.repeated_lines import drop_repeated_lines
from tillbook.llm.scratch import Scratch

# A document that shares so much of its text, line by line, with one earlier document is its copy.
COPIED_LINES = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably neither toxic nor poor."""
    model = train_grades(docs, ratings(table(spark, sf_dir, "labels")))
    return grade_documents(docs, model).where("kept").select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere already.

    Copies stay whole for the next stage, which drops them: without the lines they share
    with the original, they would leave scraps that no longer resemble it.
    """
    cleaned = drop_repeated_lines(docs, spare=COPIED_LINES)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the training mix takes, and how many of their words it takes, repeats counted."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", clean_lines),
    ("near duplicates", keep_first_copies),
    ("benchmark decontamination", keep_untested),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
