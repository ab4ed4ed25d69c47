"""Clean a document corpus for language-model training, stage by stage.

Toxic documents go, then runs of lines that repeat earlier ones, near copies of
other documents, and documents that hold benchmark items; what is left is
encoded. Each stage is written to the shared folder and read back, so a lost
executor never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import workspace
from marquee.llm.bpe import bpe_encode, read_definition
from marquee.llm.decontamination import find_contamination
from marquee.llm.line_dedup import remove_repeated_lines
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.toxicity import fit_toxicity, score_toxicity
from marquee.sources.tables import read_table

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones, does not reject."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = score_toxicity(docs, model)
    return scored.where(F.col(scored.columns[-1]) < TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without repeated runs of lines; documents of which nothing is left go. n_chars follows the text."""
    cleaned = remove_repeated_lines(docs).where("removed_lines = 0 or text <> ''")
    if "n_chars" in docs.columns:
        length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_contamination(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids, packed as 32-bit integers, and the text these decode to."""
    return bpe_encode(docs, read_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the encoded documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
