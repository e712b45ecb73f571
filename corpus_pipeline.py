"""From raw documents to token ids: the stages that prepare a corpus for training a language model.

Each stage takes the documents that the one before kept. ``run`` writes what a
stage returns and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.llm import decontamination, host_rules, line_runs, near_duplicates, pieces
from starload.llm.frames import table
from starload.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, and whose source does."""
    return host_rules.passing_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has."""
    return line_runs.documents_without_repeats(docs)


def ngram_jaccard_join(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.clean_documents(docs, table(spark, folder, "benchmark"))


def sentencepiece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their piece ids."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", ngram_jaccard_join),
    ("benchmark decontamination", benchmark_decontamination),
    ("SentencePiece encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
