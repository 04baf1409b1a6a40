"""Clean a text corpus and pack it for training, stage by stage.

Every stage takes the session, the documents that the stage before it left and
the folder of the tables, and returns a DataFrame. Each result is written as
Parquet and read again, so that a stage runs once and a failure repeats only
the stage it hit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hostlens.llm.common import materialize, read_corpus
from hostlens.llm.decontaminate import drop_contaminated
from hostlens.llm.line_dedup import drop_repeated_lines
from hostlens.llm.packing import pack_documents
from hostlens.llm.simhash import keep_one_of_each_group
from hostlens.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents."""
    return drop_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many documents share."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold benchmark passages."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the remaining documents to training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of this folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
