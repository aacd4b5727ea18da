"""Corpus preparation from raw documents to packed training windows.

Each stage gets all documents that the one before it kept. ``run`` writes every
stage's result as a table in the session's shared folder and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.exact_dedup import drop_copies
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import fit_segment_field, mask_personal_data
from ledgerline.llm.quality import fit_quality_model, keep_good_documents
from ledgerline.session import fresh_run_dir
from ledgerline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good_documents(docs, fit_quality_model(docs, read_table(spark, source_dir, "labels")))


def one_of_equal(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return drop_copies(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Personal data in the texts is masked."""
    return mask_personal_data(docs, fit_segment_field(docs), length_column="n_chars")


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as pieces of training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", one_of_equal),
    ("near duplicates", one_of_similar),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``source_dir``."""
    docs, folder = read_table(spark, source_dir, "documents"), fresh_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
