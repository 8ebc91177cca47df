"""Prepare a text corpus for training: clean, deduplicate, mix and encode the documents.

Each stage takes the documents its predecessor kept, as columns ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``, and is written to the shared folder before the next one starts, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from mobility_lake.llm import fuzzy_lines, line_rules, ngram_join, piece_matching, source_mix
from mobility_lake.llm.tables import stored


def _as_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs``, and ``n_chars`` brought up to date."""
    rows = rows.select(*(f"`{c}`" for c in docs.columns))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove bad lines, and documents that are mostly made of them."""
    return _as_documents(line_rules.keep_good_documents(docs), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one occurrence of each line; documents that lose most of their text by that are copies, and go."""
    cleaned = fuzzy_lines.remove_repeated_lines(docs)
    return _as_documents(cleaned.where("line_dedup_removed = 0 or (2 * length(text) >= n_chars and text rlike '[^\\\\s]')"), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each_group(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights; small sources may repeat."""
    return source_mix.mix_sources(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts for training: ``doc_id`` and ``piece_ids`` of every row."""
    return piece_matching.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mix", source_mixture),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
