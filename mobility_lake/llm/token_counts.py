"""Token counts of texts, from a cache keyed by digests of content and tokenizer.

Only texts whose count the cache lacks are encoded, once each however many copies there are, and
their counts are appended. A changed tokenizer file has another digest, so its counts never mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mobility_lake.llm.tables import shuffles_removed
from mobility_lake.llm.token_ids import encoder, tokenizer_version
from mobility_lake.llm.words import slices

CACHE = "content binary, tokenizer string, n_tokens bigint"


def _cached(docs: DataFrame, cache_path: str, version: str) -> DataFrame:
    rows = docs.sparkSession.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # two jobs may have added the same text


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop copies that one task sees again, so that a popular text isn't sent many times."""
    seen: set[bytes] = set()
    for batch in batches:
        keep = []
        for key in batch.column("content").to_pylist():
            keep.append(key not in seen)
            seen.add(key)
        yield batch.filter(pa.array(keep, pa.bool_()))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Token counts of each text, without special tokens around it, truncation or padding.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_path`` is a
    ``tokenizers`` file at the same place on every machine. ``cache_path`` is a shared folder,
    made on first use. Content is compared after the only step that can't change a count: null
    becomes empty.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per input row; repeated rows stay.
    """
    version = tokenizer_version(tokenizer_path)
    spark = docs.sparkSession
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_path)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = encoder(tokenizer_path), None
        for batch in batches:
            keys = batch.column("content").to_pylist()
            new = [key != before for key, before in zip(keys, [last, *keys])]
            last = keys[-1] if keys else last
            batch = batch.filter(pa.array(new, pa.bool_()))
            counts = [words.encode(data, bounds, want_ids=False)[0] for _, _, data, bounds in slices(batch.column("text"), 4 << 20)]
            counts = np.concatenate([np.zeros(0, np.int64), *counts])
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array([version] * len(counts), pa.string()), pa.array(counts)], ["content", "tokenizer", "n_tokens"])

    texts = keyed.select("content", "text").mapInArrow(_first_of_each, "content binary, text string")
    misses = texts.repartition("content").join(_cached(docs, cache_path, version), "content", "left_anti")
    with shuffles_removed(spark):
        misses.sortWithinPartitions("content").select("content", "text").mapInArrow(count, CACHE).write.mode("append").parquet(cache_path)

    sizes = keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(_cached(docs, cache_path, version), "content").select("doc_id", "n_bytes", "n_tokens")
