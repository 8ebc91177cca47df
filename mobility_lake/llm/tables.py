"""Small helpers shared by the text operators: stored intermediate tables and input columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from mobility_lake.session import checkpoint_root

CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(df: DataFrame, name: str) -> str:
    """A new folder for one intermediate table under the session's shared checkpoint folder."""
    return f"{checkpoint_root(df.sparkSession)}/text-{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of what runs inside as soon as it has ended."""
    before = spark.conf.get(CLEANUP_KEY, "false")
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_KEY, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor costs the stages after the table, not those before.
    The folder is left for the session's owner to expire, since returned results still read it.
    """
    path = scratch_path(df, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """How many parts a shuffle of this session has."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_of(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns of ``docs`` (any letter case), so that others can't clash."""
    return docs.select(*(F.col(f"`{c}`").alias(c) for c in columns))
