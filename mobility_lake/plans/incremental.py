"""Incremental loading of newly landed trip files into the trips table.

The table is kept in snapshots (see ``sources.snapshots``). A run takes the landed trip files that the
newest snapshot doesn't name as loaded, writes their trips, and commits the new data files together
with the names of the loaded ones. A run that stops earlier leaves the table as it was, and the next
one loads those files again, so every file's rows appear exactly once. Runs over one table must not
overlap in time (a scheduler runs them one after another).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility_lake import session
from mobility_lake.operators.dimensions import trips as typed_trips
from mobility_lake.sources import lake, snapshots
from mobility_lake.sources.raw import read_raw


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """(path, load) of every landed file whose rows the table holds."""
    return snapshots.entries(spark, table).where("source is not null").select(F.col("source").alias("path"), "load")


def pending_files(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Landed trip files not yet loaded."""
    files = read_raw(spark, raw_dir, "landed_files").where(F.col("dataset") == "trip_data").select("path").distinct()
    return files.join(loaded_files(spark, table).select("path"), "path", "left_anti")


def load_run(spark: SparkSession, raw_dir: str, table: str, max_files: int | None = None,
             fail_before_commit: bool = False) -> int:
    """Load up to ``max_files`` pending trip files; returns how many files were loaded.

    ``fail_before_commit`` stops the run after its rows are written and before they count, as a
    crash would; it exists to exercise recovery.
    """
    todo = pending_files(spark, raw_dir, table).orderBy("path")
    if max_files:
        todo = todo.limit(max_files)
    todo = todo.checkpoint(eager=True)
    n, first, last = todo.agg(F.count(F.lit(1)), F.min("path"), F.max("path")).first()
    if n == 0:
        return 0
    # The range of names reaches the scan, so that it skips what earlier runs have loaded.
    rows = read_raw(spark, raw_dir, "trip_rows").where(F.col("source_file").between(first, last))
    rows = rows.join(todo.withColumnRenamed("path", "source_file"), "source_file", "left_semi")
    folder = snapshots.new_load(table)
    lake.write_table(typed_trips(rows), folder, lake.TRIPS, mode="errorifexists")
    if fail_before_commit:
        raise RuntimeError("load stopped before commit")
    added = snapshots.load_entries(spark, folder, lake.TRIPS).unionByName(snapshots.source_entries(todo, folder))
    snapshots.commit(spark, table, snapshots.entries(spark, table).unionByName(added))
    return n


def trips_incremental_load(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                           max_files_per_run: int | None = None) -> DataFrame:
    """Run loads until no landed trip file is pending; return the trips table."""
    table = (out_dir or session.work_dir(spark, raw_dir, "incremental")) + "/trips_by_load"
    session.ensure_checkpoint_dir(spark)
    while load_run(spark, raw_dir, table, max_files_per_run):
        pass
    return snapshots.read_snapshot(spark, table, lake.TRIPS)
