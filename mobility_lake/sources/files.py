"""CSV file sets: writing with a header for tools that cannot read Parquet, reading back.

Values are quoted with double quotes and embedded quotes doubled; arrays are written as
JSON text. Reading by header groups files by their header line so that files whose
columns come in different orders are each read by name (a single glob read would apply
one header to every file by position).
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}
# Keep blanks at the ends of values, and tell an empty text (quoted) from null (nothing).
EXACT_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_SPECIAL, _ESCAPED = re.compile(r"([*?{}\[\]\\])"), r"\\\1"  # characters of path patterns


def to_csv_ready(df: DataFrame) -> DataFrame:
    """Arrays and structs become JSON text; everything else is written as is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder with one header line per file; nulls as empty fields."""
    (to_csv_ready(df).write.mode(mode).options(**CSV_OPTIONS, **EXACT_OPTIONS)
     .option("quoteAll", "false").option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a CSV folder with a header; every column text unless ``schema`` is given.

    Files are split across tasks; ``multiline=True`` allows line breaks inside quoted
    fields, at the cost of reading each file in a single task.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read what ``write_csv`` wrote: every text comes back as it was, line breaks included."""
    reader = spark.read.options(**CSV_OPTIONS, **EXACT_OPTIONS, multiLine="true", emptyValue="", nullValue="\u0000")
    return (reader.schema(schema) if schema is not None else reader).csv(path)


FACT_FIELDS = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("header", T.StringType()),
])


def _first_line(stream, chunk: int = 1 << 16) -> str:
    """The whole first line of a byte stream (however long), without its line break."""
    parts = []
    while True:
        block = stream.read(chunk)
        if not block:
            break
        cut = block.find(b"\n")
        if cut >= 0:
            parts.append(block[:cut])
            break
        parts.append(block)
    return b"".join(parts).rstrip(b"\r").decode("utf-8", "replace")


def _file_facts(batches):
    """mapInPandas body: size, modification time and first line of each file URI."""
    import pandas as pd
    import pyarrow.fs as pafs

    for pdf in batches:
        out = []
        for uri in pdf["uri"]:
            fs, path = pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            info = fs.get_file_info(path)
            size = int(info.size or 0)
            mtime = info.mtime.replace(tzinfo=None) if info.mtime is not None else None
            header = None
            if size > 0:
                with fs.open_input_stream(path) as stream:
                    header = _first_line(stream)
            out.append((uri, size, mtime, header))
        yield pd.DataFrame(out, columns=["uri", "size_bytes", "modified_at", "header"])


def file_facts(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(uri, size_bytes, modified_at, header) of every file under ``paths``.

    The file list is the one Spark's file index builds (zero-byte files included); each
    file is then opened on an executor and only its first line is read, so finding
    headers costs one small read per file, not a scan of the data.
    """
    listed = spark.read.format("text").option("recursiveFileLookup", "true").load(paths).inputFiles()
    uris = spark.createDataFrame([(u,) for u in listed], "uri string")
    parts = max(1, min(len(listed), spark.sparkContext.defaultParallelism * 4))
    return uris.repartition(parts).mapInPandas(_file_facts, FACT_FIELDS)


def file_headers(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """First line of every file under ``paths``: (file, header); null for empty files."""
    return file_facts(spark, paths).select(F.col("uri").alias("file"), "header")


def read_csv_by_header(spark: SparkSession, paths: list[str] | str, multiline: bool = False) -> DataFrame:
    """Read CSV files whose headers may differ, matching columns by name.

    Files are grouped by header line; each group is one scan, and the scans are stacked
    with ``unionByName`` (columns a group lacks are null). Only the distinct headers, one
    per group, reach the driver.
    """
    headers = file_headers(spark, paths)
    groups = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    frames = []
    for g in groups:
        df = read_csv(spark, list(g["files"]), multiline=multiline) \
            .withColumn("source_file", F.col("_metadata.file_path"))
        frames.append(df)
    if not frames:
        raise ValueError(f"no CSV files under {paths}")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def _landed_path(uri: Column | str) -> Column:
    """``folder/file`` of a file's URI, with escaped characters as they are in its name."""
    plain = F.url_decode(F.replace(F.col(uri) if isinstance(uri, str) else uri, F.lit("+"), F.lit("%2B")))
    return F.substring_index(plain, "/", -2)


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of a landing folder: (path, dataset, size_bytes, modified_at, header).

    ``path`` is ``folder/file`` under ``root`` and ``dataset`` its folder; zero-byte files
    are listed with a null header. Names starting with ``_`` or ``.`` are hidden by
    Spark's file listing.
    """
    path = _landed_path("uri")
    return file_facts(spark, root.rstrip("/")).select(
        path.alias("path"), F.substring_index(path, "/", 1).alias("dataset"), "size_bytes", "modified_at", "header")


def read_landed_csv(spark: SparkSession, root: str, manifest: DataFrame, dataset: str,
                    columns: list[str] | None = None) -> DataFrame:
    """Rows of one landed dataset, every file read by its own header, plus ``source_file``.

    The result has ``columns``, or else every column that any header names; a file that lacks
    one has nulls there. Values come back exactly as written: blanks at the ends, quotes,
    commas and line breaks inside quotes, the word NULL. An empty field is null. Of columns
    that a header names twice, the first counts.

    Files are grouped by header, one scan each. Line breaks may be quoted, so a file can't be
    split: each is read by one task, as a stream. ``source_file`` is the manifest path.
    """
    groups = (manifest.where((F.col("dataset") == dataset) & F.col("header").isNotNull())
              .groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header").collect())
    headers = [next(csv.reader([g["header"].removeprefix("\ufeff")])) for g in groups]
    columns = columns or list(dict.fromkeys(name for names in headers for name in names))
    fields = [T.StructField(c, T.StringType()) for c in (*columns, "source_file")]
    out = spark.createDataFrame([], T.StructType(fields))
    for group, names in zip(groups, headers):
        places = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        paths = [f"{root.rstrip('/')}/{_SPECIAL.sub(_ESCAPED, p)}" for p in group["paths"]]  # names, not patterns
        reader = spark.read.schema(places).options(**CSV_OPTIONS, **EXACT_OPTIONS, multiLine="true", lineSep="\n", emptyValue="", nullValue="")
        text = lambda name: F.nullif(F.col(f"_{names.index(name)}"), F.lit("")) if name in names else F.lit(None).cast("string")
        out = out.union(reader.csv(paths).select(*(text(c).alias(c) for c in columns), _landed_path(F.col("_metadata.file_path")).alias("source_file")))
    return out
