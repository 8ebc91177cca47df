"""Token ids in seekable compressed files, one independent Zstandard frame per document.

A file holds a frame for each document (its ids as little-endian unsigned 32-bit integers), a frame
with the documents' ids, and a seek table: a skippable frame with every frame's compressed size,
size and checksum, in the seekable format of Zstandard. A reader finds a document by the table and
decompresses its frame only; any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from mobility_lake.llm.tables import partitions, stored
from mobility_lake.llm.token_ids import encoder
from mobility_lake.llm.words import slices

SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
LEVEL = 1

_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_IDS = np.dtype([("doc_id", "<i8"), ("known", "u1")])


class FrameWriter:
    """Writes frames one after another, then the seek table."""

    def __init__(self, file):
        self.file, self.entries = file, []
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)

    def add(self, content: bytes) -> None:
        packed = self.compressor.compress(content)
        self.file.write(packed)
        self.entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = np.array(self.entries, _ENTRY).tobytes()
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + 9) + table)
        self.file.write(struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEK_TABLE_MAGIC))


class FrameReader:
    """Reads single frames of a seekable file and checks them."""

    def __init__(self, file, size: int):
        self.file = file
        file.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEK_TABLE_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a seekable file with checksums")
        file.seek(size - 9 - count * _ENTRY.itemsize)
        self.entries = np.frombuffer(file.read(count * _ENTRY.itemsize), _ENTRY)
        self.start = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.entries)

    def frame(self, i: int) -> bytes:
        self.file.seek(int(self.start[i]))
        content = self.decompressor.decompress(self.file.read(int(self.entries["packed"][i])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.entries["checksum"][i]:
            raise ValueError(f"frame {i} is damaged")
        return content


def _open(path: str):
    system, place = pa.fs.FileSystem.from_uri(path)
    return system, place


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode all texts and write them in ascending doc_id order (null first) to ``folder``.

    ``docs`` has an integer ``doc_id`` and ``text``; null reads as empty. ``end_id`` follows each
    document. ``folder`` is a new, shared one, in any store that Arrow reads.

    Returns the list of files: ``path``, ``n_docs``, ``n_ids`` and ``start`` (ids in earlier
    files). Only listed files count: a task that is run again writes a file of its own.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer, ids, n_ids = encoder(tokenizer_path), None, [], 0
        place = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/{place:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            if batch.num_rows and writer is None:
                system, target = _open(path)
                system.create_dir(target.rsplit("/", 1)[0], recursive=True)
                file = system.open_output_stream(target, compression=None)
                writer = FrameWriter(file)
            for _, _, data, bounds in slices(batch.column("text"), 4 << 20):
                counts, tokens = words.encode(data, bounds)
                ends = np.cumsum(counts + 1)
                joined = np.full(ends[-1], end_id, "<u4")
                inside = np.ones(len(joined), bool)
                inside[ends - 1] = False
                joined[inside] = tokens
                raw = joined.tobytes()
                for start, end in zip((ends - counts - 1).tolist(), ends.tolist()):
                    writer.add(raw[4 * start : 4 * end])
                n_ids += int(ends[-1])
            found = batch.column("doc_id")
            part = np.zeros(len(found), _IDS)
            part["doc_id"], part["known"] = found.fill_null(0).to_numpy(), found.is_valid().to_numpy(zero_copy_only=False)
            ids.append(part)
        if writer is not None:
            writer.add(np.concatenate(ids).tobytes())
            writer.finish()
            file.close()
            row = {"place": [place], "path": [path], "n_docs": [sum(map(len, ids))], "n_ids": [n_ids]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("place", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = stored(ordered.mapInArrow(write, "place int, path string, n_docs bigint, n_ids bigint"), "token-files")
    earlier = F.sum("n_ids").over(Window.orderBy("place")) - F.col("n_ids")
    return files.select("path", "n_docs", "n_ids", earlier.alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, all from the ids as stored, the end id included."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                system, place = _open(path)
                with system.open_input_file(place) as file:
                    reader = FrameReader(file, file.size())
                    ids = np.frombuffer(reader.frame(len(reader) - 1), _IDS)
                    crcs = np.fromiter((zlib.crc32(reader.frame(i)) for i in range(len(ids))), np.int64, len(ids))
                    counts = reader.entries["size"][:-1].astype(np.int64) // 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids["doc_id"], mask=ids["known"] == 0), pa.array(start + np.cumsum(counts) - counts), pa.array(counts), pa.array(crcs)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.select("path", "start").repartition(partitions(files), "path")  # a given number isn't merged into one task
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_document(files_path: str, place: int) -> np.ndarray:
    """Ids of one document of one file, by its place in the file."""
    system, target = _open(files_path)
    with system.open_input_file(target) as file:
        return np.frombuffer(FrameReader(file, file.size()).frame(place), "<u4")
