"""SentencePiece encoding and decoding with BPE models, by matching pieces in a suffix array.

The distinct words of a batch are joined and all their suffixes sorted. A binary search finds, for
every piece of the model at once, the range of suffixes that begin with it, and so every place where
the piece occurs. Sorted by position, these occurrences are the edges over which each word's path
is relaxed: starting from characters, the two neighbours that the best-ranked edge spans become one,
until no edge spans two neighbours. That is the order in which such a model merges, so the ids equal
those of the library.

Words are first cut where no edge spans two neighbouring characters, as no path can join them there.
Short stretches are relaxed side by side; long ones, in text without spaces, one by one with a queue.
"""

from __future__ import annotations

import ctypes
import heapq
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from mobility_lake.llm.token_ids import PieceIds
from mobility_lake.llm.words import slices

SPACE_MARK = "▁"
BATCH_BYTES = 1 << 17
TEXT_BYTES = 1 << 18
LONG_STRETCH = 200
KNOWN_PIECES = 500_000
_NO_RANK = np.int64(2**62)
_libc = ctypes.CDLL(None)


def _keys(data: np.ndarray, count: int) -> list[np.ndarray]:
    """The first ``8 * count`` bytes of every suffix, as numbers that sort like the bytes."""
    padded = np.concatenate([data, np.zeros(8 * count + 8, np.uint8)]).astype(np.uint64)
    n = len(data) + 8 * (count - 1)
    eight = np.zeros(n, np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | padded[i : i + n]
    return [eight[8 * k : 8 * k + len(data)] for k in range(count)]


def _search(keys: list[np.ndarray], wanted: list[np.ndarray]) -> np.ndarray:
    """How many sorted suffixes are smaller than each wanted text: one binary search for all."""
    low = np.zeros(len(wanted[0]), np.int64)
    high = np.full(len(wanted[0]), len(keys[0]))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = np.minimum(middle, len(keys[0]) - 1)
        less, equal = np.zeros(len(at), bool), np.ones(len(at), bool)
        for key, want in zip(keys, wanted):
            found = key[at]
            less |= equal & (found < want)
            equal &= found == want
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


class FrugalPieceIds(PieceIds):
    """Forgets earlier than others, for tasks that need their memory for other things too."""

    def _entries(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        return super()._entries(data, start, end)


class PieceEncoder(FrugalPieceIds):
    """Encodes slices of text with a SentencePiece BPE model."""

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = [model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in normal]
        if any(b" " in p.lstrip(b" ") for p in pieces):
            raise ValueError("pieces of this model cross words")
        self.piece_id = np.array(normal)
        self.rank = np.array([-model.get_score(i) for i in normal]).astype(np.int64)
        self.size = np.array([len(p) for p in pieces])
        self.n_keys = -(-int(self.size.max()) // 8)
        width = 8 * self.n_keys
        bound = lambda fill: [np.frombuffer(b"".join(p.ljust(width, fill)[8 * k : 8 * k + 8] for p in pieces), ">u8").astype(np.uint64) for k in range(self.n_keys)]
        self.least, self.most = bound(b"\x00"), bound(b"\xff")
        self.byte_id = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every piece, by position and length, and which piece it is."""
        keys = _keys(data, self.n_keys)
        suffixes = np.lexsort(keys[::-1])
        keys = [key[suffixes] for key in keys]
        first, last = _search(keys, self.least), _search(keys, self.most)
        count = last - first
        ends = np.cumsum(count)
        position = suffixes[np.repeat(first - (ends - count), count) + np.arange(ends[-1])]
        piece = np.repeat(np.arange(len(count)), count)
        edge = position * 256 + self.size[piece]
        order = np.argsort(edge)
        return edge[order], piece[order]

    def _work_out(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes, ids, batch, held = [], [], [], 0
        for piece in [*pieces, None]:
            if batch and (piece is None or held + len(piece) > BATCH_BYTES):
                found = self._relax(batch)
                sizes.append(found[0])
                ids.append(found[1])
                batch, held = [], 0
            if piece is not None:
                batch.append(piece)
                held += len(piece) + 1
        return np.concatenate(sizes), np.concatenate(ids)

    def _relax(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\x00".join(words), np.uint8)
        edges, pieces = self._edges(data)

        def find(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            wanted = start * 256 + np.minimum(end - start, 255)
            at = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
            return edges[at] == wanted, at

        bounds = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
        start = np.flatnonzero((data & 0xC0) != 0x80)
        word = np.searchsorted(bounds, start, "right") - 1
        real = start < bounds[word + 1] - 1
        start, word = start[real], word[real]
        end = np.append(start[1:], len(data))
        end = np.minimum(end, bounds[word + 1] - 1)

        first, size = edges >> 8, edges & 255
        spans = np.bincount(first + 1, minlength=len(data) + 2) - np.bincount(first + size, minlength=len(data) + 2)
        joined = np.cumsum(spans)[start] > 0  # an edge spans this character and the one before it
        joined &= np.append(False, word[1:] == word[:-1])
        stretch = np.cumsum(~joined) - 1
        length = np.bincount(stretch)
        done = []
        for i in np.flatnonzero(length > LONG_STRETCH):
            low, high = np.searchsorted(stretch, [i, i + 1])
            done.append(self._relax_long(start[low:high], end[low:high], edges, pieces))
        short = length[stretch] <= LONG_STRETCH
        start, end, stretch = start[short], end[short], stretch[short]
        while len(start):
            inner = stretch[1:] == stretch[:-1]
            found, at = find(start[:-1], end[1:])
            found &= inner
            rank = np.full(len(start), _NO_RANK)
            rank[:-1][found] = self.rank[pieces[at[found]]] * (1 << 24) + np.flatnonzero(found)
            head = np.flatnonzero(np.concatenate([[True], ~inner]))
            best = np.minimum.reduceat(rank, head)
            size = np.diff(np.append(head, len(start)))
            open_ = np.repeat(best < _NO_RANK, size)
            done.append((start[~open_], end[~open_]))
            left = (best[best < _NO_RANK] & ((1 << 24) - 1)).astype(np.int64)
            end[left] = end[left + 1]
            open_[left + 1] = False
            start, end, stretch = start[open_], end[open_], stretch[open_]
        start, end = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(start)
        start, end = start[order], end[order]
        known, at = find(start, end)
        width = np.where(known, 1, end - start)  # a character without a piece becomes its bytes
        ends = np.cumsum(width)
        ids = self.byte_id[data[np.repeat(start - (ends - width), width) + np.arange(ends[-1])]]
        ids[(ends - width)[known]] = self.piece_id[pieces[at[known]]]
        word = np.searchsorted(bounds, start, "right") - 1
        return np.bincount(word, width, len(words)).astype(np.int64), ids.astype(np.uint32)

    def _relax_long(self, start: np.ndarray, end: np.ndarray, edges: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of what a long stretch of characters is joined to, best-ranked edges first."""
        low, high = np.searchsorted(edges, [start[0] * 256, end[-1] * 256])
        edge, rank = array("q", edges[low:high].tobytes()), array("q", self.rank[pieces[low:high]].tobytes())
        start, end = start.tolist(), end.tolist()
        after, before = list(range(1, len(start) + 1)), list(range(-1, len(start) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            """Queue the edge over token ``i`` and the next one, if there is one."""
            j = after[i]
            if j < len(start) and end[j] - start[i] < 256:
                wanted = start[i] * 256 + end[j] - start[i]
                at = bisect_left(edge, wanted)
                if at < len(edge) and edge[at] == wanted:
                    heapq.heappush(queue, (rank[at], i, j, end[j]))

        for i in range(len(start)):
            offer(i)
        while queue:
            _, i, j, to = heapq.heappop(queue)
            if end[i] and after[i] == j and end[j] == to:  # neither has been joined to another since
                end[i], end[j], after[i] = to, 0, after[j]
                if after[j] < len(start):
                    before[after[j]] = i
                offer(i)
                if before[i] >= 0:
                    offer(before[i])
        left = [i for i, to in enumerate(end) if to]
        return np.array([start[i] for i in left]), np.array([end[i] for i in left])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each document, all ids)."""
        raw, mark = data.tobytes(), SPACE_MARK.encode()
        if mark in raw:  # the model can't tell its mark from a space
            texts = [raw[i:j].replace(mark, b" ") for i, j in zip(bounds, bounds[1:])]
            data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        filled = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][filled], 0x20)  # each text begins with a space
        bounds = bounds + np.concatenate([[0], np.cumsum(filled)])
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[bounds[:-1][filled]] = True
        start = np.flatnonzero(begins)
        entry = self._entries(data, start, np.append(start[1:], len(data)))
        size = self.first[entry + 1] - self.first[entry]
        doc = np.searchsorted(bounds, start, "right") - 1
        return np.bincount(doc, size, len(bounds) - 1).astype(np.int64), self._gather(entry, size)


def piece_texts(path: str) -> list[bytes]:
    """The bytes that each id of a model stands for; none for its control symbols."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    silent = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_unused(i)
    text = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
    return [b"" if silent(i) else text(i) for i in range(model.get_piece_size())]


def small_slices(batch: pa.RecordBatch, limit: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(doc_ids, bytes, bounds) of slices of a batch's texts, without a second copy of the whole batch."""
    for at in range(0, batch.num_rows, 256):
        part = batch.slice(at, 256)
        for row, to, data, bounds in slices(part.column("text"), limit):
            yield part.column("doc_id").slice(row, to - row), data, bounds
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):  # what many small arrays leave free would else stay with the worker
        _libc.malloc_trim(0)


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, piece_ids) of every row of ``docs``; null and empty texts have no ids.

    ``model_path`` is a SentencePiece BPE model without text normalisation, at the same place on
    every machine. Other columns are ignored; repeated rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _encoder(model_path)
        for batch in batches:
            for ids, data, bounds in small_slices(batch, TEXT_BYTES):
                counts, found = pieces.encode(data, bounds)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([ids, lists], ["doc_id", "piece_ids"])

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(encode, kind)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_pieces, ids_crc32, text) of rows with ``doc_id`` and ``piece_ids``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers. A null list gives an
    empty text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_texts(model_path)
        text = lambda ids: b"".join([pieces[i] for i in ids.tolist()])[1:].decode(errors="replace")
        for batch in batches:
            lists = [np.zeros(0, "<u4") if not x.is_valid else x.values.to_numpy().astype("<u4") for x in batch.column("piece_ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array([len(x) for x in lists], pa.int64()),
                    pa.array([zlib.crc32(x.tobytes()) for x in lists], pa.int64()), pa.array([text(x) for x in lists], pa.string()),
                ],
                ["doc_id", "n_pieces", "ids_crc32", "text"],
            )

    kind = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, n_pieces bigint, ids_crc32 bigint, text string"
    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, kind)
