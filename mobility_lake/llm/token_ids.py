"""Token ids of many texts at once, exactly as the ``tokenizers`` library gives them.

Byte-level BPE never joins characters across the start of a word and its leading space, so a text
can be cut there and each distinct piece encoded once per worker. Texts where the cut could matter
(other white space than ASCII, added tokens) and other kinds of tokenizer go through the library
whole.
"""

from __future__ import annotations

import hashlib
import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mobility_lake.llm.words import find_words, text_hashes

MAX_PIECES = 3_000_000

_OTHER_SPACE = b"\xc2\x85 \xc2\xa0 \xe1\x9a\x80 \xe2\x80[\x80-\x8a\xa8\xa9\xaf] \xe2\x81\x9f \xe3\x80\x80".split(b" ")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class PieceIds:
    """Ids of stretches of text, worked out once each and kept, up to a fixed number of them."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids, self.used = np.zeros(1, np.int64), np.zeros(1 << 16, np.uint32), 0

    def _work_out(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each piece, all ids)."""
        raise NotImplementedError

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        sizes, ids = self._work_out(pieces)
        total = self.used + len(ids)
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(total, np.uint32)])
        self.ids[self.used : total] = ids
        at = np.searchsorted(self.known, hashes)
        self.entry = np.insert(self.entry, at, len(self.first) - 1 + np.arange(len(hashes)))
        self.known = np.insert(self.known, at, hashes)
        self.first = np.concatenate([self.first, self.used + np.cumsum(sizes)])
        self.used = total

    def _entries(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the ids of each piece are kept; works out those not met before."""
        coded = pa.array(text_hashes(data, start, end)).dictionary_encode()
        hashes, back = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(hashes)
        hashes, place = hashes[order], np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        back = place[back]
        if len(self.known) + len(hashes) > MAX_PIECES:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            raw, example = data.tobytes(), np.empty(len(hashes), np.int64)
            example[back] = np.arange(len(back))
            self._learn(hashes[new], [raw[i:j] for i, j in zip(start[example[new]].tolist(), end[example[new]].tolist())])
        return self.entry[np.searchsorted(self.known, hashes)][back]

    def _gather(self, entry: np.ndarray, size: np.ndarray) -> np.ndarray:
        ends = np.cumsum(size)
        return self.ids[np.repeat(self.first[entry] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


class TextEncoder(PieceIds):
    """Encodes slices of text with a ``tokenizers`` file."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        splitter = settings.get("pre_tokenizer") or {}
        self.by_word = (
            settings["model"]["type"] == "BPE" and settings.get("normalizer") is None and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True) and not splitter.get("add_prefix_space") and not settings["model"].get("dropout")
        )
        added = [re.escape(t["content"].encode()) for t in settings.get("added_tokens", [])]
        self.whole = re.compile(b"|".join(_OTHER_SPACE + added))
        self.letters = _byte_letters()

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _work_out(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int] | None] = []
        other = []
        for piece in pieces:
            text = piece.decode()
            if text.removeprefix(" ").isalpha():  # one word of letters is one unit for the model
                found.append([t.id for t in self.tokenizer.model.tokenize(piece.decode("latin-1").translate(self.letters))])
            else:
                other.append(len(found))
                found.append(None)
        for i, ids in zip(other, self._library([pieces[i].decode() for i in other])):
            found[i] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))

    def encode(self, data: np.ndarray, bounds: np.ndarray, want_ids: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each document, all ids); the ids are empty if not wanted."""
        n_docs = len(bounds) - 1
        raw = data.tobytes()
        if self.by_word:
            hits = np.array([m.start() for m in self.whole.finditer(raw)], np.int64)
            whole = np.unique(np.searchsorted(bounds, hits, "right") - 1)
        else:
            whole = np.arange(n_docs)
        apart = dict(zip(whole.tolist(), self._library([raw[bounds[d] : bounds[d + 1]].decode() for d in whole])))

        words = find_words(data, bounds)
        owner = np.repeat(np.arange(n_docs), words.counts)
        is_cut = np.zeros(len(data) + 1, bool)
        for places in (np.maximum(words.start - 1, bounds[owner]), words.end, bounds):
            is_cut[places] = True
        cuts = np.flatnonzero(is_cut)
        start, end = cuts[:-1], cuts[1:]
        doc = np.repeat(np.arange(n_docs), np.diff(np.searchsorted(cuts, bounds)))
        if len(whole):
            split = ~np.isin(np.arange(n_docs), whole)[doc]
            start, end, doc = start[split], end[split], doc[split]
        entry = self._entries(data, start, end)
        size = self.first[entry + 1] - self.first[entry]
        counts = np.bincount(doc, size, n_docs).astype(np.int64)
        for d, ids in apart.items():
            counts[d] = len(ids)
        if not want_ids:
            return counts, np.zeros(0, np.uint32)
        ids = self._gather(entry, size)
        if apart:
            split_first = np.concatenate([[0], np.cumsum(np.where(np.isin(np.arange(n_docs), whole), 0, counts))])
            parts = [np.array(apart[d], np.uint32) if d in apart else ids[split_first[d] : split_first[d + 1]] for d in range(n_docs)]
            ids = np.concatenate(parts)
        return counts, ids


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file; what it has learnt serves all its tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file and of the library's version."""
    import tokenizers

    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + tokenizers.__version__.encode()).hexdigest()

