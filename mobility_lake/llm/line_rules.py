"""Line-first cleaning of documents: drop bad lines, then documents that lose too much text.

Each line is judged on its own, by punctuation (no word ends a sentence, or most of them shout
or carry symbols; a long line may leave the end of its sentence to a later line of its paragraph,
and Thai and Lao, which mark no sentences, need none), navigation (a menu of items between separators) and boilerplate (stock phrases
of web pages, or one word over and over). Lines that fail are removed. A document goes when the
failed lines held more than ``max_lost`` percent of its words, or when it is too short or repeats
itself too much as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from mobility_lake.llm.words import find_words, mix, slices, text_hashes

SYMBOLS = "#*$%&|<>"
SEPARATORS = "| > » • · /"
# Latin, Chinese and Japanese, Devanagari, Arabic and Urdu, Armenian, Ethiopic, Khmer, Burmese, Tibetan.
SENTENCE_ENDS = ". ! ? … 。 ！ ？ ． ｡ । ॥ ؟ ۔ ։ ። ។ ။ །"
CLOSING = "\" ' ) ] ” ’ »"
STOCK_PHRASES = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "click here", "sign in", "log in", "subscribe to our", "share this", "read more", "lorem ipsum",
)
STOCK_PHRASE_WORDS = 30
# Bytes from which a line can be one of wrapped prose, which only its paragraph ends.
WRAPPED_BYTES = 40

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")
PREFIX = "line_rules_"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_phrases = re.compile(b"|".join(re.escape(p.encode()) for p in STOCK_PHRASES))


def _ends_with(data: np.ndarray, start: np.ndarray, end: np.ndarray, marks: str) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word ends with one of ``marks``, and the length in bytes of that mark."""
    size = np.zeros(len(start), np.int64)
    for mark in marks.split(" "):
        code = mark.encode()
        fits = end - start >= len(code)
        for i, byte in enumerate(code):
            fits = fits & (data[np.maximum(end - len(code) + i, 0)] == byte)
        size[fits] = len(code)
    return size > 0, size


def _stands_alone(data: bytes, start: int, end: int) -> bool:
    """Whether no letter or digit, of any script, touches ``data[start:end]``."""
    before = data[max(start - 4, 0) : start].decode(errors="ignore")[-1:]
    after = data[end : end + 4].decode(errors="ignore")[:1]
    return not (before.isalnum() or after.isalnum())


def _per(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive cuts."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[cuts[1:]] - sums[cuts[:-1]]


def _wrapped(ends: np.ndarray, size: np.ndarray, in_line: np.ndarray, line_doc: np.ndarray) -> np.ndarray:
    """Whether each line is long and followed by long lines up to one, of any length, that ends a sentence."""
    n = len(ends)
    goes_on = ~ends & (size >= WRAPPED_BYTES) & (in_line > 0)
    stop = np.where(goes_on, n, np.arange(n))
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    inside = np.minimum(stop, n - 1) if n else stop
    return goes_on & (stop < n) & ends[inside] & (line_doc[inside] == line_doc)


def _unmarked(data: np.ndarray, line_start: np.ndarray, line_end: np.ndarray) -> np.ndarray:
    """Whether each line holds Thai or Lao letters (U+0E00 to U+0EFF)."""
    found = np.zeros(len(data) + 1, np.int64)
    if len(data) > 1:
        found[2:] = np.cumsum((data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB))
    return found[line_end] > found[line_start]


def _judge(data: np.ndarray, bounds: np.ndarray, max_lost: int) -> tuple[dict[str, np.ndarray], np.ndarray, list[str | None]]:
    """Counts, verdicts and cleaned texts (None where nothing was removed) of a slice."""
    n_docs = len(bounds) - 1
    words = find_words(data, bounds)
    owner = np.repeat(np.arange(n_docs), words.counts)

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.union1d(bounds[:-1], breaks + 1)
    line_start = line_start[line_start < len(data)] if len(data) else line_start[:0]
    line_end = np.concatenate([line_start[1:], [len(data)]])[: len(line_start)]
    line_end = np.where((line_end > line_start) & (data[line_end - 1] == 0x0A), line_end - 1, line_end) if len(data) else line_end
    line_doc = np.searchsorted(bounds, line_start, "right") - 1
    cuts = np.concatenate([np.searchsorted(words.start, line_start), [len(words.start)]])
    in_line = np.diff(cuts)

    closing, size = _ends_with(data, words.start, words.end, CLOSING)
    sentence, _ = _ends_with(data, words.start, words.end - size, SENTENCE_ENDS)
    shout = (words.end - words.start >= 2) & (data[words.end - 1] == ord("!")) & (data[np.maximum(words.end - 2, 0)] == ord("!"))
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[data])])
    odd = shout | (symbols[words.end] - symbols[words.start] >= 2)
    separator = np.isin(words.hashes, find_words(*_plain(SEPARATORS)).hashes)
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])

    n_separators = _per(separator, cuts)
    ends = _per(sentence, cuts) > 0
    failed = ~(ends | _wrapped(ends, line_end - line_start, in_line, line_doc) | _unmarked(data, line_start, line_end))
    failed |= 2 * _per(odd, cuts) > in_line
    failed |= (n_separators >= 2) & (5 * n_separators >= in_line)
    failed |= 2 * _per(again, cuts) > in_line
    lower = data.tobytes().lower()
    stock = np.array([m.start() for m in _phrases.finditer(lower) if _stands_alone(lower, *m.span())], np.int64)
    if len(stock):
        at = np.unique(np.searchsorted(line_start, stock, "right") - 1)
        failed[at] |= in_line[at] <= STOCK_PHRASE_WORDS
    failed &= in_line > 0

    filled = np.flatnonzero(in_line > 0)
    key = mix(text_hashes(data, line_start[filled], line_end[filled])) + mix(line_doc[filled].astype(np.uint64))
    _, seen = np.unique(key, return_index=True)
    repeated = np.ones(len(filled), bool)
    repeated[seen] = False

    at, runs = words.runs(3)
    _, back, times = np.unique(runs + mix(owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = at[times[back] > 1]
    covered = np.zeros(len(owner) + 2, bool)
    for i in range(3):
        covered[twice + i] = True

    starts_char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    counts = {
        "n_words": words.counts,
        "word_chars": _per(starts_char[words.end] - starts_char[words.start], words.first),
        "n_symbols": np.diff(symbols[bounds]),
        "n_dup_lines": np.bincount(line_doc[filled][repeated], minlength=n_docs),
        "n_repeat_words": _per(covered[: len(owner)], words.first),
        "n_lost_words": np.bincount(line_doc, np.where(failed, in_line, 0), n_docs).astype(np.int64),
    }
    base_failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    kept = ~base_failed & (100 * counts["n_lost_words"] <= max_lost * counts["n_words"])

    cleaned: list[str | None] = [None] * n_docs
    first = np.searchsorted(line_doc, np.arange(n_docs + 1))
    raw = data.tobytes()
    for d in np.unique(line_doc[failed]):
        lines = range(first[d], first[d + 1])
        cleaned[d] = b"\n".join(raw[line_start[i] : line_end[i]] for i in lines if not failed[i]).decode()
    return counts | {"base_failed": base_failed, "kept": kept}, kept, cleaned


def _plain(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    return data, np.array([0, len(data)])


def judge_lines(docs: DataFrame, max_lost: int = 50) -> DataFrame:
    """Every row of ``docs`` with its line counts and verdict, and ``text`` without failed lines.

    Added columns begin with ``line_rules_``: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in runs of three that occur twice or more), ``n_lost_words`` (words
    of failed lines), ``base_failed`` (under 50 words, or over half of them in repeated runs) and
    ``kept``. The counts describe the text as given. A null text counts as empty and stays null;
    it fails. Repeated rows get the same verdict; an empty table gives an empty result.
    """
    numbers = [StructField(PREFIX + name, LongType()) for name in COUNTS]
    flags = [StructField(PREFIX + name, BooleanType()) for name in ("base_failed", "kept")]
    schema = StructType([f if f.name != "text" else StructField("text", StringType()) for f in docs.schema] + numbers + flags)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for row, to, data, bounds in slices(texts):
                values, _, cleaned = _judge(data, bounds, max_lost)
                part = batch.slice(row, to - row)
                columns = dict(zip(part.schema.names, part.columns))
                changed = pa.array([c is not None for c in cleaned], pa.bool_())
                columns["text"] = pa.compute.if_else(changed, pa.array(cleaned, texts.type), part.column("text"))
                columns |= {PREFIX + name: pa.array(value) for name, value in values.items()}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, max_lost: int = 50) -> DataFrame:
    """The documents that pass, with failed lines removed and the columns of ``docs``."""
    return judge_lines(docs, max_lost).where(F.col(PREFIX + "kept")).select(*(f"`{c}`" for c in docs.columns))
