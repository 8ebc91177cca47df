"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes from both sides and labels every position; a document's
probabilities are the mean over its positions. It is trained here, in NumPy, by backpropagation
through time on a bounded sample of labelled texts. Long texts are read in windows of fixed length,
so that all positions count and many windows run through the network side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from mobility_lake.llm.words import slices

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 800
EXCERPT = 300
WINDOW = 64
UNITS = 8
STEPS = 300
BATCH = 256
RATE = 0.02
SIDE_BY_SIDE = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(codes: np.ndarray, table: np.ndarray, loop: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte; ``codes`` is (time, row). ``keep`` collects what training needs."""
    units = loop.shape[0]
    state = np.zeros((codes.shape[1], units), np.float32)
    states = np.empty((len(codes), *state.shape), np.float32)
    for t, byte in enumerate(codes):
        seen, past = table[byte], state @ loop
        gates = _sigmoid(seen[:, : 2 * units] + past[:, : 2 * units])
        hold, reset = gates[:, :units], gates[:, units:]
        new = np.tanh(seen[:, 2 * units :] + reset * past[:, 2 * units :])
        if keep is not None:
            keep.append((state, hold, reset, new, past[:, 2 * units :]))
        state = new + hold * (state - new)
        states[t] = state
    return states


def _read_back(codes, table, loop, keep, slope):
    """Slopes of the byte table and the loop, from those of the states, back through time."""
    units = loop.shape[0]
    inputs = np.empty((*codes.shape, 3 * units), np.float32)
    of_loop, later = np.zeros_like(loop), np.zeros_like(slope[0])
    for t in range(len(codes) - 1, -1, -1):
        state, hold, reset, new, past = keep[t]
        total = slope[t] + later
        of_new = total * (1 - hold) * (1 - new**2)
        of_hold = total * (state - new) * hold * (1 - hold)
        of_reset = of_new * past * reset * (1 - reset)
        inputs[t] = np.concatenate([of_hold, of_reset, of_new], axis=1)
        of_past = np.concatenate([of_hold, of_reset, of_new * reset], axis=1)
        of_loop += state.T @ of_past
        later = total * hold + of_past @ loop.T
    of_table = np.zeros_like(table)
    np.add.at(of_table, codes.reshape(-1), inputs.reshape(-1, 3 * units))
    return of_table, of_loop


class Network:
    """Weights of both readers and of the labels, and how to train and apply them."""

    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        small = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.weights = [small(256, 3 * UNITS), small(UNITS, 3 * UNITS), small(256, 3 * UNITS), small(UNITS, 3 * UNITS), small(2 * UNITS, len(labels)), small(1, len(labels))]

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        odds = np.exp(np.minimum(states @ self.weights[4] + self.weights[5], 60))
        return odds / odds.sum(axis=-1, keepdims=True)

    def slopes(self, codes: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions of (time, row) codes, and its slope in each weight."""
        a, u, b, v, out, _ = self.weights
        keep_a: list = []
        keep_b: list = []
        states = np.concatenate([_read(codes, a, u, keep_a), _read(codes[::-1], b, v, keep_b)[::-1]], axis=2)
        p = self._probabilities(states)
        right = np.eye(len(self.labels), dtype=np.float32)[label]
        loss = -float(np.log(np.maximum((p * right).sum(axis=2), 1e-12)).mean())
        error = (p - right) / np.float32(codes.size)
        back = error @ out.T
        slopes = [*_read_back(codes, a, u, keep_a, back[..., :UNITS]), *_read_back(codes[::-1], b, v, keep_b, back[::-1, :, UNITS:])]
        flat = error.reshape(-1, len(self.labels))
        return loss, [*slopes, states.reshape(-1, 2 * UNITS).T @ flat, flat.sum(axis=0, keepdims=True)]

    def train(self, windows: np.ndarray, label: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Adam steps on (row, time) windows, drawn evenly over the labels."""
        rng = np.random.default_rng(seed)
        of_label = [np.flatnonzero(label == i) for i in range(len(self.labels))]
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(rows, -(-BATCH // len(of_label))) for rows in of_label])
            _, slopes = self.slopes(windows[rows].T, label[rows])
            rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
            for w, m, s, slope in zip(self.weights, mean, spread, slopes):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """(document, label) mean probabilities over all bytes of each document."""
        sizes = np.diff(bounds)
        count = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), count)
        ends = np.cumsum(count)
        inside = (np.arange(len(owner)) - (ends - count)[owner]) * WINDOW
        length = np.minimum(sizes[owner] - inside, WINDOW)
        padded = np.concatenate([data, np.full(WINDOW, 0x20, np.uint8)])
        total = np.zeros((len(sizes), len(self.labels)))
        a, u, b, v, *_ = self.weights
        for i in range(0, len(owner), SIDE_BY_SIDE):
            rows = slice(i, i + SIDE_BY_SIDE)
            place = np.arange(WINDOW)[:, None]
            real = place < length[rows]
            codes = np.where(real, padded[(bounds[owner[rows]] + inside[rows]) + place], 0x20)
            states = np.concatenate([_read(codes, a, u), _read(codes[::-1], b, v)[::-1]], axis=2)
            sums = (self._probabilities(states) * real[..., None]).sum(axis=0)
            np.add.at(total, owner[rows], sums)
        return total / np.maximum(sizes, 1)[:, None]


def _windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(row, time) windows of the texts' bytes, and the text of each."""
    rows, source = [], []
    for i, text in enumerate(texts):
        raw = text.encode()
        for at in range(0, max(len(raw) - WINDOW // 2, 1), WINDOW):
            rows.append(raw[at : at + WINDOW].ljust(WINDOW, b" "))
            source.append(i)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WINDOW), np.array(source)


def learn_languages(labelled: DataFrame) -> Network | None:
    """A network trained on excerpts of up to ``TEXTS_PER_LANGUAGE`` texts of each language.

    ``labelled`` has ``text`` and ``lang``; rows where one is null, or the text has no letter, are
    left out. None if nothing is left. Which texts are taken depends on their content only.
    """
    rows = labelled.select("text", "lang").where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(1))).cast("int") + 1
    rows = rows.select("lang", F.xxhash64("text").alias("key"), F.substring("text", start, F.lit(EXCERPT)).alias("excerpt")).distinct()
    order = Window.partitionBy("lang").orderBy("key", "excerpt")
    rows = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS_PER_LANGUAGE).orderBy("lang", "place").collect()
    if not rows:
        return None
    labels = sorted({r.lang for r in rows})
    windows, source = _windows([r.excerpt for r in rows])
    network = Network(labels)
    network.train(windows, np.array([labels.index(r.lang) for r in rows])[source])
    return network


def identify_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every row, from the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text when there is no
    network. Other columns are ignored and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in batches:
            for row, to, data, bounds in slices(batch.column("text")):
                raw = data.tobytes()
                known = np.array([network is not None and any(map(str.isalpha, raw[i:j].decode())) for i, j in zip(bounds, bounds[1:])])
                best, score = np.full(to - row, UNKNOWN, object), np.zeros(to - row)
                if known.any():
                    p = network.predict(data, bounds)
                    best[known] = np.array(network.labels, object)[p.argmax(axis=1)][known]
                    score[known] = np.minimum(p.max(axis=1), 1)[known]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, to - row), pa.array(best, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return docs.select("doc_id", "text").mapInArrow(identify, kind)
