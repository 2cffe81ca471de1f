"""A byte-level convolutional network that scores text quality.

Each learned filter looks at ``WIDTH`` neighbouring bytes.  A text is covered
by chunks of ``CHUNK`` filter positions; neighbouring chunks overlap by the
filter width, so no position is missed.  The largest response of each filter in
each chunk, averaged over the chunks, goes through a logistic unit.

Training takes at most ``texts_per_class`` labelled texts of each class, chosen
by a hash of their id.  Every text is scored whole.  NULL and empty texts are
scored as one chunk of padding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.llm.text_arrays import Texts, map_texts

WIDTH = 4
CHUNK = 128
FILTERS = 8
CHUNKS_AT_ONCE = 2048


@dataclass
class ByteNetwork:
    """``taps[k, b]``: response of the filters to byte ``b`` at place ``k``."""

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def _chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Padded bytes, first and end position of each chunk, and the offsets of each text's chunks."""
    sizes = np.maximum(np.diff(texts.offsets), 1)
    starts = np.concatenate([[0], np.cumsum(sizes + WIDTH - 1)])
    data = np.zeros(starts[-1], np.uint8)
    lengths = np.diff(texts.offsets)
    data[np.arange(len(texts.data)) + np.repeat(starts[:-1] - texts.offsets[:-1], lengths)] = texts.data
    counts = -(-sizes // CHUNK)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    first = np.repeat(starts[:-1], counts) + place * CHUNK
    end = np.minimum(first + CHUNK, np.repeat(starts[:-1] + sizes, counts))
    return data, first, end, offsets


def _largest(data: np.ndarray, first: np.ndarray, end: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Largest response of each filter in each chunk; ``tables`` hold the responses to byte pairs."""
    out = np.empty((len(first), tables[0].shape[1]), np.float32)
    for a in range(0, len(first), CHUNKS_AT_ONCE):
        b = min(a + CHUNKS_AT_ONCE, len(first))
        low, high = first[a], end[b - 1]
        part = data[low : high + WIDTH - 1].astype(np.uint16)
        pairs = (part[:-1] << np.uint16(8)) | part[1:]
        response = tables[0].take(pairs[: high - low], axis=0)
        for k in range(1, len(tables)):
            response += tables[k].take(pairs[2 * k : 2 * k + high - low], axis=0)
        edges = np.stack([first[a:b], end[a:b]], axis=1).ravel() - low
        edges = edges[:-1]  # the last chunk runs to the end of the part
        out[a:b] = np.maximum.reduceat(response, edges, axis=0)[::2] if len(edges) else 0
    return out


def _pair_tables(taps: np.ndarray) -> list[np.ndarray]:
    return [(taps[k][:, None, :] + taps[k + 1][None, :, :]).reshape(65536, -1) for k in range(0, WIDTH, 2)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(texts: Texts, labels: np.ndarray, epochs: int = 12, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Train by Adam on small groups of texts; only the positions that won a chunk pass a gradient back."""
    rng = np.random.default_rng(seed)
    params = {
        "taps": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        "bias": np.full(FILTERS, -1.0, np.float32),
        "weights": rng.normal(0, 0.5, FILTERS).astype(np.float32),
        "offset": np.zeros(1, np.float32),
    }
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    data, first, end, offsets = _chunks(texts)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for group in np.array_split(order, max(1, len(texts) // 32)):
            if not len(group):
                continue
            step += 1
            own = np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in group])
            counts = np.diff(offsets)[group]
            text = np.repeat(np.arange(len(group)), counts)
            at = first[own][:, None] + np.arange(CHUNK)
            valid = at < end[own][:, None]
            at = np.where(valid, at, first[own][:, None])
            response = sum(params["taps"][k][data[at + k]] for k in range(WIDTH))
            won = response.argmax(axis=1)
            top = np.take_along_axis(response, won[:, None, :], axis=1)[:, 0] + params["bias"]
            active = np.tanh(top)
            pooled = np.zeros((len(group), FILTERS), np.float32)
            np.add.at(pooled, text, active / counts[text, None])
            error = _sigmoid(pooled @ params["weights"] + params["offset"]) - labels[group]
            error = (error / len(group)).astype(np.float32)
            back = (error[:, None] * params["weights"])[text] * (1 - active**2) / counts[text, None]
            grads = {"weights": pooled.T @ error, "offset": error.sum(keepdims=True), "bias": back.sum(axis=0), "taps": 1e-5 * params["taps"]}
            place = np.take_along_axis(at, won, axis=1)
            for k in range(WIDTH):
                np.add.at(grads["taps"][k], (data[place + k], np.arange(FILTERS)), back)
            for name, g in grads.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                scale = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                params[name] -= rate * mean[name] / (1 - 0.9**step) / scale
    return ByteNetwork(params["taps"], params["bias"], params["weights"], float(params["offset"][0]))


def score_texts(network: ByteNetwork, tables: list[np.ndarray], texts: Texts) -> np.ndarray:
    """Probability of label 1 for each text."""
    data, first, end, offsets = _chunks(texts)
    active = np.tanh(_largest(data, first, end, tables) + network.bias)
    pooled = np.add.reduceat(active, offsets[:-1], axis=0) / np.diff(offsets)[:, None]
    return _sigmoid(pooled @ network.weights + network.offset)


def train_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", texts_per_class: int = 1000
) -> ByteNetwork:
    """Fit on labelled texts.  Rows without a label or text are left out; of repeated labels the largest counts."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    order = F.xxhash64("id")
    chosen = known.where("label = 1").orderBy(order).limit(texts_per_class).union(known.where("label <> 1").orderBy(order).limit(texts_per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    rows = texts.join(F.broadcast(chosen), "id").orderBy("id").toArrow()
    column = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return fit_network(Texts.of(column), rows["label"].to_numpy() == 1)


def score_quality(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score`` from 0 to 1 for every text."""
    tables: list[np.ndarray] = []

    def compute(texts: Texts) -> dict:
        if not tables:
            tables.extend(_pair_tables(network.taps))
        return {"score": score_texts(network, tables, texts).astype(np.float64)}

    return map_texts(docs, compute, {"score": "double"}, id_col, text_col)
