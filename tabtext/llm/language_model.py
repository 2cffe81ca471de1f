"""Language-model scores of texts, by word frequencies and by logistic context mixing.

``unigram`` part: the corpus is reduced to the count of every distinct token
(lower-cased words and one end per text).  At most ``frequent`` of the most
frequent tokens go to every task; all others are joined by a shuffle, so no
count is left out and no hot key is shuffled.

``mixing`` part: every bit of a text and of its end mark is predicted from the
bits before it in its byte and the one, two, three or more bytes before.  Each
of these hashed contexts has a counter, filled from all training texts.  The
number of counters grows with the cube root of the training tokens, and the
longest context with its logarithm.  The predictions are combined in the
logistic domain with weights chosen by the position in the byte (the gate),
fitted on all training texts.  Each text starts with these weights and refines
its own from its errors, all the way to its end.  The score is the log10
probability of all its bytes and its end.

A task that fills counters holds ``8 * orders * slots`` bytes of them: 13 MB
for a corpus of half a gigabyte, about 1 GB for one of 100 TB.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabtext.llm.text_arrays import ASCII_SPACE, Texts, blocks, map_texts
from tabtext.runtime import cut_lineage

SLOTS_PER_ROOT = 1300  # counters of one order per cube root of the training tokens
LEAST_SLOT_BITS = 12
BITS_PER_ORDER = 6  # each further byte of context comes with so many more bits of slots
STEPS = 10  # a stored prediction counts tenths in the logistic domain
PART = 1 << 18  # counters in one row
WINDOW, LONGEST_WINDOW = 256, 2048
RATE = 0.02
START_WEIGHT = 0.4
BLOCK = 1 << 18
END_BYTE = 255  # marks the end of a text; UTF-8 never uses it
END_TOKEN = 1  # stands for the end of a text; no word has this hash


def _ended(texts: Texts) -> Texts:
    """The same texts, each with its end mark."""
    return Texts(np.insert(texts.data, texts.offsets[1:], END_BYTE), texts.offsets + np.arange(len(texts.offsets)))


def _grams(texts: Texts, orders: int) -> np.ndarray:
    """Each byte and the ``orders`` bytes before it in its text, at most 7, as one number that sorts by the byte first."""
    grams = texts.data.astype(np.uint64)
    for order in range(1, orders + 1):
        before = np.zeros(len(grams), np.uint8)
        before[order:] = texts.data[:-order] + np.uint8(1) if order < len(grams) else 0
        for k in range(order):
            starts = texts.offsets[:-1] + k
            before[starts[starts < texts.offsets[1:]]] = 0
        grams = (grams << np.uint64(8)) | before
    return grams


def _split(grams: np.ndarray, orders: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The bytes of ``grams`` and, for each order, a hash of the bytes before them."""
    context, contexts = np.zeros(len(grams), np.uint32), []
    for order in range(1, orders + 1):
        before = ((grams >> np.uint64(8 * (orders - order))) & np.uint64(255)).astype(np.uint32)
        context = (context + before) * np.uint32(0x2C1B3C6D) + np.uint32(order)
        contexts.append(context ^ (context >> np.uint32(15)))
    return (grams >> np.uint64(8 * orders)).astype(np.uint8), contexts


def _slot(context: np.ndarray, node: np.ndarray, slot_bits: int) -> np.ndarray:
    return ((context + node * np.uint32(0x9E3779B1)) >> np.uint32(32 - slot_bits)).astype(np.int64)


def _bits(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight bits of every byte: the bits before it, as a tree node, and the bit."""
    wide = data.astype(np.uint32) | np.uint32(256)
    for shift in range(7, -1, -1):
        yield wide >> np.uint32(shift + 1), (wide >> np.uint32(shift)) & np.uint32(1)


def _count(texts: Texts, counters: np.ndarray, slot_bits: int) -> None:
    grams, times = np.unique(_grams(texts, len(counters)), return_counts=True)
    data, contexts = _split(grams, len(counters))
    times = times.astype(np.uint32)
    for node, bit in _bits(data):
        for order, context in enumerate(contexts):
            np.add.at(counters[order], 2 * _slot(context, node, slot_bits) + bit.astype(np.int64), times)


@dataclass
class MixingModel:
    """``tables``: for every order and slot, how likely a 1 is, in steps; ``gate``: weights for every order and node."""

    tables: np.ndarray
    gate: np.ndarray

    def hint(self, order: int, context: np.ndarray, node: np.ndarray) -> np.ndarray:
        """An order's predictions in the logistic domain, in steps."""
        table = self.tables[order]
        return table.take(_slot(context, node, len(table).bit_length() - 1)).astype(np.float32)


def model_size(tokens: int) -> tuple[int, int]:
    """Orders and slot bits for a corpus of so many tokens."""
    slot_bits = max(LEAST_SLOT_BITS, int(np.ceil(np.log2(SLOTS_PER_ROOT * max(1, tokens) ** (1 / 3)))))
    return max(2, round(slot_bits / BITS_PER_ORDER)), slot_bits


def fill_tables(texts: DataFrame, orders: int, slot_bits: int) -> np.ndarray:
    """The tables of a ``MixingModel``, from counts of zeros and ones over all rows of ``texts`` (text).

    Each task sends its counters once, in parts whose zeros compress away.
    Groups of tasks are summed first, about as many as the square root of the
    tasks, so no task reads the counters of all others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((orders, 2 << slot_bits), np.uint32)
        for batch in batches:
            for start, stop in blocks(batch.column(0), BLOCK):
                _count(_ended(Texts.of(batch.column(0).slice(start, stop - start))), counters, slot_bits)
        flat = counters.reshape(-1)
        for i in range(0, len(flat), PART):
            part = flat[i : i + PART]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i // PART]), pa.array([part.astype(np.uint64).tobytes()], pa.binary())], ["part", "counts"])

    def sums(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[part] = found.get(part, 0) + np.frombuffer(counts.as_py(), np.uint64)
        return found

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, counts in sums(batches).items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([counts.tobytes()], pa.binary())], ["part", "counts"])

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, counts in sums(batches).items():
            zeros, ones = counts.reshape(-1, 2).T
            steps = np.clip(np.round(STEPS * (np.log(ones + 0.4) - np.log(zeros + 0.4))), -127, 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([steps.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part bigint, counts binary"
    groups = int(np.ceil(np.sqrt(texts.rdd.getNumPartitions())))
    counted = texts.mapInArrow(count, schema).withColumn("tasks", F.spark_partition_id() % groups)
    summed = counted.repartition("part", "tasks").select("part", "counts").mapInArrow(total, schema)
    flat = np.zeros(orders << slot_bits, np.int8)
    for row in summed.repartition("part").mapInArrow(predictions, schema).toLocalIterator():
        start = row["part"] * PART // 2
        flat[start : start + len(row["counts"])] = np.frombuffer(row["counts"], np.int8)
    return flat.reshape(orders, -1)


def fit_gate(texts: DataFrame, model: MixingModel) -> np.ndarray:
    """One Newton step of the gate's weights, from sums over every bit of all rows of ``texts`` (text).

    Equal bytes after equal contexts are counted and computed once.  They are
    sorted by the byte, so that those with the same node lie together and are
    summed as one run.
    """
    orders = len(model.tables)
    pairs = [(i, j) for i in range(orders) for j in range(i, orders)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((orders + len(pairs), 256))
        for batch in batches:
            for start, stop in blocks(batch.column(0), BLOCK):
                part = _ended(Texts.of(batch.column(0).slice(start, stop - start)))
                grams, times = np.unique(_grams(part, orders), return_counts=True)
                data, contexts = _split(grams, orders)
                runs = np.flatnonzero(np.diff(data, prepend=data[:1] ^ 1))
                for node, bit in _bits(data):
                    hints = [model.hint(k, c, node) for k, c in enumerate(contexts)]
                    mixed = sum(model.gate[k].take(node) * h for k, h in enumerate(hints))
                    chance = 1 / (1 + np.exp(-np.clip(mixed, -15, 15)))
                    error, spread = times * (bit - chance), times * chance * (1 - chance)
                    spreads = [spread * hint for hint in hints]
                    terms = [error * hint for hint in hints] + [spreads[i] * hints[j] for i, j in pairs]
                    for k, term in enumerate(terms):
                        sums[k] += np.bincount(node[runs], np.add.reduceat(term, runs), 256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.reshape(-1))], ["place", "total"])

    sums = np.zeros((orders + len(pairs), 256))
    for row in texts.mapInArrow(add, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums.reshape(-1)[row["place"]] = row["total"]
    curve = np.zeros((256, orders, orders))
    for k, (i, j) in enumerate(pairs, orders):
        curve[:, i, j] = curve[:, j, i] = sums[k]
    step = np.linalg.solve(curve + STEPS**2 * np.eye(orders), sums[:orders].T[:, :, None])[:, :, 0]
    return (model.gate + np.clip(step.T, -1 / STEPS, 1 / STEPS)).astype(np.float32)


def _predict(texts: Texts, model: MixingModel) -> np.ndarray:
    """Natural log probability of each text, whose own weights follow its errors.

    What the tables and the gate say of a byte depends on the bytes before it
    alone, so it is looked up once for all places where they are equal.
    """
    orders = len(model.tables)
    grams, places = np.unique(_grams(texts, orders), return_inverse=True)
    data, contexts = _split(grams, orders)
    # For every bit of each gram, the hints and, last, their mix: negative where they are right.
    hints = np.zeros((orders + 1, len(grams), 8), np.float32)
    for i, (node, bit) in enumerate(_bits(data)):
        sign = np.float32(1) - np.float32(2) * bit.astype(np.float32)
        for k, context in enumerate(contexts):
            hint = model.hint(k, context, node) * sign
            hints[k, :, i] = hint
            hints[orders, :, i] += model.gate[k].take(node) * hint
    out = np.zeros(len(texts))
    for text, (at, end) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
        own = np.append(np.zeros(orders, np.float32), np.float32(1))  # what the text has added to the gate's weights
        width = WINDOW
        while at < end:
            local = hints.take(places[at : min(end, at + width)], axis=1).reshape(orders + 1, -1)
            odds = np.exp(np.minimum(np.maximum(own @ local, -15), 15))
            whole = 1 + odds
            # One logarithm for four factors, whose product cannot overflow.
            out[text] -= np.log(whole.reshape(4, -1).prod(axis=0)).sum(dtype=np.float64)
            added = own[:orders] - local[:orders] @ (odds / whole) * (RATE / STEPS**2 / local.shape[1] ** 0.5)
            own[:orders] = np.minimum(np.maximum(added, -0.5 / STEPS), 0.5 / STEPS)
            at, width = at + width, min(2 * width, LONGEST_WINDOW)
    return out


def train_mixing(texts: DataFrame, tokens: int) -> MixingModel:
    """A model of all rows of ``texts`` (text), which hold ``tokens`` tokens."""
    tables = fill_tables(texts, *model_size(tokens))
    model = MixingModel(tables, np.full((len(tables), 256), START_WEIGHT / STEPS, np.float32))
    model.gate = fit_gate(texts, model)
    return model


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text's end last, and their offsets."""
    words = texts.words(ASCII_SPACE)
    return np.insert(words.hashes.view(np.int64), words.offsets[1:], END_TOKEN), words.offsets + np.arange(len(words.offsets))


def token_counts(texts: DataFrame) -> DataFrame:
    """(token, count) over all rows of ``texts`` (text); each task sums its own tokens first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_tokens(Texts.of(batch.column(0).slice(a, b - a)))[0] for a, b in blocks(batch.column(0))]
            if found:
                tokens, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts)], ["token", "count"])

    return texts.mapInArrow(count, "token bigint, count bigint").groupBy("token").agg(F.sum("count").alias("count"))


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counts`` from some frequency upwards, at most ``limit``."""
    octave = F.floor(8 * F.log2("count"))  # eight steps from one power of two to the next
    left, least = limit, None
    for step, rows in sorted(counts.groupBy(octave.alias("step")).count().collect(), reverse=True):
        left -= rows
        if left < 0:
            break
        least = step
    return counts.where(octave >= least) if least is not None else counts.limit(0)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", frequent: int = 300_000) -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` says which rows to learn from.  ``base_score`` is the smoothed
    unigram log10 probability, ``score`` that of the mixing model.  NULL text
    counts as empty.  Without training texts every bit is a coin toss.
    """
    learned = docs.where(training).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = cut_lineage(token_counts(learned))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts, frequent).toArrow()
    order = np.argsort(top["token"].to_numpy())
    tokens, seen = top["token"].to_numpy()[order], top["count"].to_numpy()[order]
    model = train_mixing(learned, total)

    def compute(texts: Texts) -> dict:
        found, offsets = _tokens(texts)
        place = np.minimum(np.searchsorted(tokens, found), max(0, len(tokens) - 1))
        known = tokens[place] == found if len(tokens) else np.zeros(len(found), bool)
        logs = np.zeros(len(found))
        logs[known] = np.log10(seen[place[known]] + 0.5)
        text = np.repeat(np.arange(len(texts)), np.diff(offsets))
        rare = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(np.bincount(text[~known], minlength=len(texts)))]), found[~known])
        score = np.concatenate([_predict(part, model) for part in _parts(_ended(texts))])
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.bincount(text[known], minlength=len(texts)),
            "logs": np.bincount(text, logs, len(texts)),
            "score": score / np.log(10),
            "rare": rare.cast(pa.list_(pa.int64())),
        }

    columns = {"n_tokens": "bigint", "n_known": "bigint", "logs": "double", "score": "double", "rare": "array<bigint>"}
    scored = cut_lineage(map_texts(docs, compute, columns, id_col, text_col).withColumnRenamed(id_col, "id").withColumn("row", F.monotonically_increasing_id()))
    others = scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    sums = others.groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + F.lit(0.5))).alias("more_logs")
    )
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(sums, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
        "score",
    )


def _parts(texts: Texts) -> Iterator[Texts]:
    """The same texts in smaller blocks, which stay in the processor's cache."""
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(texts.offsets, texts.offsets[start] + BLOCK, side="right")) - 1)
        stop = min(stop, len(texts))
        a, b = texts.offsets[start], texts.offsets[stop]
        yield Texts(texts.data[a:b], texts.offsets[start : stop + 1] - a)
        start = stop
