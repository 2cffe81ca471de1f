"""Pack tokenised documents into fixed-length training sequences: concatenate and cut.

All documents form one stream of tokens, each followed by an end token.  The
first pass tokenises and saves the ids with their partition and sums the
tokens of each partition; the sums before a partition are its global offset.
The second pass cuts the stream at every multiple of ``length``.  A document
that crosses a cut becomes several pieces, so only the very last sequence can
need padding.

NULL text counts as empty: its document is one end token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.runtime import cut_lineage

KNOWN_WORDS = 500_000  # ids of so many words are remembered in a worker
ROWS_AT_ONCE = 256
WORD_END = "\x01"
# Letters of the Latin script, whose lower case never depends on their neighbours, then ASCII punctuation.
PLAIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0132-\u017F]+)([!-/:-@\[-`{-~]*)")


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Text to little-endian unsigned 32-bit ids, for a byte-level BPE with word ends that drops white space.

    Such a tokenizer splits at white space before anything else, so the ids of
    a text are those of its words in turn, and words seen before are looked up.
    New words made of letters, with or without ASCII punctuation after them,
    are merged together by tiktoken over the same merge ranks; the tokenizer
    itself encodes all others.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.ranks = self._merge_ranks(json.loads(tokenizer_json)["model"])

    def _merge_ranks(self, model: dict):
        """A tiktoken encoding over the merges, with ``WORD_END`` for the end of a word; its ids are ranks."""
        import tiktoken

        suffix, vocabulary, symbols = model["end_of_word_suffix"], model["vocab"], byte_symbols()

        def raw(token: str) -> bytes:
            ends = token.endswith(suffix)
            return bytes(symbols[c] for c in (token[: -len(suffix)] if ends else token)) + WORD_END.encode() * ends

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        tokens = [*symbols, *[c + suffix for c in symbols], *["".join(m) for m in merges]]
        ranks = {raw(t): i for i, t in enumerate(tokens)}
        self.ids = np.array([vocabulary[t] for t in tokens], "<u4")
        self.ends = np.array([t.endswith(suffix) for t in tokens])
        return tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})

    def _learn(self, words: list[str]) -> None:
        plain, pieces, counts, others = [], [], [], []
        for word in words:
            match = PLAIN_WORD.fullmatch(word)
            if match and match[1].isalpha():
                plain.append(word)
                pieces.append(match[1].lower() + WORD_END)
                counts.append(1 + bool(match[2]))
                if match[2]:
                    pieces.append(match[2] + WORD_END)
            else:
                others.append(word)
        ranks = np.array(self.ranks.encode_ordinary("".join(pieces)), np.int64)
        edges = np.concatenate([[0], np.flatnonzero(self.ends[ranks]) + 1])[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])] * 4
        ids = self.ids[ranks].tobytes()
        self.known.update(zip(plain, [ids[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist())]))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        missing = set(words).difference(self.known)
        if missing:
            if len(self.known) + len(missing) > KNOWN_WORDS:
                self.known.clear()
                missing = set(words)
            self._learn(list(missing))
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder in each worker, with the words it remembers, for all tasks over the same tokenizer."""
    return WordEncoder(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``ids`` as unsigned 16- or 32-bit numbers, and ``tokens``, the end token included."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [encode(text.as_py()) + end for text in part.column(1)]
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([_narrow(x) for x in ids], pa.binary()), counts], ["id", "ids", "tokens"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, ids binary, tokens bigint")


def _narrow(ids: bytes) -> bytes:
    """Two bytes an id if all fit, else four; the length tells which."""
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() if wide.max(initial=0) < 65536 else ids


def _wide(ids: bytes, tokens: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * tokens else "<u4").astype("<u4")


def pack(tokenized: DataFrame, length: int = 2048) -> DataFrame:
    """One row per piece: ``id``, ``start`` in its document, ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    ``tokenized`` comes from ``tokenize``.  Partition sums go through the
    driver: one number for each partition.
    """
    saved = cut_lineage(tokenized.withColumn("part", F.spark_partition_id()))
    offsets, total = {}, 0
    for part, tokens in sorted(map(tuple, saved.groupBy("part").agg(F.sum("tokens")).collect())):
        offsets[part], total = total, total + tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position: dict[int, int] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                pieces, row_of = [], []
                columns = zip(rows.column(1), rows.column(2).to_pylist(), rows.column(3).to_pylist())
                for row, (ids, tokens, part) in enumerate(columns):
                    at = position.setdefault(part, offsets[part])
                    wide = _wide(ids.as_py(), tokens)
                    edges = [at, *range(at - at % length + length, at + tokens, length), at + tokens]
                    for a, b in zip(edges, edges[1:]):
                        pieces.append((a - at, b - a, wide[a - at : b - at].tobytes(), tokens, a // length, a % length))
                        row_of.append(row)
                    position[part] = at + tokens
                arrays = [pa.array(x, t) for x, t in zip(zip(*pieces), PIECE_TYPES)]
                yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(row_of)), *arrays], ["id", *PIECE_COLUMNS])

    kinds = ["bigint", "bigint", "binary", "bigint", "bigint", "bigint"]
    schema = ", ".join([f"id {saved.schema['id'].dataType.simpleString()}", *[f"`{c}` {t}" for c, t in zip(PIECE_COLUMNS, kinds)]])
    return saved.mapInArrow(run, schema)


PIECE_COLUMNS = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
PIECE_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
