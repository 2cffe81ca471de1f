"""Byte-level BPE encoding and decoding by batched merge rounds.

A tokenizer file of this kind splits a text into words by character classes
and merges the bytes of each word by rank.  Here the words of a block of texts
are found with array operations.  Those not seen before go into one flat array
of symbols; a round looks up all neighbouring pairs by binary search among the
sorted merges and joins, in every word, all pairs of its lowest rank.  Within a
block, words are told apart by 64-bit hashes.

Words are also cut between two bytes that no token holds next to each other.
No merge crosses such a place, so very long words need few rounds.

NULL and empty texts have no ids.  Ids are little-endian unsigned 32-bit
numbers.  Decoding gives the same text back; bytes that are not UTF-8 become
U+FFFD.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tabtext.llm.packing import byte_symbols
from tabtext.llm.text_arrays import Texts, map_texts, range_hashes

KNOWN_BYTES = 128 << 20  # remembered in a worker: words with their ids
WORD_BYTES = 150  # held for a word beside its text
SPACE = 4  # class of white space; 1 to 3 are letters, numbers and others
NEVER = np.iinfo(np.int64).max


class BytePairCoder:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        model, splitter = settings["model"], settings["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        if not plain or settings["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges"):
            raise ValueError("not a byte-level BPE without normalisation")
        self.split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.classes = np.zeros(0x110000, np.uint8)

        symbols, vocabulary = byte_symbols(), model["vocab"]
        surface = {i: bytes(symbols[c] for c in token) for token, i in vocabulary.items()}
        self.byte_ids = np.zeros(256, np.int64)
        self.byte_ids[list(symbols.values())] = [vocabulary[c] for c in symbols]
        self._read_merges([m.split(" ") if isinstance(m, str) else m for m in model["merges"]], vocabulary)
        self.inside = np.zeros((256, 256), bool)
        for token in surface.values():
            pair = np.frombuffer(token, np.uint8)
            self.inside[pair[:-1], pair[1:]] = True

        self.known: dict[bytes, bytes] = {}
        self.held = 0
        self.special = {t["content"].encode(): np.array([t["id"]], "<u4").tobytes() for t in settings["added_tokens"]}
        surface |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
        tokens = [surface.get(i, b"") for i in range(max(surface) + 1)]
        self.token_bytes, self.token_lengths = np.frombuffer(b"".join(tokens), np.uint8), np.array(list(map(len, tokens)))
        longest_first = sorted(self.special, key=len, reverse=True)
        self.find_special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)").finditer

    def _read_merges(self, merges: list[list[str]], vocabulary: dict[str, int]) -> None:
        left, right, joined = (np.array([vocabulary[t] for t in side], np.int64) for side in zip(*[(a, b, a + b) for a, b in merges]))
        made = np.full(max(vocabulary.values()) + 1, -1)
        made[joined] = np.arange(len(merges))
        if len(np.unique(joined)) < len(merges) or (np.maximum(made[left], made[right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge comes before its parts are made")  # rounds would not keep the order of ranks
        self.size = len(made)
        keys = left * self.size + right
        self.ranks = np.argsort(keys)
        self.keys, self.joined = keys[self.ranks], joined

    def _class_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, space or other, as the tokenizer itself sees each character."""
        found = self.classes[points]
        if not found.all():
            for point in np.unique(points[found == 0]).tolist():
                alike = [len(self.split(sample + chr(point))) == 1 for sample in "a1!"]
                self.classes[point] = alike.index(True) + 1 if any(alike) else SPACE
            found = self.classes[points]
        return found

    def word_starts(self, texts: Texts) -> np.ndarray:
        """Byte positions at which words start."""
        data, raw = texts.data, texts.data.tobytes()
        special = [m.span() for m in self.find_special(raw)]
        if special:  # one that two texts make together is none
            special = [(a, b) for a, b in special if np.searchsorted(texts.offsets, a, "right") == np.searchsorted(texts.offsets, b, "left")]
        places = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        n = len(points)
        edge = np.zeros(len(data) + 1, bool)  # a text or special token starts or ends here
        edge[texts.offsets] = True
        edge[[p for span in special for p in span]] = True
        first = edge[places]
        last = np.append(first[1:], True)

        kind, blank = self._class_of(points), points == 0x20
        space = kind == SPACE
        start, after_blank = first.copy(), np.zeros(n, bool)
        start[1:] |= kind[1:] != kind[:-1]
        after_blank[1:] = blank[:-1] & ~first[1:]
        start &= ~after_blank | space  # a blank belongs to the word after it
        start[:-1] |= space[:-1] & ~space[1:] & ~last[:-1]  # and leaves the run of spaces before it

        # After an apostrophe s, t, m, d, re, ve and ll end a word.
        at = np.flatnonzero((points == 0x27) & start)
        follows, new = np.append(points, [0, 0]), np.append(first, [True, True])
        one, two = follows[at + 1], follows[at + 2]
        pair = (np.isin(one, [0x72, 0x76]) & (two == 0x65)) | ((one == 0x6C) & (two == 0x6C))
        length = np.where(np.isin(one, [0x73, 0x74, 0x6D, 0x64]), 1, np.where(pair & ~new[at + 2], 2, 0))
        short = (length > 0) & ~new[at + 1]
        at, length = at[short], length[short]
        start[at + 1] = False
        ends = at + 1 + length
        start[ends[ends < n]] = True

        starts = np.zeros(len(data), bool)
        starts[places[start]] = True
        starts[1:] |= ~self.inside[data[:-1], data[1:]]
        for a, b in special:
            starts[a + 1 : b] = False
        return np.flatnonzero(starts)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, merged in rounds over all words at once."""
        lengths = np.array([len(w) for w in words])
        ids, word = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.repeat(np.arange(len(words)), lengths)
        done_ids, done_words = [], []
        while len(ids):
            pairs = np.where(word[:-1] == word[1:], ids[:-1] * self.size + ids[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            rank = np.append(np.where(self.keys[at] == pairs, self.ranks[at], NEVER), NEVER)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(word))))
            finished = lowest == NEVER
            done_ids.append(ids[finished])
            done_words.append(word[finished])
            ids, word, rank, lowest = (x[~finished] for x in (ids, word, rank, lowest))
            joins = np.flatnonzero(rank == lowest)
            # Of overlapping pairs, as in "aaa", every second one joins.
            run = np.maximum.accumulate(np.where(np.diff(joins, prepend=-2) > 1, np.arange(len(joins)), 0))
            joins = joins[(np.arange(len(joins)) - run) % 2 == 0]
            ids[joins] = self.joined[rank[joins]]
            ids, word = np.delete(ids, joins + 1), np.delete(word, joins + 1)
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        raw = ids[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(word, minlength=len(words)) * 4).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        missing = set(words).difference(self.known)
        if missing:
            if self.held > KNOWN_BYTES:
                self.known.clear()
                self.held, missing = 0, set(words)
            new = list(missing)
            self.held += sum(map(len, new)) + WORD_BYTES * len(new)
            self.known.update(zip(new, self.merge(new)))
            self.known.update(self.special)
        return [self.known[w] for w in words]

    def encode(self, texts: Texts) -> list[bytes]:
        """Ids of each text."""
        if not len(texts.data):
            return [b""] * len(texts)
        raw, starts = texts.data.tobytes(), self.word_starts(texts)
        ends = np.append(starts[1:], len(raw))
        _, first, word = np.unique(range_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        ids = self._ids_of([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        found, edges = _gather(np.frombuffer(b"".join(ids), "<u4"), np.array([len(x) // 4 for x in ids]), word)
        cuts = edges[np.searchsorted(starts, texts.offsets)].tolist()
        return [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: bytes) -> str:
        """Text of the ids."""
        return _gather(self.token_bytes, self.token_lengths, np.frombuffer(ids, "<u4"))[0].tobytes().decode("utf-8", "replace")


def _gather(parts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts, which lie one after the other, in another order, and where each starts there (with the end)."""
    sizes = lengths[order]
    edges = np.append(0, np.cumsum(sizes))
    shift = (np.cumsum(lengths) - lengths)[order] - edges[:-1]
    return parts[np.repeat(shift, sizes) + np.arange(edges[-1])], edges


@lru_cache(maxsize=1)
def coder(tokenizer_json: str) -> BytePairCoder:
    """One coder in each worker, with the words it remembers, for all tasks over the same tokenizer."""
    return BytePairCoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Id, ``n_tokens`` and ``ids`` (binary) of every text; with ``decoded`` also the text that follows from the ids.

    Decoding in the same pass needs no second Python worker.
    """
    columns = {"n_tokens": "bigint", "ids": "binary"} | ({"decoded": "string"} if decoded else {})

    def compute(texts: Texts) -> dict:
        ids = coder(tokenizer_json).encode(texts)
        found = {"n_tokens": [len(x) // 4 for x in ids], "ids": ids}
        return found | ({"decoded": [coder(tokenizer_json).decode(x) for x in ids]} if decoded else {})

    return map_texts(docs, compute, columns, id_col, text_col)


def decode_ids(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Replace the column of ids by their text; NULL stays NULL."""
    others = [c for c in encoded.columns if c not in (ids_col, text_col)]
    source = encoded.select(ids_col, *others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else coder(tokenizer_json).decode(x) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[1:]], [text_col, *others])

    return source.mapInArrow(run, StructType([StructField(text_col, StringType()), *source.schema.fields[1:]]))
