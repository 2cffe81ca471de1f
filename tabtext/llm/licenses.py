"""Licence detection with a positional index of rare words.

``NOTICES`` are short licence templates, each with a mandatory key phrase.  An
index lists, for every template word, its templates and positions.  Document
frequencies of these words over the whole table give their IDF.  In a document
the ``RARE_WORDS`` words of highest IDF of each template are looked up, so
several licences in one text do not compete; each posting proposes a place
where its template would start, and places that enough words agree on are
candidates.  A candidate counts if the key phrase stands where the template
has it.

``NAMES`` are licence names.  They are found by the same index, with the rarest
word as anchor and all words as key phrase, at every place where they stand.

Words are lower-cased (A-Z) runs of ASCII letters, digits and all characters
outside ASCII.  NULL text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.llm.text_arrays import Texts, Words, blocks, map_texts, word_hash

RARE_WORDS = 16
LEAST_SHARE = 0.6  # of a template's looked-up words that must agree on its place
SLACK = 2  # words by which a key phrase may be off its place

NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# label: (wording of the notice, mandatory key phrase)
NOTICES = {
    "mit-notice": ("released under the mit license", "mit license"),
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "hereby granted free of charge",
    ),
    "apache-2.0-notice": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "gpl-3.0-notice": ("this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    "gpl-grant": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "gnu general public license",
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "source and binary forms",
    ),
    "lgpl-grant": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license",
        "gnu lesser general public license",
    ),
    "agpl-grant": (
        "you can redistribute it and or modify it under the terms of the gnu affero general public license",
        "gnu affero general public license",
    ),
    "mpl-2.0-notice": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license v 2 0",
    ),
    "epl-notice": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
        "eclipse public license",
    ),
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "with or without fee is hereby granted",
    ),
    "zlib-terms": (
        "in no event will the authors be held liable for any damages arising from the use of this software",
        "in no event will the authors be held liable",
    ),
    "apache-2.0-terms": (
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
        "software distributed under the license",
    ),
    "unlicense": ("this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    "cc0-waiver": (
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
        "waived all copyright and related or neighboring rights",
    ),
    "cc-by-nc-4.0-notice": ("licensed under cc by nc 4 0", "cc by nc 4 0"),
    "cc-by-4.0-notice": ("licensed under cc by 4 0", "cc by 4 0"),
}

SEPARATOR = np.ones(256, bool)
SEPARATOR[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Template:
    label: str
    words: np.ndarray
    key: np.ndarray
    key_at: int


def _hashes(text: str) -> np.ndarray:
    return np.array([word_hash(w) for w in text.split()], np.uint64)


def _find(words: np.ndarray, part: np.ndarray) -> int:
    return next(i for i in range(len(words)) if np.array_equal(words[i : i + len(part)], part))


def compile_templates(notices: dict[str, tuple[str, str]] = NOTICES) -> list[Template]:
    out = []
    for label, (text, phrase) in notices.items():
        words, key = _hashes(text), _hashes(phrase)
        out.append(Template(label, words, key, _find(words, key)))
    return out


def _lookup(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of vocabulary words and their index in the sorted vocabulary."""
    maybe = np.zeros(1 << 16, bool)
    maybe[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
    at = np.flatnonzero(maybe[(hashes >> np.uint64(48)).astype(np.int64)])
    index = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
    same = vocabulary[index] == hashes[at]
    return at[same], index[same]


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray, text_col: str = "text") -> tuple[np.ndarray, int]:
    """Number of documents that hold each vocabulary word, and of all documents.

    Each task sends one sum per word, so the driver gets at most a small table.
    """
    source = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches):
        total, rows = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            for start, stop in blocks(batch.column(0)):
                words = Texts.of(batch.column(0).slice(start, stop - start)).words(SEPARATOR)
                at, index = _lookup(words.hashes, vocabulary)
                text = np.searchsorted(words.offsets, at, side="right") - 1
                seen = np.unique(text * len(vocabulary) + index) % len(vocabulary)
                total[:-1] += np.bincount(seen, minlength=len(vocabulary))
                rows += stop - start
        total[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "documents"])

    sums = source.mapInArrow(count, "word bigint, documents bigint").groupBy("word").agg(F.sum("documents").alias("documents"))
    out = np.zeros(len(vocabulary) + 1, np.int64)
    for row in sums.collect():
        out[row["word"]] = row["documents"]
    return out[:-1], int(out[-1])


def _phrase_places(words: Words, phrase: np.ndarray, anchor: int) -> np.ndarray:
    """Every place where the phrase's words stand one after another in one text."""
    at = np.flatnonzero(words.hashes == phrase[anchor]) - anchor
    at = at[(at >= 0) & (at + len(phrase) <= len(words.hashes))]
    for k, word in enumerate(phrase):
        at = at[words.hashes[at + k] == word]
    text = np.searchsorted(words.offsets, at, side="right")
    return at[at + len(phrase) <= words.offsets[text]] if len(at) else at


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, tuple[str, str]] = NOTICES, names: dict[str, str] = NAMES
) -> DataFrame:
    """One row per document.

    ``n_words``; ``n_base``: places of licence names; ``first_word`` and
    ``last_word``: their smallest and largest start, NULL without any;
    ``base_labels``: labels of the names; ``labels``: those and the notices
    found; ``score``: 1 for a name, else the matched share of the best notice.
    """
    templates = compile_templates(notices)
    phrases = {label: _hashes(text) for label, text in names.items()}
    vocabulary = np.unique(np.concatenate([*[t.words for t in templates], *phrases.values()]))
    frequency, total = document_frequencies(docs, vocabulary, text_col)
    idf = np.log((total + 1) / (frequency + 1))

    def rarest(phrase: np.ndarray) -> int:
        return int(np.argmax(idf[np.searchsorted(vocabulary, phrase)]))

    anchors = {label: rarest(p) for label, p in phrases.items()}
    key_anchors = [rarest(t.key) for t in templates]
    postings: list[list[tuple[int, int]]] = [[] for _ in vocabulary]
    for number, template in enumerate(templates):
        for place, word in enumerate(np.searchsorted(vocabulary, template.words)):
            postings[word].append((number, place))
    # Rank of each word: the rarest first, ties by hash.
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(-idf, kind="stable")] = np.arange(len(vocabulary))
    template_words = [np.searchsorted(vocabulary, t.words) for t in templates]
    rarest_first = [w[np.argsort(rank[w])] for w in map(np.unique, template_words)]

    def notice_shares(words: Words, text: int, at: np.ndarray, index: np.ndarray, keys: list[np.ndarray]) -> dict[str, float]:
        present = np.bincount(index, minlength=len(vocabulary)) > 0
        rare = np.zeros((len(templates), len(vocabulary)), bool)
        for number, own in enumerate(rarest_first):
            if len(keys[number]):
                rare[number, own[present[own]][:RARE_WORDS]] = True
        looked_up = rare.any(axis=0)[index]
        votes: dict[tuple[int, int], int] = {}
        for place, word in zip(at[looked_up].tolist(), index[looked_up].tolist()):
            for number, offset in postings[word]:
                if rare[number, word]:
                    votes[number, place - offset] = votes.get((number, place - offset), 0) + 1
        found: dict[str, float] = {}
        rare_of = [int(rare[number, own].sum()) for number, own in enumerate(template_words)]
        for (number, start), count in votes.items():
            template = templates[number]
            if count < max(2, LEAST_SHARE * rare_of[number]):
                continue
            near = np.abs(keys[number] - start - template.key_at) <= SLACK
            if (near & (keys[number] >= words.offsets[text]) & (keys[number] < words.offsets[text + 1])).any():
                found[template.label] = max(found.get(template.label, 0.0), min(1.0, count / rare_of[number]))
        return found

    def compute(texts: Texts) -> dict:
        words, n = texts.words(SEPARATOR), len(texts)
        count, first, last = np.zeros(n, np.int64), np.full(n, -1), np.full(n, -1)
        base: list[set[str]] = [set() for _ in range(n)]
        for label, phrase in phrases.items():
            places = _phrase_places(words, phrase, anchors[label])
            text = np.searchsorted(words.offsets, places, side="right") - 1
            for i, place in zip(text.tolist(), (places - words.offsets[text]).tolist()):
                count[i] += 1
                first[i] = place if first[i] < 0 else min(first[i], place)
                last[i] = max(last[i], place)
                base[i].add(label)
        keys = [_phrase_places(words, t.key, a) for t, a in zip(templates, key_anchors)]
        shares: list[dict[str, float]] = [{} for _ in range(n)]
        with_key = np.unique(np.searchsorted(words.offsets, np.concatenate(keys), side="right") - 1) if keys else []
        for i in with_key:
            a, b = words.offsets[i], words.offsets[i + 1]
            at, index = _lookup(words.hashes[a:b], vocabulary)
            shares[i] = notice_shares(words, i, at + a, index, keys)
        return {
            "n_words": words.counts(),
            "n_base": count,
            "first_word": [int(x) if x >= 0 else None for x in first],
            "last_word": [int(x) if x >= 0 else None for x in last],
            "base_labels": [",".join(sorted(x)) for x in base],
            "labels": [",".join(sorted(x | set(y))) for x, y in zip(base, shares)],
            "score": [1.0 if x else max(y.values(), default=0.0) for x, y in zip(base, shares)],
        }

    columns = {"n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint"}
    columns |= {"base_labels": "string", "labels": "string", "score": "double"}
    return map_texts(docs, compute, columns, id_col, text_col)
