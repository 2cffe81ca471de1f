"""Language identification with bit-sliced Bloom filters of byte n-grams.

Every slot of the filter holds one bit per language.  An n-gram's languages
are the bits set in all of its slots, so one lookup answers for all languages
at once.  For a text the n-grams found are counted per language, the number
expected from false positives is taken off, and the largest share wins.

Training takes about ``texts_per_language`` labelled texts of each language,
chosen by a hash of id and text.  This is the only sample; every text is scored
whole.  Texts that are NULL or without a letter are ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.llm.text_arrays import LOWER, Texts, blocks, map_texts, mix, sums_by_text

GRAM = 5
SLOT_BITS = 20
HASHES = 2
UNKNOWN = "und"
LONG_TEXT = 200  # n-grams from which a text can be told to be in no known language
FOREIGN = 0.1  # such texts reach less than this part of the usual share of known n-grams
ASCII_LETTER = np.isin(LOWER[np.arange(256)], np.arange(97, 123))


@dataclass
class LanguageFilters:
    """``planes``: for each 64 languages, the language bits of every slot; ``fill``: share of slots set per language.

    ``usual`` is the share of known n-grams that all learned texts but one in a hundred reach.
    """

    languages: list[str]
    planes: list[np.ndarray]
    fill: np.ndarray
    usual: float = 0.0


def _slots(texts: Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """Filter slots of the n-gram that starts at each byte, and which n-grams end inside their text."""
    data = LOWER[texts.data].astype(np.uint64)
    h = np.zeros(len(data), np.uint64)
    for k in range(min(GRAM, len(data))):
        h[: len(data) - k] |= data[k:] << np.uint64(8 * k)
    inside = np.ones(len(data), bool)
    for k in range(1, GRAM):
        ends = texts.offsets[1:] - k
        inside[ends[ends >= texts.offsets[:-1]]] = False
    h = mix(h)
    return [(h >> np.uint64(SLOT_BITS * i)).astype(np.int64) & ((1 << SLOT_BITS) - 1) for i in range(HASHES)], inside


def train_filters(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", texts_per_language: int = 400
) -> LanguageFilters:
    """Filters from labelled texts; an n-gram enters a language's filter when two of its texts hold it."""
    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")]
    labelled = docs.select(*columns).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    planes = [np.zeros(1 << SLOT_BITS, np.uint64 if len(languages) > 8 else np.uint8) for _ in range(0, max(1, len(languages)), 64)]
    fill = np.zeros(len(languages))
    if not languages:
        return LanguageFilters(languages, planes, fill)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, texts_per_language / sizes[name])])
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(draw < share[F.col("lang")]).select("text", "lang").toArrow()
    for i, language in enumerate(languages):
        texts = sample.filter(pc.equal(sample["lang"], language))["text"]
        seen = np.zeros(1 << SLOT_BITS, np.uint8)
        for text in texts:
            slots, inside = _slots(Texts.of(pa.array([text.as_py()])))
            for s in slots:
                hit = np.unique(s[inside])
                seen[hit] = np.minimum(seen[hit] + 1, 2)
        member = seen >= min(2, max(1, len(texts)))
        fill[i] = member.mean()
        planes[i // 64][member] |= planes[0].dtype.type(1 << (i % 64))
    model = LanguageFilters(languages, planes, fill)
    learned = sample["text"].combine_chunks()
    shares = [predicted(model, Texts.of(learned.slice(start, stop - start)))["share"] for start, stop in blocks(learned)]
    model.usual = float(np.quantile(np.concatenate(shares), 0.01, method="lower")) if shares else 0.0
    return model


def _has_letter(texts: Texts) -> np.ndarray:
    found = sums_by_text(ASCII_LETTER[texts.data], texts.offsets) > 0
    for i in np.flatnonzero(~found):
        raw = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes()
        found[i] = any(c.isalpha() for c in raw.decode("utf-8", "replace"))
    return found


def predicted(model: LanguageFilters, texts: Texts) -> dict:
    """``lang_pred`` and ``score`` of each text in a block, its ``grams`` and the ``share`` of them that the language knows."""
    names = np.array([*model.languages, UNKNOWN], object)
    known = _has_letter(texts)
    if not model.languages:
        return {"lang_pred": np.full(len(texts), UNKNOWN, object), "score": np.zeros(len(texts))}
    slots, inside = _slots(texts)
    grams = sums_by_text(inside, texts.offsets)
    counts = np.zeros((len(texts), len(model.languages)))
    for p, plane in enumerate(model.planes):
        mask = plane[slots[0]]
        for s in slots[1:]:
            mask &= plane[s]
        mask[~inside] = 0
        for i in range(64 * p, min(64 * (p + 1), len(model.languages))):
            counts[:, i] = sums_by_text((mask >> mask.dtype.type(i % 64)) & mask.dtype.type(1), texts.offsets)
    wrong = model.fill**HASHES
    counts = np.maximum(0, counts - grams[:, None] * wrong) / np.maximum(1e-9, 1 - wrong)
    best, total = counts.argmax(axis=1), counts.sum(axis=1)
    share = counts.max(axis=1) / np.maximum(grams, 1)
    score = np.where(total > 0, counts.max(axis=1) / np.maximum(total, 1e-9), 1 / len(model.languages))
    return {"lang_pred": names[np.where(known, best, len(model.languages))], "score": np.where(known, score, 0.0), "grams": grams, "share": share}


def predict_language(docs: DataFrame, model: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and ``score``: the winner's share of all languages' corrected counts."""
    return map_texts(docs, lambda texts: predicted(model, texts), {"lang_pred": "string", "score": "double"}, id_col, text_col)


def keep_known_languages(docs: DataFrame, model: LanguageFilters, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language, with all their columns.

    Texts without a letter go, and long texts of which hardly an n-gram is known
    to any language.  Short texts with a letter stay.
    """
    columns = docs.columns
    renamed = docs.toDF(*[f"c{i}" for i in range(len(columns))])
    text = f"c{columns.index(text_col)}"

    def run(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column(text), "")
            for start, stop in blocks(texts):
                block = Texts.of(texts.slice(start, stop - start))
                # A model that learned no language cannot reject a text that has letters.
                keep = _has_letter(block)
                if model.languages:
                    found = predicted(model, block)
                    foreign = (found["grams"] >= LONG_TEXT) & (found["share"] < FOREIGN * model.usual)
                    keep = (found["lang_pred"] != UNKNOWN) & ~foreign
                yield batch.slice(start, stop - start).filter(pa.array(keep))

    return renamed.mapInArrow(run, renamed.schema).toDF(*columns)
