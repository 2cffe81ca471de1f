"""SentencePiece BPE encoding and decoding by backtracking over longest matches.

A text is cut before every run of spaces, which no piece crosses.  Inside a
cut, an Aho-Corasick automaton gives the longest piece at each place.  A piece
is accepted if re-merging it with the piece before leaves both as they are;
then the whole sequence is what the merges would make.  If no piece fits, the
place is marked as failed in a bit field and the last piece is taken back.

Characters outside the vocabulary become byte pieces.  NULL and empty texts
have no ids.  Decoding joins the pieces and drops the space that encoding puts
in front.
"""

from __future__ import annotations

import hashlib
import heapq
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.llm.text_arrays import Texts, map_texts

SPACE = "▁"
KNOWN_CUTS = 500_000  # encoded cuts remembered in a worker
KNOWN_PAIRS = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Mergeable pieces with id and score, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]


def read_vocabulary(model_path: str) -> Vocabulary:
    """Pieces of a SentencePiece BPE model file with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    plain, byte_ids = {}, {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            plain[model.id_to_piece(i)] = (i, model.get_score(i))
    return Vocabulary(plain, [byte_ids[b] for b in range(256)])


class PieceCoder:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.pieces, self.byte_ids = vocabulary.pieces, vocabulary.byte_ids
        self.surface = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()}
        self.surface |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.pieces), default=1)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.cuts: dict[str, tuple[str, int, bytes]] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by score, best first and leftmost among equals, until no pair is a piece."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                both = parts[left] + parts[after[left]]
                if both in self.pieces:
                    heapq.heappush(queue, (-self.pieces[both][1], left, after[left], both))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, left, right, both = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != both or after[left] != right:
                continue
            parts[left], parts[right] = both, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p is not None]

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart when their characters are merged anew."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return known

    def _matches(self, text: str) -> list[list[str]]:
        """The pieces that start at each character, shortest first."""
        found: list[list[str]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            found[end - len(piece) + 1].append(piece)
        return found

    def backtrack(self, text: str) -> list[str]:
        """The merged pieces of a text whose characters are all in the vocabulary."""
        if text in self.pieces and len(text) == 1:
            return [text]
        starts = self._matches(text)
        open_at = bytearray(b"\1") * (len(text) + 1)  # 0: no valid sequence goes on from here
        pieces: list[str] = []
        choices: list[int] = []  # how many of the matches at each accepted piece are left to try
        at, left = 0, len(starts[0]) if text else 0
        while at < len(text):
            while left:
                left -= 1
                piece = starts[at][left]
                if open_at[at + len(piece)] and (not pieces or self.fits(pieces[-1], piece)):
                    pieces.append(piece)
                    choices.append(left)
                    at += len(piece)
                    left = len(starts[at]) if at < len(text) else 0
                    break
            else:
                open_at[at] = 0
                left = choices.pop()
                at -= len(pieces.pop())
        return pieces

    def encode_cut(self, cut: str) -> list[int]:
        """Ids of a run of spaces with the word that follows it."""
        word = cut.lstrip(SPACE)
        spaces = len(cut) - len(word)
        if spaces > 1:
            # Merges with letters come before merges of spaces, so only the last space can join the word.
            tail = self._encode_known(SPACE + word)
            joined = tail[0] != self.pieces[SPACE][0]
            run = [self.pieces[p][0] for p in self.merge(SPACE * (spaces - joined))]
            return run + (tail if joined else tail[1:])
        return self._encode_known(cut)

    def _encode_known(self, text: str) -> list[int]:
        ids: list[int] = []
        run = ""
        for char in text:
            if char in self.pieces:
                run += char
                continue
            ids += [self.pieces[p][0] for p in self.backtrack(run)]
            ids += [self.byte_ids[b] for b in char.encode()]
            run = ""
        return ids + [self.pieces[p][0] for p in self.backtrack(run)]

    def cuts_of(self, text: str) -> list[str]:
        """The text with its leading space, cut before every run of spaces."""
        if not text:
            return []
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return words
        cuts, spaces = [], 0
        for i, word in enumerate(words):
            if word or i == len(words) - 1:
                cuts.append(" " * spaces + word)
                spaces = 0
            else:
                spaces += 1
        return cuts

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return [i for cut in self.cuts_of(text) for i in self.encode_cut(SPACE + cut.replace(" ", SPACE))]

    def decode(self, ids: list[int]) -> str:
        """Text of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(self.surface[i] for i in ids).decode("utf-8", "replace")[1:]

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the comma-joined ids, SHA-256 of the decoded text."""
        cuts = self.cuts_of(text)
        known = self.cuts
        if len(known) > KNOWN_CUTS:
            known.clear()
        for cut in cuts:
            if cut not in known:
                ids = self.encode_cut(SPACE + cut.replace(" ", SPACE))
                known[cut] = ",".join(map(str, ids)), len(ids), b"".join([self.surface[i] for i in ids])
        found = [known[c] for c in cuts]
        decoded = b"".join([f[2] for f in found]).decode("utf-8", "replace")[1:]
        ids = ",".join([f[0] for f in found])
        return sum([f[1] for f in found]), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


_coders: dict[int, PieceCoder] = {}


def _coder(vocabulary: Vocabulary) -> PieceCoder:
    """One coder in each worker, with what it remembers, for all tasks over the same vocabulary."""
    key = hash(frozenset(vocabulary.pieces.items()))
    if key not in _coders:
        _coders.clear()
        _coders[key] = PieceCoder(vocabulary)
    return _coders[key]


def _each_text(texts: Texts):
    raw = texts.data.tobytes()
    for a, b in zip(texts.offsets, texts.offsets[1:]):
        yield raw[a:b].decode()


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``ids`` (array of int) of every text."""
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches):
        for frame in batches:
            frame["ids"] = [_coder(vocabulary).encode(t) for t in frame.pop("text")]
            yield frame

    return source.mapInPandas(run, f"id {source.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def piece_digests(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every text, encoded and decoded in one pass."""

    def compute(texts: Texts) -> dict:
        coder = _coder(vocabulary)
        rows = [coder.digest(t) for t in _each_text(texts)]
        return {"n_tokens": [r[0] for r in rows], "ids_sha256": [r[1] for r in rows], "decoded_sha256": [r[2] for r in rows]}

    return map_texts(docs, compute, {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}, id_col, text_col)
