"""Personal data: regular expressions propose spans, validators confirm them, context adjusts the score.

``KINDS`` is the table of detectors.  Spans of one kind are the leftmost
matches that do not overlap.  A proposed span that its validator rejects is
dropped, and the text inside it is not searched again.  What stays has the
kind's own score, raised when one of the kind's context words stands in the
``CONTEXT_CHARS`` characters before or after it; spans below ``MIN_SCORE`` are
dropped.  Other matches of the kind, and what merely separates them, do not
count towards these characters, so one word speaks for a whole list.

Positions are code points, from 0, with an exclusive end.  NULL text counts as
empty.  Every step is a Spark expression on the row; nothing is shuffled.

The patterns use possessive repeats and start a run of characters only at its
left end, or where the last match ended.  They find the same spans as the
plain patterns, but in time proportional to the text.  Account numbers need to
step back from a word that follows them; their repeats are bounded instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _any(match: Column) -> Column:
    return match.isNotNull()


def valid_ip(match: Column) -> Column:
    """Four parts of at most 255, leading zeros allowed."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def passes_luhn(match: Column) -> Column:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(match)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)


def phone_length(match: Column) -> Column:
    """10 to 15 digits."""
    return F.length(_digits(match)).between(10, 15)


def passes_mod_97(match: Column) -> Column:
    """An account number of 15 to 34 characters whose ISO 7064 remainder is 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.lit(34)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(add(a, c)))
    return F.when(F.length(plain).between(15, 34), rest == 1).otherwise(False)


# Characters after the check digits of an account number: the countries with that length.
ACCOUNT_LENGTHS = {
    11: "NO",
    12: "BE",
    14: "DK|FI|FO|FK|GL|NL|SD",
    15: "MK|SI",
    16: "AT|BA|EE|KZ|LT|LU|MN|XK",
    17: "CH|CR|HR|LI|LV",
    18: "BG|BH|DE|GB|GE|IE|ME|RS|VA",
    19: "AE|GI|IL|IQ|OM|SO|TL",
    20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    21: "LY|PT|ST",
    22: "IS|TR",
    23: "BI|DJ|FR|GR|IT|MC|MR|SM",
    24: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    25: "BR|EG|PS|QA|UA",
    26: "JO|KW|MU|YE",
    27: "MT|SC",
    28: "LC",
    29: "RU",
}


def account_pattern() -> str:
    """An account number of its country's length, so capitals after it stay out; else of any length."""
    lengths = [(countries, str(n)) for n, countries in ACCOUNT_LENGTHS.items()]
    forms = [rf"(?:{country})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}(?![A-Za-z0-9])" for country, n in [*lengths, ("[A-Z]{2}", "11,30")]]
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})"


@dataclass(frozen=True)
class Kind:
    """A detector: ``needs`` is a cheap test that every text with a match passes."""

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column] = _any
    score: float = 0.6
    context: list[str] = field(default_factory=list)


KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        context=["mail", "contact"],
    ),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]\\.[0-9]", valid_ip, context=["ip", "address", "host"]),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][\\x20-]?[0-9]", passes_luhn, context=["card", "visa", "credit"]),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "\\+[0-9]", phone_length, context=["phone", "call", "tel"]),
    Kind(
        "iban",
        account_pattern(),
        "[A-Z]{2}[0-9]{2}",
        passes_mod_97,
        context=["iban", "account", "bank"],
    ),
    # Nine digits alone prove nothing: only a context word lifts them over the threshold.
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9]{2}-[0-9]",
        score=0.3,
        context=["ssn", "social security"],
    ),
]

SPAN = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"
PREFIX_BLOCK = 256


def _running_sums(lengths: Column) -> Column:
    """For each element the sum of those before it.

    Sums run inside blocks, then blocks are chained, so a text with very many
    matches does not copy its whole array once per match.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(lengths) - 1, F.lit(0)), F.lit(PREFIX_BLOCK)),
        lambda at: F.slice(lengths, at + 1, PREFIX_BLOCK),
    )
    zero = F.array(F.lit(0))
    inner = F.transform(blocks, lambda b: F.aggregate(b, zero, lambda a, x: F.array_append(a, F.element_at(a, -1) + x)))
    start = F.struct(F.lit(0).alias("base"), F.slice(zero, 1, 0).alias("sums"))
    return F.aggregate(
        inner,
        start,
        lambda a, b: F.struct(
            (a["base"] + F.element_at(b, -1)).alias("base"),
            F.concat(a["sums"], F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda x: x + a["base"])).alias("sums"),
        ),
        lambda a: a["sums"],
    )


def _split(text: Column, kind: Kind) -> Column:
    """``gaps`` around the matches and the ``hits``; NULL for a text that cannot have any."""
    may_match = F.contains(text, F.lit(kind.needs)) if kind.needs == "@" else text.rlike(kind.needs)
    parts = F.struct(
        F.split(text, kind.pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hits"),
    )
    return F.when(may_match, parts)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _is_prose(gap: Column) -> Column:
    """Whether a gap between matches is more than a separator."""
    return gap.rlike(r"\p{L}") | (F.length(gap) > CONTEXT_CHARS)


def _near(context: Column, i: Column) -> Column:
    """The text around match ``i``: the end of the prose before it and the start of the prose after it."""
    size = F.lit(CONTEXT_CHARS)
    done = F.get(context["done"], i + 1)
    first = F.greatest(done - size, F.lit(0))
    before = F.array_join(F.slice(context["ends"], first + 1, done - first), " ")
    after = F.array_join(F.slice(context["starts"], done + 1, size), " ")
    return F.concat_ws(" ", F.right(before, size), F.left(after, size))


def _confirmed(kind: Kind, near: Column, match: Column) -> Column:
    """The score of a confirmed match, NULL for a rejected one."""
    score = F.lit(kind.score) + F.when(near.rlike("|".join(kind.context)), CONTEXT_BONUS).otherwise(0.0)
    return F.when(kind.valid(match) & (score >= MIN_SCORE), score)


def _scores(parts: Column, kind: Kind) -> Column:
    """For each match in ``parts`` its score, NULL for a rejected one."""
    size = F.lit(CONTEXT_CHARS)
    prose = F.filter(parts["gaps"], _is_prose)
    starts = F.transform(prose, lambda g: F.lower(F.left(g, size)))
    ends = F.transform(prose, lambda g: F.lower(F.right(g, size)))
    # Pieces of prose before each gap.
    done = _bound(F.transform(parts["gaps"], lambda g: _is_prose(g).cast("int")), _running_sums)
    return _bound(
        F.struct(starts.alias("starts"), ends.alias("ends"), done.alias("done")),
        lambda context: F.transform(parts["hits"], lambda hit, i: _confirmed(kind, _near(context, i), hit)),
    )


def _spans(parts: str, kind: Kind, rank: int) -> Column:
    gaps, hits = F.col(parts)["gaps"], F.col(parts)["hits"]
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.length(g) + F.length(h))
    found = F.transform(
        F.arrays_zip(
            F.slice(gaps, F.lit(1), F.size(hits)).alias("gap"),
            hits.alias("hit"),
            _running_sums(steps).alias("base"),
            _scores(F.col(parts), kind).alias("score"),
        ),
        lambda x: F.struct(
            (x["base"] + F.length(x["gap"])).alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            (x["base"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
            x["score"].alias("score"),
        ),
    )
    confirmed = F.filter(found, lambda x: x["score"].isNotNull())
    return F.when(F.size(hits) > 0, confirmed).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """Id and ``spans`` per document: start, rank of the kind, kind, end and score, by start and rank."""
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = text.select("id", *[_split(F.col("text"), k).alias(f"p{i}") for i, k in enumerate(kinds)])
    spans = [F.coalesce(_spans(f"p{i}", k, i), F.array().cast(SPAN)) for i, k in enumerate(kinds)]
    return split.select(F.col("id").alias(id_col), F.array_sort(F.concat(*spans)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(text: Column, kind: Kind) -> Column:
    mask = F.lit(f"<{kind.name.upper()}>")

    def rebuilt(parts: Column) -> Column:
        shown = F.zip_with(parts["hits"], _scores(parts, kind), lambda h, score: F.when(score.isNotNull(), mask).otherwise(h))
        pieces = F.zip_with(parts["gaps"], shown, lambda g, h: F.concat(g, F.coalesce(h, F.lit(""))))
        return F.when(F.size(parts["hits"]) > 0, F.array_join(pieces, ""))

    return F.coalesce(_bound(_split(text, kind), rebuilt), text)


def mask_personal_data(docs: DataFrame, text_col: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """``docs`` with each confirmed span replaced by its kind in angle brackets; all rows and columns stay.

    Kinds are masked one after another, in the order of ``kinds``.
    """
    for kind in kinds:
        docs = docs.withColumn(text_col, _masked(F.col(text_col), kind))
    return docs
