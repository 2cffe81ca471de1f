"""Token and feature reports over the cleaned campaigns, in long form.

Every report starts from the cleaned training rows of the ``campaigns``
table, tokenised once.  Reports that read the tokens several times
(vocabulary, counts, IDF) save the tokenised rows to the checkpoint folder
first, so the raw table is scanned and cleaned once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.functions.stop_words import ENGLISH_STOP_WORDS
from tabtext.functions.text import TOKEN_PATTERN
from tabtext.operators import cleaning as C
from tabtext.operators import features as FE
from tabtext.operators import tokens as T
from tabtext.plans.campaign_reports import CLEAN_CAMPAIGNS_SQL
from tabtext.runtime import cut_lineage, spread
from tabtext.sources.files import read_table, with_row_position

# The tuning grid's minimum document frequencies.
MIN_DF_GRID = [55.0, 75.0, 85.0, 95.0]
DEFAULT_MIN_DF = 55.0

_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

# Cleaned rows with a unique row number and their tokens, in DuckDB.
_TOKENS = (
    "WITH clean AS (" + CLEAN_CAMPAIGNS_SQL + "), t AS (\n"
    "  SELECT row_number() OVER () AS rid, *, regexp_extract_all(lower(text), '"
    + TOKEN_PATTERN + "') AS tokens FROM clean\n"
    "), e AS (SELECT rid, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM t)"
)

TOKENIZE_CAMPAIGNS_SQL = _TOKENS + "\nSELECT project_id, tokens FROM t\n"

REMOVE_STOP_WORDS_SQL = _TOKENS + (
    "\nSELECT project_id, list_filter(tokens, lambda x: NOT list_contains([" + _STOP_LIST + "], lower(x))) AS tokens FROM t\n"
)

_SINGLES = ", s AS (SELECT token FROM e GROUP BY token HAVING count(*) = 1)"

SINGLETON_TOKENS_SQL = _TOKENS + _SINGLES + "\nSELECT token FROM s\n"

REMOVE_SINGLETONS_SQL = _TOKENS + _SINGLES + """
, k AS (
  SELECT e.rid, list(e.token ORDER BY e.pos) AS kept
  FROM e LEFT JOIN s ON e.token = s.token WHERE s.token IS NULL GROUP BY e.rid
)
SELECT t.project_id, coalesce(k.kept, []::VARCHAR[]) AS tokens FROM t LEFT JOIN k ON t.rid = k.rid
"""

REMOVE_STOP_AND_SINGLETONS_SQL = _TOKENS + _SINGLES + """
, k AS (
  SELECT e.rid, list(e.token ORDER BY e.pos) AS kept
  FROM e LEFT JOIN s ON e.token = s.token
  WHERE s.token IS NULL AND NOT list_contains([""" + _STOP_LIST + """], e.token)
  GROUP BY e.rid
)
SELECT t.project_id, coalesce(k.kept, []::VARCHAR[]) AS tokens FROM t LEFT JOIN k ON t.rid = k.rid
"""

_FREQS = ", f AS (SELECT token, count(*)::BIGINT AS occurrences, count(DISTINCT rid)::BIGINT AS documents FROM e GROUP BY token)"

TOKEN_FREQUENCIES_SQL = _TOKENS + _FREQS + "\nSELECT token, occurrences, documents FROM f\n"

VOCABULARY_SQL = _TOKENS + _FREQS + """
SELECT g.min_df, f.token AS term, f.documents, f.occurrences
FROM f, (VALUES (55.0::DOUBLE), (75.0::DOUBLE), (85.0::DOUBLE), (95.0::DOUBLE)) g(min_df)
WHERE f.documents >= g.min_df
"""

VOCABULARY_SIZES_BY_MIN_DF_SQL = _TOKENS + _FREQS + """
SELECT g.min_df, count(f.token)::BIGINT AS terms
FROM (VALUES (55.0::DOUBLE), (75.0::DOUBLE), (85.0::DOUBLE), (95.0::DOUBLE)) g(min_df)
LEFT JOIN f ON f.documents >= g.min_df
GROUP BY g.min_df
"""

_VOCAB = ", v AS (SELECT token AS term, documents FROM f WHERE documents >= 55)"

TERM_COUNTS_SQL = _TOKENS + _FREQS + _VOCAB + """
SELECT t.project_id, e.token AS term, count(*)::BIGINT AS count
FROM e JOIN v ON e.token = v.term JOIN t ON t.rid = e.rid
GROUP BY e.rid, t.project_id, e.token
"""

IDF_WEIGHTS_SQL = _TOKENS + _FREQS + _VOCAB + """
SELECT term, documents, ln(((SELECT count(*) FROM t) + 1)::DOUBLE / (documents + 1)) AS idf FROM v
"""

TF_IDF_SQL = _TOKENS + _FREQS + _VOCAB + """
, w AS (SELECT term, ln(((SELECT count(*) FROM t) + 1)::DOUBLE / (documents + 1)) AS idf FROM v)
SELECT t.project_id, e.token AS term, count(*) * any_value(w.idf) AS weight
FROM e JOIN w ON e.token = w.term JOIN t ON t.rid = e.rid
GROUP BY e.rid, t.project_id, e.token
"""

_INDEX = """
, cat AS (
  SELECT 'country2' AS "column", country2 AS value FROM clean
  UNION ALL SELECT 'currency2', currency2 FROM clean
), cc AS (SELECT "column", value, count(*)::BIGINT AS rows FROM cat GROUP BY "column", value)
, idx AS (
  SELECT "column", value, rows,
    (CASE WHEN value IS NULL THEN count(value) OVER (PARTITION BY "column")
          ELSE row_number() OVER (PARTITION BY "column" ORDER BY value IS NULL, rows DESC, value) - 1 END)::DOUBLE AS idx
  FROM cc
)"""

INDEX_CATEGORIES_SQL = "WITH clean AS (" + CLEAN_CAMPAIGNS_SQL + ")" + _INDEX + "\nSELECT \"column\", value, rows, idx FROM idx\n"

ASSEMBLE_FEATURES_SQL = _TOKENS + _FREQS + _VOCAB + _INDEX + """
, w AS (SELECT term, ln(((SELECT count(*) FROM t) + 1)::DOUBLE / (documents + 1)) AS idf FROM v)
, extra AS (SELECT "column", count(value)::DOUBLE AS n FROM cc GROUP BY "column")
, ti AS (
  SELECT t.*,
    coalesce((SELECT i.idx FROM idx i WHERE i."column" = 'country2' AND i.value = t.country2),
             (SELECT n FROM extra WHERE "column" = 'country2')) AS country_indexed,
    coalesce((SELECT i.idx FROM idx i WHERE i."column" = 'currency2' AND i.value = t.currency2),
             (SELECT n FROM extra WHERE "column" = 'currency2')) AS currency_indexed
  FROM t
)
SELECT t.project_id, e.token AS feature, count(*) * any_value(w.idf) AS value
FROM e JOIN w ON e.token = w.term JOIN t ON t.rid = e.rid
GROUP BY e.rid, t.project_id, e.token
UNION ALL SELECT project_id, '#days_campaign', days_campaign::DOUBLE FROM ti
UNION ALL SELECT project_id, '#hours_prepa', hours_prepa::DOUBLE FROM ti
UNION ALL SELECT project_id, '#goal', goal::DOUBLE FROM ti
UNION ALL SELECT project_id, '#country_indexed', country_indexed FROM ti
UNION ALL SELECT project_id, '#currency_indexed', currency_indexed FROM ti
"""


def cleaned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned campaign rows of the ``campaigns`` table with their ``tokens``, unsaved."""
    return T.tokenize(C.clean_campaigns(spread(read_table(spark, tables_dir, "campaigns"))))


def saved_tokens(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``project_id``, ``tokens`` and ``columns`` of the cleaned rows, saved to the checkpoint folder.

    Reports then read the tokens several times without cleaning the raw table again.
    """
    return cut_lineage(cleaned_tokens(spark, tables_dir).select("project_id", "tokens", *columns))


def _positioned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``project_id`` and ``tokens`` of the cleaned rows with their position in the raw table (``row_pos``)."""
    raw = spread(with_row_position(read_table(spark, tables_dir, "campaigns")))
    return T.tokenize(C.clean_campaigns(raw, keep=["row_pos"])).select("project_id", "tokens", "row_pos")


def tokenize_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every cleaned campaign."""
    return cleaned_tokens(spark, tables_dir).select("project_id", "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists without English stop words."""
    return T.remove_stop_words(cleaned_tokens(spark, tables_dir)).select("project_id", "tokens")


def singleton_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens occurring exactly once in the whole corpus."""
    return T.singleton_tokens(cleaned_tokens(spark, tables_dir))


def remove_singletons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists without corpus singletons."""
    return T.remove_singletons(_positioned_tokens(spark, tables_dir), row_key="row_pos").drop("row_pos")


def remove_stop_and_singletons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists without English stop words and corpus singletons."""
    rows = _positioned_tokens(spark, tables_dir)
    return T.remove_stop_words_and_singletons(rows, row_key="row_pos").select("project_id", "tokens")


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and document frequency of every token."""
    return T.token_frequencies(cleaned_tokens(spark, tables_dir)).select("token", "occurrences", "documents")


def vocabulary(spark: SparkSession, tables_dir: str, min_dfs: list[float] | None = None) -> DataFrame:
    """The vocabulary of every min_df of the tuning grid."""
    freqs = cut_lineage(T.token_frequencies(cleaned_tokens(spark, tables_dir)))
    return FE.vocabularies(freqs, min_dfs or MIN_DF_GRID)


def vocabulary_sizes_by_min_df(spark: SparkSession, tables_dir: str, min_dfs: list[float] | None = None) -> DataFrame:
    """Vocabulary size for every min_df of the tuning grid."""
    grid = min_dfs or MIN_DF_GRID
    return FE.vocabulary_sizes(vocabulary(spark, tables_dir, grid), grid)


def _vocab_and_n(tokens: DataFrame, min_df: float) -> tuple[DataFrame, int]:
    n_docs = FE.corpus_size(tokens)
    freqs = cut_lineage(T.token_frequencies(tokens))
    return FE.vocabulary(freqs, min_df, n_docs), n_docs


def term_counts(spark: SparkSession, tables_dir: str, min_df: float = DEFAULT_MIN_DF) -> DataFrame:
    """Counts of vocabulary terms in every cleaned campaign, long form."""
    tokens = saved_tokens(spark, tables_dir)
    vocab, _ = _vocab_and_n(tokens, min_df)
    return FE.term_counts(tokens, vocab, ["project_id"])


def idf_weights(spark: SparkSession, tables_dir: str, min_df: float = DEFAULT_MIN_DF) -> DataFrame:
    """IDF of every vocabulary term."""
    vocab, n_docs = _vocab_and_n(cleaned_tokens(spark, tables_dir), min_df)
    return FE.idf_weights(vocab, n_docs)


def tf_idf(spark: SparkSession, tables_dir: str, min_df: float = DEFAULT_MIN_DF) -> DataFrame:
    """Unnormalised TF-IDF weights of every cleaned campaign, long form."""
    tokens = saved_tokens(spark, tables_dir)
    vocab, n_docs = _vocab_and_n(tokens, min_df)
    counts = FE.term_counts(tokens, vocab, ["project_id"])
    return FE.tf_idf(counts, FE.idf_weights(vocab, n_docs), ["project_id"])


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency codes of country2 and currency2."""
    clean = C.clean_campaigns(read_table(spark, tables_dir, "campaigns"))
    return FE.category_indexes(clean, ["country2", "currency2"])


def assemble_features(spark: SparkSession, tables_dir: str, min_df: float = DEFAULT_MIN_DF) -> DataFrame:
    """The model's feature values of every cleaned campaign by name, long form."""
    tokens = saved_tokens(spark, tables_dir, "country2", "currency2", "days_campaign", "hours_prepa", "goal")
    vocab, n_docs = _vocab_and_n(tokens, min_df)
    keep = ["project_id"]
    weights = FE.tf_idf(FE.term_counts(tokens, vocab, keep), FE.idf_weights(vocab, n_docs), keep)
    indexes = cut_lineage(FE.category_indexes(tokens, ["country2", "currency2"]))
    return FE.assembled_features(tokens, weights, indexes, keep)
