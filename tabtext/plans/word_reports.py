"""Word reports over a corpus of text lines.

Each report reads the ``text_lines`` table (``file_name``, ``line_no``,
``value``) from a folder of Parquet tables, or, for ``top_words_job``, any
folder of plain text files.  The ``*_SQL`` constants state the same results
in DuckDB SQL over a view named after the table; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabtext.operators import words as W
from tabtext.runtime import spread
from tabtext.sources.files import read_lines, read_table

# Words of every line in DuckDB: trailing spaces cut, all-space lines give none.
_WORDS_CTE = """
WITH words AS (
  SELECT file_name, line_no,
         unnest(CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines
)"""

WORD_COUNT_SQL = _WORDS_CTE + """
SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word
"""

WORD_COUNT_FOLDED_SQL = _WORDS_CTE + """
SELECT lower(word) AS word, count(*)::BIGINT AS count FROM words GROUP BY lower(word)
"""

TOP_WORDS_SQL = WORD_COUNT_SQL + "ORDER BY count DESC, word LIMIT 20\n"

TOP_WORDS_FOLDED_SQL = WORD_COUNT_FOLDED_SQL + "ORDER BY count DESC, word LIMIT 20\n"

WORD_COUNT_PER_FILE_SQL = _WORDS_CTE + """
SELECT file_name, word, count(*)::BIGINT AS count FROM words GROUP BY file_name, word
"""

TOP_WORDS_PER_FILE_SQL = """
SELECT file_name, word, count, rank FROM (
  SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word))::INTEGER AS rank
  FROM (""" + WORD_COUNT_PER_FILE_SQL + """)
) WHERE rank <= 20
"""

RANKED_WORD_COUNTS_SQL = """
SELECT word, count, (row_number() OVER (ORDER BY count DESC, word))::BIGINT AS rank
FROM (""" + WORD_COUNT_SQL + """)
"""

LINE_WORDS_SQL = """
SELECT file_name, line_no, (u.pos)::INTEGER AS position, u.word
FROM (
  SELECT file_name, line_no,
         unnest(CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word,
         unnest(CASE WHEN regexp_full_match(value, ' +') THEN []::BIGINT[]
                     ELSE range(1, len(string_split(rtrim(value, ' '), ' ')) + 1) END) AS pos
  FROM text_lines
) u
"""

DISTINCT_WORD_COUNT_SQL = _WORDS_CTE + """
SELECT (SELECT count(DISTINCT word) FROM words)::BIGINT AS distinct_words,
       (SELECT count(*) FROM words)::BIGINT AS total_words,
       (SELECT count(*) FROM text_lines)::BIGINT AS lines
"""

HEAD_LINES_SQL = """
SELECT DISTINCT file_name, line_no, value FROM (
  SELECT *, dense_rank() OVER (PARTITION BY file_name ORDER BY line_no) AS r FROM text_lines
) WHERE r <= 5
ORDER BY file_name, line_no
"""

# Lines of every document, then words, lower-cased.
TOP_WORDS_DOCUMENTS_SQL = """
WITH lines AS (
  SELECT unnest(string_split_regex(regexp_replace(text, '(\\r\\n|\\n|\\r)$', ''), '\\r\\n|\\n|\\r')) AS value
  FROM documents
), words AS (
  SELECT unnest(CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
)
SELECT lower(word) AS word, count(*)::BIGINT AS count FROM words
GROUP BY lower(word) ORDER BY count DESC, word LIMIT 20
"""


# Lines that one task counts per file.
LINES_PER_TASK = 250_000


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "text_lines"))


def counts_per_file(lines: DataFrame) -> DataFrame:
    """Occurrences of every word in every file (``file_name``, ``word``, ``count``).

    Most pairs of file and word are rare, so what a task has to remember grows
    with its lines.  Tasks therefore get a bounded number of lines.
    """
    tasks = -(-lines.count() // LINES_PER_TASK)
    if tasks > lines.rdd.getNumPartitions():
        lines = lines.repartition(tasks, "file_name", "line_no")
    return W.word_count(lines, by=["file_name"])


def top_words_job(spark: SparkSession, input_path: str, k: int = 20, fold: bool = False) -> DataFrame:
    """Read text files line by line (blank lines included) and return the ``k`` most frequent words."""
    return W.top_words(W.word_count(read_lines(spark, input_path), fold=fold), k)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space-separated word with its count, case-sensitive, punctuation kept."""
    return W.word_count(_lines(spark, tables_dir))


def word_count_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lower-cased word with its count, so case variants merge."""
    return W.word_count(_lines(spark, tables_dir), fold=True)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent words of the ``text_lines`` table."""
    return W.top_words(W.word_count(_lines(spark, tables_dir)))


def top_words_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent lower-cased words of the ``text_lines`` table."""
    return W.top_words(W.word_count(_lines(spark, tables_dir), fold=True))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per file; a file delivered twice counts twice."""
    return counts_per_file(_lines(spark, tables_dir))


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent words of every file, with their rank in the file."""
    counts = counts_per_file(_lines(spark, tables_dir))
    return W.top_words_per_group(counts, ["file_name"]).select("file_name", "word", "count", "rank")


def ranked_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All words by descending count with a unique rank."""
    return W.ranked_word_counts(W.word_count(_lines(spark, tables_dir))).select("word", "count", "rank")


def line_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its line and 1-based position."""
    return W.line_words(_lines(spark, tables_dir), keep=["file_name", "line_no"])


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact numbers of distinct words, word occurrences and lines."""
    return W.corpus_totals(_lines(spark, tables_dir))


def head_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five lines of every file, each once."""
    return W.first_lines(_lines(spark, tables_dir))


def top_words_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent lower-cased words of the ``documents`` texts, split into lines first."""
    docs = spread(read_table(spark, tables_dir, "documents").select("text"))
    return W.top_words(W.word_count(W.split_lines(docs), fold=True))
