"""Reports over projects: each counts once, by its latest export, if that passes the cleaning rules.

A country may hold most projects, so nothing sorts a whole country in one task.
Events of a country are ordered within one day; daily totals, one row per
country and day, carry the counts from day to day.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabtext.functions.numbers import epoch_seconds, epoch_text, lenient_int, utc_day
from tabtext.functions.text import word_tokens
from tabtext.operators import cleaning as C
from tabtext.operators.ranking import top_k_per_group
from tabtext.plans.campaign_reports import CLEAN_CAMPAIGNS_SQL, epoch_sql, int_sql
from tabtext.plans.project_exports import LATEST_CAMPAIGN_EXPORTS_SQL, latest_exports
from tabtext.runtime import cut_lineage, spread, work_dir
from tabtext.sources.files import read_table, write_parquet

PHRASES = ["Help our new", "avec nous, pour vous"]

PROJECTS_SQL = CLEAN_CAMPAIGNS_SQL.replace("FROM campaigns", f"FROM ({LATEST_CAMPAIGN_EXPORTS_SQL})")

COUNTRY_TRACK_RECORD_SQL = f"""
WITH p AS ({PROJECTS_SQL})
SELECT a.project_id, count(b.project_id)::BIGINT AS earlier_campaigns,
       coalesce(sum(b.final_status), 0)::BIGINT AS earlier_successes,
       CASE WHEN count(b.project_id) > 0 THEN sum(b.final_status)::DOUBLE / count(b.project_id) END AS success_rate
FROM p a LEFT JOIN p b
  ON a.country2 IS NOT DISTINCT FROM b.country2 AND b.deadline2 < a.launched_at2 AND a.project_id <> b.project_id
GROUP BY a.project_id
"""

LIVE_CAMPAIGNS_SQL = f"""
WITH d AS (
  SELECT country2, unnest(generate_series(launched_at2[:10]::DATE, deadline2[:10]::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM ({PROJECTS_SQL})
), n AS (
  SELECT country2, day, count(*)::BIGINT AS live FROM d GROUP BY ALL
), r AS (
  SELECT *, day - row_number() OVER (PARTITION BY country2, live ORDER BY day)::INTEGER AS run FROM n
)
SELECT country2, min(day) AS first_day, max(day) AS last_day, live FROM r GROUP BY country2, live, run
"""

PROJECT_STATE_HISTORY_SQL = (
    "WITH m AS (SELECT project_id, "
    + ", ".join(f"NULLIF(\"{c}\", 'false') AS \"{c}\"" for c in C.RAW_COLUMNS[1:])
    + " FROM campaigns), s AS (SELECT *, "
    + epoch_sql("state_changed_at")
    + " AS second FROM m), o AS (SELECT *, row_number() OVER (PARTITION BY project_id, second ORDER BY "
    + ", ".join(f'"{c}" DESC NULLS LAST' for c in C.RAW_COLUMNS[1:])
    + ") AS place FROM s WHERE second IS NOT NULL), e AS (SELECT project_id, second, "
    + int_sql("final_status", "INTEGER")
    + """ AS status FROM o WHERE place = 1), c AS (
  SELECT *, (row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w)::INTEGER AS starts
  FROM e WINDOW w AS (PARTITION BY project_id ORDER BY second)
), n AS (SELECT *, sum(starts) OVER (PARTITION BY project_id ORDER BY second)::INTEGER AS period_no FROM c
), p AS (SELECT project_id, period_no, any_value(status) AS final_status, min(second) AS since, count(*)::BIGINT AS exports
  FROM n GROUP BY project_id, period_no)
SELECT project_id, period_no, final_status, strftime(make_timestamp(since * 1000000), '%Y-%m-%d %H:%M:%S') AS valid_from,
       strftime(make_timestamp(lead(since) OVER (PARTITION BY project_id ORDER BY period_no) * 1000000), '%Y-%m-%d %H:%M:%S') AS valid_to,
       exports
FROM p
"""
)

_TOKENIZED_SQL = f"""
WITH p AS (
  SELECT project_id, final_status, regexp_extract_all(lower(text), '[A-Za-z0-9_]+') AS tokens FROM ({PROJECTS_SQL})
)"""

SEARCH_CAMPAIGNS_SQL = _TOKENIZED_SQL + """, q AS (
  SELECT phrase, unnest(list_distinct(regexp_extract_all(lower(phrase), '[A-Za-z0-9_]+'))) AS word
  FROM (VALUES ('Help our new'), ('avec nous, pour vous')) v(phrase)
), all_p AS (SELECT count(*) AS n, avg(len(tokens)) AS mean FROM p
), f AS (SELECT project_id, final_status, len(tokens) AS l, token, count(*) AS f
  FROM (SELECT *, unnest(tokens) AS token FROM p) GROUP BY project_id, final_status, tokens, token
), d AS (SELECT token, count(*) AS d FROM f GROUP BY token
), s AS (SELECT phrase, project_id, final_status,
    round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
  FROM q JOIN f ON word = f.token JOIN d ON word = d.token, all_p GROUP BY phrase, project_id, final_status
), r AS (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, project_id)::INTEGER AS position FROM s)
SELECT phrase, position, project_id, score, final_status FROM r WHERE position <= 10
"""

SUCCESS_PHRASES_SQL = _TOKENIZED_SQL + """, g AS (
  SELECT final_status, unnest(list_distinct(tokens || list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]))) AS phrase
  FROM p
), c AS (
  SELECT phrase, sum(final_status)::BIGINT AS a, count(*) - sum(final_status)::BIGINT AS b FROM g GROUP BY phrase HAVING count(*) >= 55
), t AS (SELECT sum(final_status)::BIGINT AS s, count(*) AS n FROM p
), o AS (
  SELECT *, [a, b, s - a, n - s - b] AS seen,
         [(a + b) * s / n, (a + b) * (n - s) / n, (n - a - b) * s / n, (n - a - b) * (n - s) / n] AS expected FROM c, t
)
SELECT phrase, a AS successes, b AS failures,
       round(2 * list_sum(list_transform(range(1, 5), lambda i: CASE WHEN seen[i] > 0 THEN seen[i] * ln(seen[i] / expected[i]) ELSE 0 END)), 6) AS log_likelihood,
       CASE WHEN a * n > s * (a + b) THEN 'success' WHEN a * n < s * (a + b) THEN 'failure' END AS typical_of
FROM o
"""


def passing_projects(raw: DataFrame) -> DataFrame:
    """Each project's latest export that passes the cleaning rules, with ``deadline`` and ``launched_at`` in epoch seconds."""
    typed = C.typed_campaigns(latest_exports(raw))
    return C.keep_labels(C.keep_positive_goal(C.keep_valid_durations(typed)))


def projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passing projects of the ``campaigns`` table."""
    return passing_projects(spread(read_table(spark, tables_dir, "campaigns")))


def track_record(campaigns: DataFrame) -> DataFrame:
    """Per project the other campaigns of its country that had ended before its launch, and how many succeeded.

    ``campaigns`` has ``project_id``, ``country2``, ``final_status`` and the
    epoch seconds ``launched_at`` and ``deadline``.
    """
    # A campaign that ends on its launch day, but before its launch, would count itself.
    itself = F.col("deadline") < F.col("launched_at")
    moments = [("launched_at", F.lit(0), F.lit(0), itself, F.col("project_id")), ("deadline", F.lit(1), F.col("final_status"), F.lit(0), F.lit(None))]
    structs = [
        F.struct(
            F.col(second).alias("second"),
            ended.cast("long").alias("ended"),
            won.cast("long").alias("won"),
            own.cast("long").alias("itself"),
            project.cast("string").alias("project_id"),
        )
        for second, ended, won, own, project in moments
    ]
    events = campaigns.select("country2", "final_status", F.inline(F.array(*structs)))
    events = cut_lineage(events.withColumn("day", utc_day(F.col("second"))))

    before = Window.partitionBy("country2").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = events.groupBy("country2", "day").agg(F.sum("ended").alias("ended"), F.sum("won").alias("won"))
    carried = totals.select("country2", "day", (F.col("day") * 86400 - 1).alias("second"), *[F.sum(c).over(before).alias(c) for c in ("ended", "won")])
    earlier = Window.partitionBy("country2", "day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    counted = events.unionByName(carried, allowMissingColumns=True).select(
        "project_id", "final_status", "itself", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("ended", "won")]
    )
    others = F.col("ended") - F.col("itself")
    successes = F.col("won") - F.col("itself") * F.col("final_status")
    return counted.where("project_id IS NOT NULL").select(
        "project_id",
        others.alias("earlier_campaigns"),
        successes.alias("earlier_successes"),
        F.when(others > 0, successes / others).alias("success_rate"),
    )


def country_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The success rate of each campaign's country as known at its launch."""
    return track_record(projects(spark, tables_dir))


def live_periods(campaigns: DataFrame) -> DataFrame:
    """Per country the periods of days with the same number of live campaigns, from first to last day."""
    first, after = utc_day(F.col("launched_at")), utc_day(F.col("deadline")) + 1
    changes = F.array(F.struct(first.alias("day"), F.lit(1).alias("change")), F.struct(after.alias("day"), F.lit(-1).alias("change")))
    days = campaigns.select("country2", F.inline(changes)).groupBy("country2", "day").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("country2").orderBy("day")
    periods = days.where("change != 0").select(
        "country2",
        F.date_from_unix_date(F.col("day").cast("int")).alias("first_day"),
        F.date_from_unix_date((F.lead("day").over(order) - 1).cast("int")).alias("last_day"),
        F.sum("change").over(order).alias("live"),
    )
    return periods.where("live > 0")


def live_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many campaigns compete for backers in each country, day by day."""
    return live_periods(projects(spark, tables_dir))


def state_periods(raw: DataFrame, set_aside_path: str) -> DataFrame:
    """Periods of equal ``final_status`` of every project over its exports.

    Exports without a readable ``state_changed_at`` go to ``set_aside_path``.
    Of exports of the same second the greatest by its columns counts, as in
    ``latest_exports``.
    """
    marked = C.mark_missing(raw.select(*C.RAW_COLUMNS), keep=("project_id",))
    timed = marked.withColumn("second", epoch_seconds(F.col("state_changed_at")))
    write_parquet(timed.where("second IS NULL").drop("second"), set_aside_path)
    record = F.max(F.struct(*C.RAW_COLUMNS[1:]))["final_status"]
    exports = timed.where("second IS NOT NULL").groupBy("project_id", "second").agg(record.alias("status"))
    order = Window.partitionBy("project_id").orderBy("second")
    states = exports.select("project_id", "second", lenient_int(F.col("status")).alias("final_status"))
    starts = (F.row_number().over(order) == 1) | ~F.col("final_status").eqNullSafe(F.lag("final_status").over(order))
    numbered = states.withColumn("starts", starts.cast("int")).withColumn("period_no", F.sum("starts").over(order).cast("int"))
    periods = numbered.groupBy("project_id", "period_no").agg(
        F.first("final_status").alias("final_status"), F.min("second").alias("since"), F.count(F.lit(1)).alias("exports")
    )
    until = F.lead("since").over(Window.partitionBy("project_id").orderBy("period_no"))
    return periods.select(
        "project_id", "period_no", "final_status", epoch_text(F.col("since")).alias("valid_from"), epoch_text(until).alias("valid_to"), "exports"
    )


def project_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which states each project went through."""
    raw = spread(read_table(spark, tables_dir, "campaigns"))
    return state_periods(raw, os.path.join(work_dir(spark, "state-history"), "set_aside"))


def search(campaigns: DataFrame, phrases: list[str], k: int = 10) -> DataFrame:
    """The ``k`` campaigns whose ``text`` matches each phrase best by BM25.

    One pass counts the phrases' words in every campaign and saves the few
    numbers; document frequencies and the mean length follow from them.
    """
    spark = campaigns.sparkSession
    split = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = [(r[0], set(r[1])) for r in split.select("phrase", word_tokens(F.col("phrase"))).collect()]
    words = sorted(set().union(*[found for _, found in asked]))
    known = F.array(*map(F.lit, words)).cast("array<string>")
    tokens = F.col("tokens")
    found = F.transform(known, lambda word: F.size(F.filter(tokens, lambda t: t == word)))
    counted = campaigns.select("project_id", "final_status", word_tokens(F.col("text")).alias("tokens"))
    counted = cut_lineage(counted.select("project_id", "final_status", F.size("tokens").alias("length"), found.alias("found")))

    totals = counted.agg(F.count(F.lit(1)), F.avg("length"), *[F.count_if(F.col("found")[i] > 0) for i in range(len(words))]).first()
    n, mean, documents = totals[0], totals[1] or 1.0, totals[2:]

    def gain(i: int) -> Column:
        f, d = F.col("found")[i], documents[i]
        return F.log(F.lit(1 + (n - d + 0.5) / (d + 0.5))) * 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / mean)

    def score(of: set[str]) -> Column:
        return sum((gain(i) for i, word in enumerate(words) if word in of), F.lit(0.0))

    scores = F.array(*[F.struct(F.lit(p).alias("phrase"), F.round(score(of), 6).alias("score")) for p, of in asked])
    matches = counted.select("project_id", "final_status", F.inline(scores)).where("score > 0")
    best = top_k_per_group(matches, ["phrase"], [F.desc("score"), F.asc("project_id")], k, "position")
    return best.select("phrase", "position", "project_id", "score", "final_status")


def search_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns whose text matches the default phrases best, with their outcomes."""
    return search(projects(spark, tables_dir), PHRASES)


def typical_phrases(campaigns: DataFrame, min_df: int = 55) -> DataFrame:
    """Words and pairs of neighbouring words in at least ``min_df`` campaigns, with a log-likelihood test of the outcome."""
    texts = cut_lineage(campaigns.select(F.col("final_status").cast("long").alias("won"), word_tokens(F.col("text")).alias("tokens")))
    total, won = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("won"), F.lit(0))).first()
    tokens = F.col("tokens")
    pairs = F.array_compact(F.transform(tokens, lambda token, i: F.concat(token, F.lit(" "), F.get(tokens, i + 1))))
    phrases = texts.select("won", F.explode(F.array_distinct(F.concat(tokens, pairs))).alias("phrase"))
    counts = phrases.groupBy("phrase").agg(F.sum("won").alias("successes"), F.sum(1 - F.col("won")).alias("failures"))
    successes, failures = F.col("successes"), F.col("failures")
    with_phrase = successes + failures

    def part(seen: Column, row: Column, column: int) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (row * F.lit(column / total if total else 0.0)))).otherwise(0.0)

    without = total - with_phrase
    likelihood = (
        part(successes, with_phrase, won)
        + part(failures, with_phrase, total - won)
        + part(won - successes, without, won)
        + part(total - won - failures, without, total - won)
    )
    surplus = successes.cast("decimal(19,0)") * total - with_phrase.cast("decimal(19,0)") * won
    return counts.where(with_phrase >= min_df).select(
        "phrase",
        "successes",
        "failures",
        F.round(2 * likelihood, 6).alias("log_likelihood"),
        F.when(surplus > 0, "success").when(surplus < 0, "failure").alias("typical_of"),
    )


def success_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pairs typical of successful or of failed campaigns."""
    return typical_phrases(projects(spark, tables_dir))
