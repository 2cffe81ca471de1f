"""Cleaning rules: lenient casts, UTC dates, durations, repairs, text, filters, profiles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabtext.functions.numbers import epoch_seconds, epoch_text, hours_between, lenient_int
from tabtext.operators import cleaning as C
from tabtext.operators import profiles as P
from tabtext.plans import campaign_reports as R
from tests.compare import assert_same

BASE = {
    "project_id": "p", "name": "Big", "desc": "Idea", "goal": "1000.75", "keywords": "big-idea",
    "disable_communication": "false", "country": "US", "currency": "USD", "deadline": "2597400",
    "state_changed_at": "2597460", "created_at": "0", "launched_at": "5400", "backers_count": "3",
    "final_status": "1",
}


def _raw(spark, *changes):
    rows = []
    for i, change in enumerate(changes):
        row = dict(BASE, project_id=f"p{i}")
        row.update(change)
        rows.append(tuple(row[c] for c in C.RAW_COLUMNS))
    schema = ", ".join(f"`{c}` string" for c in C.RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_lenient_int_matches_legacy_cast(spark):
    values = ["1000.75", "0.5", "-3.9", " 250 ", "1e3", "abc", "1,000", "", "3000000000", ".5", "-.5", "+7", "$500", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(lenient_int(F.col("s"))).collect()]
    assert got == [1000, 0, -3, 250, None, None, None, None, None, 0, 0, 7, None, None]


def test_epoch_text_is_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([("1400000000",), ("1400000000.0",), ("oops",), ("1400000000000000",), ("-62135596800",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(epoch_text(epoch_seconds(F.col("s")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2014-05-13 16:53:20", "2014-05-13 16:53:20", None, None, "0001-01-01 00:00:00"]


def test_hours_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1809,), (-1809,), (-1,), (5400,), (9,)], "s bigint")
    got = [r[0] for r in df.select(hours_between(F.col("s"), F.lit(0))).collect()]
    assert got == [0.503, -0.503, 0.0, 1.5, 0.003]
    assert str(got[2]) == "0.0"


def test_cleaning_cases(spark):
    cases = [
        {},                                              # p0 kept as is
        {"goal": "0.5"}, {"goal": "0"}, {"goal": "1e3"}, {"goal": "abc"}, {"goal": None},
        {"country": None, "currency": "US"},             # p6
        {"country": None},                               # p7
        {"currency": "EURO"},                            # p8
        {"created_at": "5401"},                          # p9 kept, 0.0
        {"created_at": "5402"},                          # p10 dropped
        {"created_at": "3591"},                          # p11 tie 0.503
        {"deadline": "100"},                             # p12 kept, 0 days
        {"deadline": "oops"}, {"deadline": None},        # p13, p14 dropped
        {"desc": None},                                  # p15
        {"name": None, "desc": None, "keywords": None},  # p16
        {"final_status": "2"}, {"final_status": None}, {"final_status": "false"},
        {"goal": "false"},                               # p20 dropped
    ]
    rows = {r["project_id"]: r for r in C.clean_campaigns(_raw(spark, *cases)).collect()}
    assert set(rows) == {"p0", "p6", "p7", "p8", "p9", "p11", "p12", "p15", "p16"}
    base = rows["p0"]
    assert (base["goal"], base["hours_prepa"], base["days_campaign"], base["text"]) == (1000, 1.5, 30, "big idea big-idea")
    assert (base["deadline2"], base["created_at2"]) == ("1970-01-31 01:30:00", "1970-01-01 00:00:00")
    assert (rows["p6"]["country2"], rows["p6"]["currency2"]) == ("US", None)
    assert (rows["p7"]["country2"], rows["p7"]["currency2"]) == ("USD", "USD")
    assert rows["p8"]["currency2"] is None
    assert rows["p9"]["hours_prepa"] == 0.0
    assert rows["p11"]["hours_prepa"] == 0.503
    assert rows["p12"]["days_campaign"] == 0
    assert rows["p15"]["text"] == "big big-idea"
    assert rows["p16"]["text"] == ""


def test_fill_missing_on_unfiltered_rows(spark):
    typed = C.typed_campaigns(_raw(spark, {"goal": "abc", "deadline": "oops", "created_at": None}))
    row = C.fill_missing(typed).select("goal", "days_campaign", "hours_prepa").first()
    assert tuple(row) == (-1, -1, -1.0)


def test_describe_numeric(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (6,)], "x int")
    row = P.describe_numeric(df, ["x"]).first()
    assert (row["count"], row["mean"], row["min"], row["max"]) == (3, 3.0, 1, 6)
    assert row["stddev"] == pytest.approx(2.645751, abs=1e-6)


def test_cleaning_path_has_no_shuffle_or_python(spark, sf001):
    from tabtext.sources.files import read_table

    plan = C.clean_campaigns(read_table(spark, sf001, "campaigns"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "query, sql, ordered",
    [
        (R.campaign_numbers, R.CAMPAIGN_NUMBERS_SQL, False),
        (R.campaign_dates, R.CAMPAIGN_DATES_SQL, False),
        (R.campaign_durations, R.CAMPAIGN_DURATIONS_SQL, False),
        (R.repair_country_currency, R.REPAIR_COUNTRY_CURRENCY_SQL, False),
        (R.campaign_text, R.CAMPAIGN_TEXT_SQL, False),
        (R.fill_missing_durations, R.FILL_MISSING_DURATIONS_SQL, False),
        (R.raw_table_shape, R.RAW_TABLE_SHAPE_SQL, False),
        (R.describe_campaign_numbers, R.DESCRIBE_CAMPAIGN_NUMBERS_SQL, False),
        (R.disable_communication_counts, R.DISABLE_COMMUNICATION_COUNTS_SQL, True),
        (R.currency_counts_where_country_missing, R.CURRENCY_COUNTS_WHERE_COUNTRY_MISSING_SQL, True),
        (R.country_currency_pairs, R.COUNTRY_CURRENCY_PAIRS_SQL, True),
        (R.class_balance, R.CLASS_BALANCE_SQL, True),
        (R.hours_prepa_counts, R.HOURS_PREPA_COUNTS_SQL, True),
        (R.cleaned_table_shape, R.CLEANED_TABLE_SHAPE_SQL, False),
        (R.rejected_campaign_counts, R.REJECTED_CAMPAIGN_COUNTS_SQL, False),
        (R.clean_campaigns, R.CLEAN_CAMPAIGNS_SQL, False),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, query, sql, ordered, folder):
    tables = os.path.join(data_root, folder)
    assert_same(query(spark, tables), tables, sql, ordered=ordered)


def test_rejection_counts_add_up(spark, sf001):
    reasons = {r["reason"]: r["rows"] for r in R.rejected_campaign_counts(spark, sf001).collect()}
    assert sum(reasons.values()) == R.raw_table_shape(spark, sf001).first()["rows"]
    assert reasons["kept"] == R.cleaned_table_shape(spark, sf001).first()["rows"]
