"""Project reports against DuckDB, and on made-up campaigns with known answers."""

from __future__ import annotations

import datetime
import os

import pytest

from tabtext.plans import project_reports as R
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["country_track_record", "live_campaigns", "project_state_history", "search_campaigns", "success_phrases"]
)
def test_reports_match_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    assert_same(getattr(R, name)(spark, tables), tables, getattr(R, f"{name.upper()}_SQL"), digits=5)


def _campaigns(spark, *rows):
    schema = "project_id string, country2 string, launched_at long, deadline long, final_status int, text string"
    return spark.createDataFrame([(*r, "")[:6] for r in rows], schema)


def test_track_record_looks_only_back(spark):
    # Made-up campaigns: "d" ends before its launch on the same day, "c" starts in the second in which "a" ends.
    day = 86400
    rows = [("a", None, 0, 10 * day + 5, 1), ("b", None, 0, 10 * day + 4, 0), ("c", None, 10 * day + 5, 20 * day, 1)]
    rows += [("d", None, 30 * day + 9, 30 * day + 3, 1), ("e", "US", 40 * day, 41 * day, 0)]
    got = {r[0]: tuple(r)[1:] for r in R.track_record(_campaigns(spark, *rows)).collect()}
    assert got == {"a": (0, 0, None), "b": (0, 0, None), "c": (1, 0, 0.0), "d": (3, 2, 2 / 3), "e": (0, 0, None)}


def test_live_periods_join_equal_days(spark):
    # Made-up campaigns: one ends the day before the next begins.
    day = 86400
    rows = [("a", "US", 0, 2 * day, 1), ("b", "US", 3 * day, 4 * day + 9, 0), ("c", "US", 4 * day, 4 * day, 0), ("d", "US", 9 * day, 9 * day, 1)]
    got = sorted(tuple(r)[1:] for r in R.live_periods(_campaigns(spark, *rows)).collect())
    start = datetime.date(1970, 1, 1)
    assert [((a - start).days, (b - start).days, live) for a, b, live in got] == [(0, 3, 1), (4, 4, 2), (9, 9, 1)]


def test_search_ignores_case_order_and_repeats(spark):
    rows = [(f"p{i}", "US", 0, 1, i % 2, text) for i, text in enumerate(["new help", "help", "other words", "", "new new help!"])]
    found = R.search(_campaigns(spark, *rows), ["help new", "NEW, help help", "nothing", ""], k=2).collect()
    by_phrase = {p: [tuple(r)[1:] for r in found if r["phrase"] == p] for p in ("help new", "NEW, help help")}
    assert len(found) == 4 and by_phrase["help new"] == by_phrase["NEW, help help"]
    assert R.search(_campaigns(spark).limit(0), ["help"]).count() == 0


def test_phrases_of_few_campaigns(spark):
    rows = [("a", "US", 0, 1, 1, "good good idea"), ("b", "US", 0, 1, 0, "idea"), ("c", "US", 0, 1, 0, "Idea, good")]
    got = {r["phrase"]: (r["successes"], r["failures"], r["typical_of"]) for r in R.typical_phrases(_campaigns(spark, *rows), 1).collect()}
    assert got == {
        "good": (1, 1, "success"), "idea": (1, 2, None), "good good": (1, 0, "success"), "good idea": (1, 0, "success"), "idea good": (0, 1, "failure"),
    }
    assert R.typical_phrases(_campaigns(spark)).count() == 0
