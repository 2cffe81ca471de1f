"""Success-rate reports against DuckDB."""

from __future__ import annotations

import os

import pytest

from tabtext.plans import outcome_reports as O
from tests.compare import assert_same


@pytest.mark.parametrize(
    "query, sql",
    [
        (O.success_rate_by_country, O.SUCCESS_RATE_BY_COUNTRY_SQL),
        (O.success_rate_by_goal_band, O.SUCCESS_RATE_BY_GOAL_BAND_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rates_match_sql(spark, data_root, query, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_same(query(spark, tables), tables, sql, ordered=True)
