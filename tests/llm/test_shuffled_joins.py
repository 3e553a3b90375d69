"""Tests that shuffle joins, used for tables too large to broadcast, give the same results."""

import pytest

from slotcast.llm import steps
from slotcast.llm.queries import deduplicated_lines, near_duplicates, toxicity_scores
from tests.support import get_data_dir, collect_sorted_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    "query", [near_duplicates, deduplicated_lines, toxicity_scores]
)
def test_results_are_unchanged_with_broadcast_joins_disabled(spark, monkeypatch, query):
    expected = collect_sorted_rows(query(spark, get_data_dir("sf0.001")))
    monkeypatch.setattr(steps, "BROADCAST_ROWS", -1)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    try:
        assert collect_sorted_rows(query(spark, get_data_dir("sf0.001"))) == expected
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)
