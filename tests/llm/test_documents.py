"""Tests for deduplicating documents by ID."""

import pytest

from starcask.llm.documents import deduplicate_by_id
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    assert_passed_through,
    get_physical_plan,
    with_colliding_columns,
)
from tests.tables import make_df

DOCUMENT_SCHEMA = "text string, doc_id long, source string"


@pytest.mark.parametrize("few", [True, False])
def test_keeps_minimum_text_per_id(spark, monkeypatch, settings, few):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("starcask.operators.joins.is_small", lambda *_: few)
    expected_rows = [(None, 3, "s"), ("a", 2, "s"), ("z", 1, "s")]
    dropped_rows = [("b", 2, "s"), (None, 2, "s"), (None, 3, "s"), ("c", None, "s")]
    docs_df = with_colliding_columns(
        make_df(spark, DOCUMENT_SCHEMA, dropped_rows + expected_rows)
    )
    deduped_df = deduplicate_by_id(docs_df)
    assert ("Exchange hashpartitioning" in get_physical_plan(deduped_df)) != few
    assert (
        collect_sorted_rows(deduped_df.select("text", "doc_id", "source"))
        == expected_rows
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert_passed_through(deduped_df)


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [("a", 1, source) for source in ("s", None, "t")]
    forward_df, reversed_df = (
        deduplicate_by_id(make_df(spark, DOCUMENT_SCHEMA, data))
        for data in (rows, rows[::-1])
    )
    assert (
        collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)
        and forward_df.count() == 1
    )
