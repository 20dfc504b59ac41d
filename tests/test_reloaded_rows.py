"""Test deduplication of rows already ingested by an earlier load."""

from __future__ import annotations

from tests.builders import (
    before_each_write,
    get_executed_plan,
    create_raw_df,
    collect_sorted_rows,
)
from tripledger.plans.maintenance import drop_reloaded_rows
from tripledger.schema import LEGS

COLUMNS = "load_id origin destination"


def test_deduplicates_by_exact_match_with_one_shuffle_and_no_writes(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    retained_rows = [
        (1, "a", None),
        (1, "a", None),
        (2, None, "a"),
        (2, "a", ""),
        (2, "A", None),
    ]
    legs = create_raw_df(
        spark, LEGS, COLUMNS, *retained_rows, (2, "a", None), (3, None, "a")
    )
    written = []
    with before_each_write(written.append):
        deduplicated = drop_reloaded_rows(legs, LEGS)
    assert not written
    assert get_executed_plan(deduplicated).count("Exchange") == 1
    assert (
        collect_sorted_rows(deduplicated)
        == collect_sorted_rows(legs)[: len(retained_rows)]
    )


def test_heavily_duplicated_row_is_kept_only_in_earliest_load(spark):
    legs = create_raw_df(
        spark, LEGS, COLUMNS, *[(5, "a", None)] * 3_000, (4, "a", None), (6, None, "a")
    )
    assert collect_sorted_rows(drop_reloaded_rows(legs, LEGS), "row_id") == [
        (3_001,),
        (3_002,),
    ]
