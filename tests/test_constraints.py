"""Tests for constraint checks on typed tables with composite keys, using violations that ingestion prevents."""

from __future__ import annotations

import pytest

from signalbox.operators import constraints
from tests.support import make_dataframe, sorted_rows


@pytest.fixture
def tables(spark):
    table_specs = {
        "realtime_alert_snapshots": ("snapshot_id", [(1,)]),
        "realtime_alerts": (
            "snapshot_id alert_id",
            [(1, "a"), (1, "a"), (2, "b"), (1, None), (1, None)],
        ),
        "realtime_alert_periods": (
            "snapshot_id alert_id",
            [(1, "a"), (2, "a"), (2, "a"), (1, "b"), (None, "c")],
        ),
    }
    return {
        name: make_dataframe(spark, name, *spec) for name, spec in table_specs.items()
    }


def test_composite_foreign_key_must_match_all_columns_unless_any_is_null(tables):
    assert sorted_rows(constraints.foreign_key_violations(tables, scope=())) == [
        ("realtime_alert_periods", "snapshot_id,alert_id", "1/b", "realtime_alerts", 1),
        ("realtime_alert_periods", "snapshot_id,alert_id", "2/a", "realtime_alerts", 2),
        ("realtime_alerts", "snapshot_id", "2", "realtime_alert_snapshots", 1),
    ]


def test_integrity_report_counts_violations_beyond_sample_limit(tables):
    report = constraints.integrity_report(tables, sample=1)
    assert sorted_rows(report) == [
        (1, "realtime_alert_periods", "snapshot_id,alert_id", "1/b", 1, 4)
    ]


def test_partially_null_keys_are_reported_as_nulls_not_duplicates(tables):
    assert sorted_rows(constraints.primary_key_violations(tables, scope=())) == [
        ("realtime_alerts", "1", "a", 2)
    ]
    assert sorted_rows(constraints.not_null_violations(tables, scope=())) == [
        ("realtime_alert_periods", "snapshot_id", 1, 5),
        ("realtime_alert_snapshots", "fetched_at", 1, 1),
        ("realtime_alerts", "alert_id", 2, 5),
    ]


def test_foreign_key_check_raises_for_unrelated_tables(tables):
    del tables["realtime_alerts"]
    with pytest.raises(ValueError, match="No foreign key"):
        constraints.foreign_key_violations(tables, scope=())
