from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from signalbox.session import run_concurrently
from signalbox.sources.scratch import materialize, get_checkpoint_dir
from signalbox.sources.store import ConcurrentWriteError, Store
from tests.support import executed_plan, sorted_rows


def days(spark, *rows):
    values = ", ".join(f"({value}, DATE '2026-01-{day:02}')" for value, day in rows)
    return spark.sql(f"VALUES {values} AS rows (value, day)")


def test_multi_table_transaction_commits_atomically(spark, store):
    with store.change() as change:
        change.append_all({"left": spark.range(2), "right": spark.range(3)})
        assert store.current().tables == {}
    assert [store.read(name).count() for name in ("left", "right")] == [2, 3]


def test_aborted_transaction_leaves_only_unused_folders(spark, store):
    with store.change() as change:
        change.append("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.change() as change:
        uncommitted_df = change.replace("numbers", spark.range(5))
        raise KeyboardInterrupt
    assert sorted_rows(store.read("numbers")) == [(0,), (1,)]
    assert [Path(folder).name for folder in store.unused_folders()] == [
        Path(uncommitted_df.inputFiles()[0]).parent.name
    ]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, store):
    with store.change() as change:
        change.append("numbers", spark.range(2))
    snapshot_df = store.read("numbers")
    with store.change() as change:
        change.replace("numbers", snapshot_df.selectExpr("id + 10 AS id"))
    assert sorted_rows(snapshot_df) == [(0,), (1,)]
    assert sorted_rows(store.read("numbers")) == [(10,), (11,)]


def test_replaces_only_written_and_emptied_partitions(spark, store):
    with store.change() as change:
        change.append("daily", days(spark, (1, 1), (2, 2), (3, 3)), "day")
    with store.change() as change:
        change.replace_partitions(
            "daily", days(spark, (20, 2), (40, 4)), "day", emptied=[date(2026, 1, 3)]
        )
    assert [value for value, _ in sorted_rows(store.read("daily"))] == [1, 20, 40]
    assert [folder[-14:] for folder in store.unused_folders()] == [
        "day=2026-01-02",
        "day=2026-01-03",
    ]
    assert len(store.current().read("daily", [date(2026, 1, 2)]).inputFiles()) == 1
    assert "PartitionFilters: [isnotnull(day" in executed_plan(
        store.read("daily").filter("day = DATE '2026-01-02'")
    )


def test_create_is_idempotent_and_rejects_schema_mismatch(spark, store):
    with store.change() as change:
        change.append("numbers", spark.range(2))
    with store.change() as change:
        change.create("numbers", "id bigint")
    assert store.current().number == 1
    with pytest.raises(ValueError, match="other columns"), store.change() as change:
        change.create("numbers", "id string")


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table trips"):
        store.read("trips")


def test_concurrent_write_to_same_table_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.change() as slow_writer:
        slow_writer.append("numbers", spark.range(5))
        with store.change() as fast_writer:
            fast_writer.append("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_concurrent_writes_to_different_tables_succeed(spark, store):
    def create_table(name):
        with Store(spark, store.folder.location).change() as change:
            change.create(name, "id bigint")

    table_names = {f"table_{i}" for i in range(24)}
    run_concurrently(spark, create_table, table_names)
    assert set(store.current().tables) == table_names
    assert store.current().number == len(table_names)


def test_root_path_supports_spaces_and_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "north [v2] {draft} 100%"))
    with store.change() as change:
        change.append("daily", days(spark, (1, 1)), "day")
    assert sorted_rows(store.read("daily")) == [(1, date(2026, 1, 1))]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_compaction_and_append_both_commit(spark, store):
    def compact(change):
        change.compact("daily", change.read("daily", [date(2026, 1, 1)]).repartition(1))

    def append(change):
        change.append("daily", days(spark, (1, 1), (2, 2)), "day")

    with store.change() as change:
        append(change)
    for slow_job, fast_job in [(compact, append), (append, compact)]:
        with store.change() as slow_writer:
            slow_job(slow_writer)
            with store.change() as fast_writer:
                fast_job(fast_writer)
    with pytest.raises(ConcurrentWriteError), store.change() as slow_writer:
        compact(slow_writer)
        with store.change() as fast_writer:
            compact(fast_writer)
    assert [value for value, _ in sorted_rows(store.read("daily"))] == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]
