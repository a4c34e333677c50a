"""Tests for snapshots and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from haulbook.distributed.concurrent import run_concurrently
from haulbook.sources import snapshots
from haulbook.sources.scratch import (
    CHECKPOINT_SETTING,
    get_checkpoint_root,
    materialize,
    scratch_scope,
)
from haulbook.sources.snapshots import (
    PART,
    TableLocation,
    SnapshotWriter,
    open_snapshot,
)


def test_only_one_concurrent_writer_commits(spark, tmp_path):
    first_writer = SnapshotWriter(spark, str(tmp_path))
    second_writer = SnapshotWriter(spark, str(tmp_path))
    first_writer.write("numbers", spark.range(1))
    second_writer.write("numbers", spark.range(2))
    assert open_snapshot(spark, str(tmp_path)) is None
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert open_snapshot(spark, str(tmp_path))["numbers"].count() == 1


@pytest.mark.parametrize("wanted, taken", [(3, [2, 3]), (9, [])])
def test_rewriting_partitions_preserves_previous_snapshot(
    spark, tmp_path, wanted, taken
):
    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    writer = SnapshotWriter(spark, str(tmp_path / "first"))
    writer.write("numbers", spark.range(6).selectExpr("id", f"id div 2 AS {PART}"))
    first_snapshot = writer.commit()

    writer = SnapshotWriter(spark, str(tmp_path / "second"), first_snapshot.locations)
    partition_df = writer.take_out("numbers", lambda: [str(wanted // 2)])
    assert collect_ids(partition_df) == taken
    writer.append("numbers", partition_df.selectExpr("-id AS id"))
    assert collect_ids(writer.commit()["numbers"]) == sorted(
        -n if n in taken else n for n in range(6)
    )
    assert collect_ids(first_snapshot["numbers"]) == list(range(6))


def test_appends_trigger_tiered_compaction_per_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLDERS_PER_TIER", 2)
    snapshot = None
    for number, partition in enumerate("abaaaa"):
        writer = SnapshotWriter(
            spark, f"{tmp_path}/{number}", snapshot and snapshot.locations
        )
        writer.append(
            "numbers", spark.sql(f"SELECT {number} AS id, '{partition}' AS {PART}")
        )
        snapshot = writer.commit()
    partition_tiers = sorted(
        folder[1:] for folder in snapshot.locations["numbers"].folders
    )
    assert partition_tiers == [("a", 0), ("a", 2), ("b", 0)]
    assert sorted(snapshot["numbers"].collect()) == [(number,) for number in range(6)]


def test_reads_legacy_manifest_with_plain_paths(spark, tmp_path):
    spark.range(3).write.parquet(path := str(tmp_path / "numbers"))
    assert (
        TableLocation.parse({"paths": [path], "schema": None}).read(spark).count() == 3
    )


def test_scratch_scope_deletes_only_checkpoints_created_by_its_threads(spark):
    def list_checkpoints(label):
        return list(Path(spark.conf.get(CHECKPOINT_SETTING)).rglob(f"{label}-*"))

    unscoped_df = materialize(spark.range(2), "outside-scope")
    with scratch_scope(spark):
        run_concurrently(spark, lambda: materialize(unscoped_df, "inside-scope"))
        assert list_checkpoints("inside-scope")
    assert not list_checkpoints("inside-scope")
    assert (
        materialize(unscoped_df, "outside-scope").count()
        == len(list_checkpoints("outside-scope"))
        == 2
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
