"""Test atomic multi-table snapshot commits and scratch storage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, isnull, lit, raise_error

from wardbook import Changes
from wardbook.operators.merge import Merge
from wardbook.plans.loading import compact
from wardbook.sources import scratch
from wardbook.sources.snapshots import Append, CreateEmpty, Replace, Snapshot
from wardbook.writes.commit import commit


@pytest.fixture
def first(spark, tmp_path):
    """Return an initial snapshot whose tables `a` and `b` both contain ids 0 and 1."""
    writes = {name: Replace(spark.range(2)) for name in "ab"}
    return Snapshot.latest(spark, str(tmp_path)).commit(writes, {"job": 1})


def read_published_rows(snapshot, name):
    return sorted(
        map(tuple, Snapshot.latest(snapshot.spark, snapshot.root).read(name).collect())
    )


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, first):
    shifted_df = first.read("a").select((col("id") + 10).alias("id"))
    second = first.commit({"a": Replace(shifted_df), "b": Append(shifted_df)})
    assert read_published_rows(second, "a") == [(10,), (11,)]
    assert read_published_rows(second, "b") == [(0,), (1,), (10,), (11,)]
    assert first.read("a").count() == first.read("b").count() == 2
    assert first.refreshed() == second and second.marks == {"job": 1}
    assert second.superseded() == first.folders("a")


def test_failed_write_publishes_no_tables(spark, first):
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        first.commit({"a": Replace(spark.range(5)), "b": Replace(failing_df)})
    assert first.refreshed() == first


def test_failed_verification_publishes_no_tables(spark, first):
    def verify(staged_tables):
        raise ValueError(f"{staged_tables['a'].count()} rows are too many")

    merges = {"a": Merge.of(spark.range(5), "id")}
    with pytest.raises(ValueError, match="5 rows"):
        commit(first, Changes(spark.range(0), merged=merges, verify=verify))
    assert first.refreshed() == first


def test_commit_from_stale_snapshot_fails(spark, first):
    first.commit({"a": Replace(spark.range(1))})
    with pytest.raises(FileExistsError):
        first.commit({"a": Replace(spark.range(9))})
    assert read_published_rows(first, "a") == [(0,)]


def test_merges_apply_in_order_and_compaction_preserves_rows(spark, tmp_path):
    snapshot = Snapshot.latest(spark, str(tmp_path)).commit(
        {"t": CreateEmpty("k int, v int")}
    )
    expected = {}
    for batch in (
        {1: 1, 2: 1},
        {2: None, 3: 2},
        {2: 3, 1: None},
        {3: None, 4: 4},
        {5: 5},
    ):
        df = spark.createDataFrame(list(batch.items()), "k int, v int")
        snapshot = snapshot.commit(
            {"t": Merge.of(scratch.materialise(df), "k", removed=isnull("v"))}
        )
        expected |= batch
        assert read_published_rows(snapshot, "t") == sorted(
            item for item in expected.items() if item[1]
        )

    compacted = compact(spark, snapshot.root)
    assert compacted.is_compact("t") and read_published_rows(compacted, "t") == [
        (2, 3),
        (4, 4),
        (5, 5),
    ]
    assert [Path(path).exists() for path in compacted.superseded()] == [True] * 5


def test_single_row_merges_rewrite_only_affected_file(spark, tmp_path):
    df = spark.range(0, 400, numPartitions=4).withColumn("v", lit(0))
    snapshot = Snapshot.latest(spark, str(tmp_path / "a b%20c")).commit(
        {"t": Replace(df)}
    )
    first_file, *other_files = sorted(snapshot.read("t").inputFiles())
    for key in range(20):
        update_df = spark.range(key, key + 1, numPartitions=1).withColumn("v", lit(1))
        snapshot = snapshot.commit({"t": Merge.of(update_df, "id")})
    assert set(other_files) < set(snapshot.read("t").inputFiles())
    assert read_published_rows(snapshot, "t") == [
        (key, int(key < 20)) for key in range(400)
    ]
    superseded = {Path(path).name for path in snapshot.superseded()}
    assert (
        Path(first_file).name in superseded
        and not {Path(f).name for f in other_files} & superseded
    )


def test_noop_writes_do_not_create_snapshot(spark, first):
    assert (
        first.commit({"a": Merge(spark.range(7, 9)), "b": Append(spark.range(0))})
        == first
    )


def test_scratch_cleanup_removes_only_tables_created_in_context(spark):
    outer_df = scratch.pin_as_table(spark.range(3))
    with scratch.short_lived_tables(spark):
        files = scratch.pin_as_table(outer_df).inputFiles()
    assert all(file.startswith("file:") for file in files) and outer_df.count() == 3
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(session, "table")


def test_materialise_truncates_lineage_with_reliable_checkpoint(spark):
    df = scratch.materialise(
        spark.range(100).groupBy((col("id") % 5).alias("key")).count()
    )
    lineage = df._jdf.queryExecution().toRdd().toDebugString()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage
