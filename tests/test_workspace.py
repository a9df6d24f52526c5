"""Tests for intermediate result storage and input repartitioning."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablewright import workspace
from tablewright.plans.debt.agencies import top_agencies_paid
from tablewright.session import sized_shuffles
from tablewright.sources import filesystem
from tablewright.workspace import rolling_stash, settings
from tests.support import get_physical_plan


def test_stash_writes_to_checkpoint_dir_and_truncates_lineage(spark):
    stashed_df = workspace.stash(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stashed_df.inputFiles()
    )
    assert "Range" not in get_physical_plan(stashed_df)


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(workspace.stash(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert workspace.materialize_result(spark, compute).count() == 2
    assert not filesystem.glob_paths(spark, intermediate_dfs[0].inputFiles()[0])


def test_step_cleans_up_only_its_own_results(spark):
    outer_df = workspace.stash(spark.range(1))
    with workspace.step(spark):
        (step_df,) = workspace.run_concurrently(
            spark, lambda: workspace.stash(spark.range(1))
        )
        assert filesystem.glob_paths(spark, step_df.inputFiles()[0])
    assert not filesystem.glob_paths(spark, step_df.inputFiles()[0])
    assert outer_df.count() == workspace.stash(spark.range(1)).count() == 1


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), filesystem.temporary_folder(
        spark, str(tmp_path)
    ):
        pass
    assert tmp_path.exists()


def test_scratch_path_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.tablewright.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.make_scratch_path(spark, "rows")


def test_repartitions_only_inputs_with_low_read_parallelism(spark, tmp_path):
    df = spark.range(2_000_000, numPartitions=1).selectExpr("xxhash64(id) AS x")
    df.write.option("parquet.block.size", 2**20).parquet(str(tmp_path / "row_groups"))
    for splittable_df in (
        workspace.stash(df.repartition(64)),
        spark.read.parquet(str(tmp_path / "row_groups")),
    ):
        with settings(spark, {"spark.sql.files.openCostInBytes": "1000"}):
            assert workspace.repartition_for_parallelism(splittable_df) is splittable_df
    single_row_group_df = workspace.repartition_for_parallelism(workspace.stash(df))
    assert ("Exchange" in get_physical_plan(single_row_group_df)) == (
        spark.sparkContext.defaultParallelism >= 4
    )


@pytest.mark.parametrize(
    ("chosen", "size", "expected"),
    [(None, 2**40, 2**14), (None, 10**14, 10**5), (7, 2**40, 7)],
)
def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, chosen, size, expected
):
    config_key = "spark.sql.shuffle.partitions"
    with settings(spark, {config_key: chosen or 1}):
        if chosen is None:
            spark.conf.unset(config_key)
        with sized_shuffles(spark, size):
            assert int(spark.conf.get(config_key)) == expected
        assert spark.conf.get(config_key, None) == (chosen and str(chosen))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, spark.range(5).count, spark.range(2).count
    ) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_report_prunes_unused_columns(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(top_agencies_paid(spark, data_dir))
    assert (
        "struct<id:bigint,receptor:bigint>" in plan
        and "struct<proceso:bigint,estado:bigint>" in plan
    )


def test_rolling_stash_keeps_only_latest_result(spark):
    with rolling_stash(spark) as stash:
        df = stash(spark.range(3))
        stash_dir = Path(urlparse(df.inputFiles()[0]).path).parents[2]
        for _ in range(2):
            df = stash(df.selectExpr("id + 1 AS id"))
            assert len(list(stash_dir.iterdir())) == 1
        assert sorted(row.id for row in df.collect()) == [2, 3, 4]
    assert not stash_dir.exists()
