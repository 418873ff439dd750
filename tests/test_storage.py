from pathlib import Path
from types import SimpleNamespace

import pytest

from marketlens.session import (
    materialize,
    resolve_output_dir,
    get_checkpoint_dir,
    run_concurrently,
)
from marketlens.sources.storage import read_table, replace_table, superseded_folders
from tests.support import rows


def test_replace_table_replaces_all_rows_without_affecting_existing_readers(
    spark, target
):
    previous_df = replace_table(spark.range(3), target)
    replace_table(spark.range(10, 12), target)
    assert rows(read_table(spark, target)) == [(10,), (11,)]
    assert rows(previous_df) == [(0,), (1,), (2,)]


def test_read_table_ignores_incomplete_writes(spark, target):
    replace_table(spark.range(3), target)
    failing_df = spark.range(100).filter("assert_true(id < 99, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing_df, target)
    assert read_table(spark, target).count() == 3
    assert superseded_folders(spark, target) == []

    replace_table(spark.range(5), target)
    assert read_table(spark, target).count() == 5
    assert len(superseded_folders(spark, target)) == 2


def test_replace_table_preserves_unrelated_files(spark, target):
    unrelated_file = Path(target) / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    assert replace_table(spark.range(2), target).count() == 2
    assert unrelated_file.read_text() == "keep me"


def test_read_table_raises_for_missing_table(spark, target):
    with pytest.raises(FileNotFoundError):
        read_table(spark, target)


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_checkpoint_dir(spark))
    assert resolve_output_dir(spark, "s3a://bucket/marts") == "s3a://bucket/marts"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_materialized_rows_are_not_recomputed(spark):
    uuids_df = materialize(
        spark.range(20).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert rows(uuids_df) == rows(uuids_df.filter("true"))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, {"a": spark.range(2).count, "b": lambda: 5}) == {
        "a": 2,
        "b": 5,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
