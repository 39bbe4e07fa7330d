from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tests.building import clients, day, dump_document, item, ticket, write_files
from tillroll import workspace
from tillroll.plans.dump_jobs import DumpSource, dump_to_recommendations
from tillroll.session import run_concurrently, default_settings
from tillroll.sources import filesystem


def make_stub_session(master, conf):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_temp_path_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {workspace.CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert workspace.new_temp_path(cluster_session, "x").startswith("hdfs:///shared/x-")


def test_only_local_session_falls_back_to_temp_dir():
    assert workspace.get_shared_folder(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_folder(make_stub_session("yarn", {}))


def test_default_settings_preserve_explicit_values_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(explicit_key)
    with default_settings(spark, {explicit_key: "99", unset_key: "99"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_value,
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_cleanup_removes_only_data_staged_inside_context(spark, output):
    df = spark.range(1)
    retained_dfs = [workspace.stage(df, "before")]
    with workspace.short_lived_stages():
        [staged_df] = run_concurrently(spark, lambda: workspace.stage(df, "inside"))
        retained_dfs.append(workspace.save(df, output))
    assert not filesystem.exists(spark, staged_df.inputFiles()[0])
    assert [retained_df.count() for retained_df in retained_dfs] == [1, 1]


def test_batch_job_cleans_up_staged_data_and_checkpoints(spark, tmp_path, output):
    source = DumpSource(
        write_files(tmp_path / "dump", a=dump_document(ticket(1, item("A"))))
    )
    initial_entries = filesystem.list_names(spark, workspace.get_shared_folder(spark))
    result = dump_to_recommendations(spark, source, output, day(0), 1, clients(1))
    # MLlib retains its last checkpoint and leaves removal to Spark's ContextCleaner.
    [remaining_entry] = set(
        filesystem.list_names(spark, workspace.get_shared_folder(spark))
    ) - set(initial_entries)
    assert remaining_entry.startswith("rdd-")
    assert result.overview().count() == 4


def test_default_setting_persists_until_last_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(default_settings(spark, {conf_key: "99"}))
        second_stack.enter_context(default_settings(spark, {conf_key: "99"}))
        first_stack.close()
        assert spark.conf.get(conf_key) == "99"
    assert spark.conf.get(conf_key, None) is None
