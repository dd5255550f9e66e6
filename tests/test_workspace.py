"""Tests for output and scratch directories, session helpers and settings."""

from __future__ import annotations

import math
from contextlib import ExitStack
from pathlib import Path
from threading import Event
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from wattledger import Settings
from wattledger.session import configured, meanwhile
from wattledger.workspace import Output, get_shared_folder, staged


def test_output_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        Output(spark, tmp_path)
    assert [entry.name for entry in tmp_path.iterdir()] == ["thesis.txt"]


def test_output_defaults_to_unique_path_in_shared_directory(spark):
    first, second = Output(spark), Output(spark)
    assert first.uri != second.uri
    assert first.uri.startswith(get_shared_folder(spark).uri)


def test_save_can_overwrite_its_source_and_keeps_a_backup(spark, output_dir):
    output = Output(spark, output_dir)
    original_df = output.save("views/numbers", spark.range(3))
    assert output.save("views/numbers", original_df.filter("id > 0")).count() == 2
    (backup_dir,) = (output_dir / "replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_failed_save_preserves_existing_table(spark, output_dir):
    output = Output(spark, output_dir)
    original_df = output.save("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        output.save(
            "numbers",
            spark.range(3).select(F.raise_error("stopped").cast("int").alias("id")),
        )
    assert original_df.count() == 3
    assert not list(output_dir.glob("_writing*"))


def test_shared_directory_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        data_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 3
    assert not data_file.parent.exists()


def test_session_config_is_restored_after_exception(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(InterruptedError), configured(spark, {conf_key: 1}):
        assert spark.conf.get(conf_key) == "1"
        raise InterruptedError
    assert spark.conf.get(conf_key) == original_value


def test_settings_from_environment_preserve_zero():
    env_vars = {"FIXED_PRICE": "0", "SPOT_MARGIN": "", "YEAR": "2025,2026"}
    assert Settings.from_environment(env_vars) == Settings(
        fixed_price=0.0, spot_margin=0.6, years=(2025, 2026)
    )


def test_settings_reject_nan_price():
    with pytest.raises(ValueError, match="spot_margin"):
        Settings(spot_margin=math.nan)


def test_overlapping_config_overrides_restore_original_value(spark):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key)
    with ExitStack() as outer_stack:
        outer_stack.enter_context(configured(spark, {conf_key: 3}))
        with configured(spark, {conf_key: 3}):
            outer_stack.close()
    assert spark.conf.get(conf_key) == original_value


def test_background_task_runs_concurrently_and_inherits_scheduler_pool(spark):
    context = spark.sparkContext
    block_entered = Event()
    context.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        with meanwhile(
            spark,
            lambda: block_entered.wait(30)
            and context.getLocalProperty("spark.scheduler.pool"),
        ) as future:
            block_entered.set()
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)
    assert future.done() and future.result() == "nightly"


def test_caller_exception_takes_precedence_over_background_exception(spark):
    with pytest.raises(InterruptedError), meanwhile(spark, lambda: 1 / 0) as future:
        raise InterruptedError
    assert isinstance(future.exception(), ZeroDivisionError)
