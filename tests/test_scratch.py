import threading
import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from footfall.scratch import materialize, materialized, scratch_scope, get_shared_folder
from footfall.session import run_concurrently
from footfall.sources.files import HadoopPath


def file_of(rows) -> Path:
    return Path(urlsplit(rows.inputFiles()[0]).path)


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    assert file_of(materialize(spark.range(1))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_file = file_of(materialize(spark.range(1)))
    with pytest.raises(KeyError), scratch_scope(spark):
        (scoped_file,) = map(
            file_of, run_concurrently(spark, [partial(materialize, spark.range(1))])
        )
        assert scoped_file.exists()
        raise KeyError
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_materialized_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    @materialized
    def double_ids(rows):
        intermediate_dfs.append(materialize(rows))
        return intermediate_dfs[0].selectExpr("2 * id")

    assert double_ids(spark.range(2, 3)).first()[0] == 4
    assert not file_of(intermediate_dfs[0]).exists()


def test_as_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError), HadoopPath(
        spark, str(tmp_path)
    ).as_temporary_folder():
        pass
    assert tmp_path.exists()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = threading.Event()

    def slow_action() -> None:
        time.sleep(0.2)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert finished.is_set()
