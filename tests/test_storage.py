from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from clinlake import storage


def get_input_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir)
        for path in get_input_paths(storage.materialize(spark.range(3)))
    )


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(cluster_session)


def test_list_names_sorts_results_and_handles_glob_characters_in_path(spark, tmp_path):
    directory = str(tmp_path / "lake [a] {b}")
    assert storage.list_names(spark, directory) == []
    for name in ("03", "01", "10", "02"):
        storage.touch(spark, f"{directory}/{name}")
    assert storage.list_names(spark, directory) == ["01", "02", "03", "10"]


def test_short_lived_scratch_removes_only_its_own_files(spark):
    retained_paths = get_input_paths(storage.materialize(spark.range(3)))
    with storage.short_lived_scratch(spark):
        temp_paths = get_input_paths(storage.materialize(spark.range(3)))
    assert temp_paths and not any(path.exists() for path in temp_paths)
    assert retained_paths and all(path.exists() for path in retained_paths)


def test_materialize_steps_keeps_result_and_removes_intermediate_files(spark):
    intermediate_dfs = []

    def run_job():
        intermediate_dfs.append(storage.materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    result_df = storage.materialize_steps(spark, run_job)
    assert result_df.count() == 2 and not any(
        path.exists() for path in get_input_paths(intermediate_dfs[0])
    )
