from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from cardledger.operators.lineage import materialize, materialized, get_shared_dir


def make_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
    assert not any(Path(urlsplit(file).path).exists() for file in df.inputFiles())


def test_checkpoint_dir_is_optional_in_local_mode():
    assert Path(
        urlsplit(get_shared_dir(make_session_without_checkpoint_dir("local[8]"))).path
    ).is_dir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_checkpoint_dir_is_required_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_checkpoint_dir(master))
