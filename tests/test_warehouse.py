from pathlib import Path
from types import SimpleNamespace

import pytest

from lendkit import Warehouse
from lendkit.schema import FACT, Field, Table
from lendkit.session import new_scratch_path, get_checkpoint_dir
from lendkit.sources import files
from tests.builders import loans
from tests.comparing import sorted_rows


def test_snapshot_tables_are_published_atomically(spark, target):
    with target.publish("job") as snapshot:
        snapshot.write("first", spark.range(1))
        assert not Warehouse(spark, target.root).holds("first")
        snapshot.write("second", spark.range(2))
    reopened = Warehouse(spark, target.root)
    assert (reopened.read("first").count(), reopened.read("second").count()) == (1, 2)
    assert reopened.has_published("job") and not reopened.has_published("other")


def test_interrupted_job_preserves_existing_table_and_can_be_retried(spark, target):
    target.replace("numbers", spark.range(1))
    with pytest.raises(InterruptedError), target.publish("job") as snapshot:
        snapshot.write("numbers", spark.range(2))
        raise InterruptedError
    reopened = Warehouse(spark, target.root)
    assert reopened.read("numbers").count() == 1
    reopened.replace("numbers", spark.range(3))
    assert Warehouse(spark, target.root).read("numbers").count() == 3


def test_stale_writer_fails_instead_of_replacing_newer_tables(spark, target):
    Warehouse(spark, target.root).replace("numbers", spark.range(1))
    with pytest.raises(RuntimeError, match="another job"):
        target.replace("numbers", spark.range(2))
    assert Warehouse(spark, target.root).read("numbers").count() == 1


def test_only_one_concurrent_publish_succeeds(spark, target, monkeypatch):
    original_create_file = files.create_file

    def create_after_concurrent_publish(*args):
        monkeypatch.undo()
        Warehouse(spark, target.root).replace("numbers", spark.range(1))
        original_create_file(*args)

    monkeypatch.setattr(files, "create_file", create_after_concurrent_publish)
    with pytest.raises(RuntimeError, match="another job"):
        target.replace("numbers", spark.range(2))
    assert Warehouse(spark, target.root).read("numbers").count() == 1


def test_empty_commit_marker_from_interrupted_job_is_ignored(spark, target):
    target.replace("numbers", spark.range(1))
    Path(target.root, "_published", "00000002").touch()
    reopened = Warehouse(spark, target.root)
    assert reopened.read("numbers").count() == 1
    reopened.replace("numbers", spark.range(3))
    assert Warehouse(spark, target.root).published_jobs() == ["numbers", "numbers"]


def test_replacing_table_from_itself_preserves_snapshot_isolation(make_warehouse):
    warehouse = make_warehouse(fact_loans=loans({}, {}, {}))
    original_star = warehouse.star()
    warehouse.replace(FACT.name, warehouse.read(FACT).where("loan_id > 1"))
    assert (original_star.detail().count(), warehouse.star().detail().count()) == (3, 2)


def test_read_appended_returns_rows_from_all_snapshots(spark, target):
    log_table = Table("log", (Field("id", "bigint"),))
    assert target.read_appended(log_table).count() == 0
    for start in (0, 10):
        target.replace(log_table.name, spark.range(start, start + 2))
    assert sorted_rows(target.read_appended(log_table)) == [(0,), (1,), (10,), (11,)]


def test_missing_table_and_invalid_job_name_raise(target):
    with pytest.raises(FileNotFoundError, match="fact_loans"):
        target.read(FACT)
    with pytest.raises(ValueError), target.publish("../elsewhere"):
        pass


def make_stub_session(master: str, configured_dir: str | None) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs://shared/work/")
    assert new_scratch_path(session, "x").startswith("hdfs://shared/work/lendkit-x-")
    assert new_scratch_path(session, "x") != new_scratch_path(session, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode(master):
    local_session = make_stub_session("local[2]", None)
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, None))
