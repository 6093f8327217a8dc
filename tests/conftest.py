import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader, DataFrameWriter

from lendkit import Warehouse, build_session
from lendkit.operators import joins
from lendkit.schema import EXPORT
from lendkit.sources.warehouse import Snapshot
from tests.awkward import generate_edge_case_tables
from tests.builders import TABLES, export_rows, write_tables
from tests.comparing import NO_AUTOMATIC_BROADCAST, get_physical_plan, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample lending tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_folder(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def make_warehouse(spark, tmp_path_factory):
    """Return a factory that writes tables to a warehouse, using defaults for omitted dimensions."""
    return lambda **tables: Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("in"), **tables)
    )


@pytest.fixture
def make_star(make_warehouse):
    return lambda loans, **tables: make_warehouse(fact_loans=loans, **tables).star()


@pytest.fixture
def make_export(make_warehouse):
    return lambda *overrides: make_warehouse(loan_export=export_rows(*overrides)).read(
        EXPORT
    )


@pytest.fixture
def target(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "target"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with the default joins, then with broadcasting disabled and key salting forced."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROW_BYTES", -1)
        monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        yield request.param


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a context manager that interrupts a job after ``times`` writes to ``table``."""

    @contextmanager
    def interrupt_after(table: str, times: int = 1):
        original_write = Snapshot.write
        written_tables = []

        def write_then_interrupt(snapshot, name, *args):
            result = original_write(snapshot, name, *args)
            written_tables.append(name)
            if written_tables.count(table) >= times:
                raise InterruptedError("stopped by the test")
            return result

        with monkeypatch.context() as patch:
            patch.setattr(Snapshot, "write", write_then_interrupt)
            yield

    return interrupt_after


@pytest.fixture
def dying_tasks(spark, monkeypatch, tmp_path):
    """Fail the first attempt of each task that reads Parquet, after it has emitted some rows.

    This includes reads of a job's intermediate tables. Yields a function that counts the failures.
    """
    original_read = DataFrameReader.parquet

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for index, batch in enumerate(batches):
            if index == 2 and task_context.attemptNumber() == 0:
                Path(tmp_path, f"died-{task_context.taskAttemptId()}").touch()
                raise OSError("killed by the test")
            yield batch

    def read_with_failures(reader, *paths):
        df = original_read(reader, *paths)
        return df.mapInArrow(fail_first_attempt, df.schema)

    monkeypatch.setattr(DataFrameReader, "parquet", read_with_failures)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        yield lambda: len(list(tmp_path.glob("died-*")))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent DataFrame write."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
