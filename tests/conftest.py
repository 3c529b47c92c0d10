import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy
from functools import cache
from pathlib import Path
from types import ModuleType

import pytest

from erari.session import build_session
from erari.sinks.tables import StoredTable, Table
from erari.sources.inputs import Inputs
from tests.building import write_inputs
from tests.comparing import Record, list_queries, records
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny queries, for which the JVM's optimizing compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of generated input tables for twenty organizations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", params=["odd", "sample"])
def folder(request) -> str:
    """Parametrize a test over the edge-case and sample input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(spark) -> Callable[[Callable, str], list[Record]]:
    """Return a function that gets a query's result rows for an input directory.

    A package's queries run concurrently because small queries leave cores idle.
    """

    @cache
    def run_queries(module: ModuleType, input_dir: str) -> dict[Callable, Future]:
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {
                query: pool.submit(lambda q: records(q(spark, input_dir)), query)
                for query in list_queries(module)
            }

    return lambda query, input_dir: deepcopy(
        run_queries(inspect.getmodule(query), input_dir)[query].result()
    )


@pytest.fixture
def inputs_of(spark, tmp_path_factory) -> Callable[..., Inputs]:
    """Return a factory that builds ``Inputs`` from rows keyed by table name."""
    return lambda **tables: Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("input"), **tables)
    )


class JobKilledError(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def stop_before(monkeypatch):
    """Inject and expect a job failure after a table's rows are written but before they are marked complete."""

    @contextmanager
    def inject_failure(table: Table) -> Iterator[None]:
        original_add_load = StoredTable._add_load

        def add_load_or_fail(stored_table: StoredTable, load, markers):
            if stored_table.table != table:
                return original_add_load(stored_table, load, markers)
            original_add_load(stored_table, load, markers[:-1])
            raise JobKilledError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(StoredTable, "_add_load", add_load_or_fail)
            yield

    return inject_failure
