"""Shared fixtures: the Spark session and the datasets that every query is tested against."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

import pytest

from starline.session import build_session
from starline.sources.commits import CommitLog
from starline.sources.tables import working_copy
from tests.support import company
from tests.support.awkward import edge_case_tables
from tests.support.data import Dataset, make_df


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        type=lambda names: names.split(","),
        default="sf0.001,awkward,empty",
        help="sets of tables to check queries on: folders of TEST_DATA_DIR, awkward[-SEED], empty",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize("data", metafunc.config.getoption("tables"), indirect=True)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # ``shuffled_rows`` reads every stage. At this limit, Spark evicts even the newest skipped ones.
    settings["spark.ui.retainedStages"] = "1000000"
    session = build_session("local[*]", {**settings, "spark.driver.memory": "3g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Open a dataset by name, generating it first if it does not come from TEST_DATA_DIR."""

    @cache
    def open_dataset(name):
        kind, _, seed = name.partition("-")
        if kind not in ("awkward", "empty"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.exit(
                    "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
                )
            return Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)
        tables = edge_case_tables(int(seed or 0)) if kind == "awkward" else {}
        return Dataset.write(tmp_path_factory.mktemp(kind), **tables)

    return open_dataset


@pytest.fixture
def data(request, datasets):
    return datasets(request.param)


@pytest.fixture(scope="session")
def results(spark, datasets, pytestconfig):
    """Run a query on all datasets concurrently, since small jobs mostly wait. Returns futures."""
    paths = [datasets(name).path for name in pytestconfig.getoption("tables")]

    @cache
    def run_on_all_datasets(query):
        with ThreadPoolExecutor() as pool:
            return {path: pool.submit(query, spark, path) for path in paths}

    return run_on_all_datasets


@pytest.fixture
def run(results, data):
    """Run a query and return its DataFrame for the current dataset."""
    return lambda query: results(query)[data.path].result()


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def stage_total(spark, metric, action):
    context = spark.sparkContext._jsc.sc()
    first_stage = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage, context.dagScheduler().nextStageId())
    return sum(
        getattr(context.statusStore().lastStageAttempt(n), metric)() for n in stages
    )


@pytest.fixture
def shuffled_rows(spark):
    """Run an action and return the number of shuffle records that its jobs wrote."""
    return partial(stage_total, spark, "shuffleWriteRecords")


@pytest.fixture
def scanned_rows(spark):
    """Run an action and return the number of rows that its jobs read from files."""
    return partial(stage_total, spark, "inputRecords")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse seeded with the sample company tables."""
    tables = {
        name: make_df(spark, name, rows).coalesce(1)
        for name, rows in company.TABLES.items()
    }
    return working_copy(spark, tables, tmp_path / "warehouse")


@pytest.fixture
def stopped(monkeypatch):
    """Fail the job inside the block just before its commit or, with ``after``, just after it."""
    original_commit = CommitLog.commit

    @contextmanager
    def inject_failure(after=False):
        def failing_commit(*args):
            if after:
                original_commit(*args)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(CommitLog, "commit", failing_commit)
            yield

    return inject_failure
