"""Shared fixtures. `TEST_DATA_DIR` is the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from tests.support.crowded import generate_crowded_clinic
from tests.support.folders import write_folder
from wardbook import build_session
from wardbook.session import MAX_GROUP_ROWS_CONF

DEFAULT_DATASETS = "crowded-1,sf0.001"


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default=DEFAULT_DATASETS,
        help="what queries are compared on: subfolders of TEST_DATA_DIR, crowded-<seed> or empty",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        names = metafunc.config.getoption("--datasets", DEFAULT_DATASETS).split(",")
        metafunc.parametrize("folder", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def dataset(spark, tmp_path_factory):
    """Return a function that resolves a dataset name to its directory, generating it if needed."""
    generated_paths = {}

    def resolve_path(name: str) -> str:
        kind, _, seed = name.partition("-")
        if kind not in ("crowded", "empty"):
            return os.path.join(os.environ["TEST_DATA_DIR"], name)
        if name not in generated_paths:
            data = generate_crowded_clinic(int(seed)) if kind == "crowded" else {}
            generated_paths[name] = write_folder(tmp_path_factory.mktemp(name), data)
        return generated_paths[name]

    return resolve_path


@pytest.fixture(scope="session")
def folder(request, dataset):
    """Return the directory of each dataset selected for query comparison with `--datasets`."""
    return dataset(request.param)


@pytest.fixture(scope="session")
def crowded(dataset):
    return dataset("crowded-1")


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark session options and restore the original values after the test."""
    original_values = {}

    def set_option(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_tasks(configure):
    """Lower the per-task group size limit so that small groups behave like hot keys at scale."""
    configure(MAX_GROUP_ROWS_CONF, 12)
