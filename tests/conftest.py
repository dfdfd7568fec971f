from __future__ import annotations

import os
from pathlib import Path

import pytest

from siteledger import build_session, derive_ledger
from tests.awkward import generate_edge_case_tables
from tests.building import write_inputs

pytest.register_assert_rewrite("tests.comparing")

# The tests run thousands of tiny jobs, which finish before the C2 JIT compiler would pay off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session without auto-broadcast or partition coalescing, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs_of(tmp_path_factory):
    """Factory that writes a new input directory and returns its path. Omitted tables are empty."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def ledger_of(spark, inputs_of):
    return lambda **tables: derive_ledger(spark, inputs_of(**tables))
