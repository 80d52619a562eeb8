import os
from functools import partial
from itertools import count

import pytest

from tenantlens.session import build_session
from tenantlens.sources.outputs import OutputFolder
from tests import builders
from tests.awkward import generate_edge_case_rows


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Reduce codegen and JIT overhead, which dominates the runtime of many short queries.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cramped(spark):
    """Return a session that simulates large tables: auto-broadcast off and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample organisation's tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small edge-case tables with nulls, ties, duplicates, cycles and boundary values."""
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes input tables to a new directory; omitted tables are empty."""
    counter = count()
    return lambda **rows_by_table: builders.write_tables(
        tmp_path / f"tables{next(counter)}", **rows_by_table
    )


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return partial(builders.frame, spark)


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "out"))
