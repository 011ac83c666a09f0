import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.builders import write_tables
from tests.messy import generate_dirty_tables
from waveplan.session import build_session
from waveplan.sources.warehouse import Warehouse

# Each Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

SHORT_JOB_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once. Its time zone exposes DST bugs that UTC would hide."""
    spark_dir = tmp_path_factory.mktemp("spark")
    jvm_options = f"-Duser.timezone=America/New_York -Dderby.system.home={spark_dir} {SHORT_JOB_JVM_OPTIONS}"
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.buffer.pageSize": "1m",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Create a session that simulates cluster scale on small data, with many partitions and no auto-broadcast."""
    session = spark.newSession()
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for key, value in scaled_down_conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Create a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic sample dataset of about a thousand users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
