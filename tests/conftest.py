import os
import threading

import pytest
from pyspark.sql import SparkSession

from tillroll.session import default_settings

# Disable the optimizing JIT compiler, whose overhead would dominate runtime on tiny inputs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="the folder under TEST_DATA_DIR to use"
    )


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(request, data_dir):
    return os.path.join(data_dir, request.config.getoption("--tables", "sf0.001"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession at UTC+05:30. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[6]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def several_partitions(spark):
    """Disable AQE partition coalescing so tiny tables span multiple partitions like large ones."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def shuffles_keep_getting_lost(spark):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        # Back off exponentially so that jobs can still finish on slow machines.
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.2

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
