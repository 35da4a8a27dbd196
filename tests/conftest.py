import os
import sys
import time
from pathlib import Path

import pytest

# Spark hands timestamps to Python as naive local times; pin the test
# process to UTC so they compare with the UTC values the jobs compute.
os.environ["TZ"] = "UTC"
time.tzset()

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    path = f"{base.rstrip('/')}/{sf}"
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {sf} under TEST_DATA_DIR", allow_module_level=True)
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("tenderscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
