import os
from pathlib import Path

import pytest

from tierline.folders import generate_unique_name
from tierline.operators import timeline
from tierline.plans.environment import Environment
from tierline.session import build_session
from tierline.sinks.tables import Warehouse

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "scratch"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Use all cores and allow one retry per task.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "tables"), prefix=f"{generate_unique_name('test')}_"
    )


@pytest.fixture
def environment(warehouse):
    return Environment(warehouse, "dev")


@pytest.fixture(params=["no key is hot", "the busy keys are hot"])
def either_plan(request, monkeypatch):
    """Run a test twice: with plain window functions, and with hot keys split into time slices to handle skew."""
    if request.param == "the busy keys are hot":
        monkeypatch.setattr(timeline, "HOT_KEY_ROWS", 30)
