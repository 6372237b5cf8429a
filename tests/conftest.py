import json
import os

import pytest

from costloom.operators.skew import GROUP_LIMIT_SETTING
from costloom.runtime.runs import Workspace
from costloom.session import build_session, settings
from costloom.sources.tables import Tables
from tests.messy import generate_messy_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_rows(seed=7))


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Factory for input tables from lists of partial rows. Omitted tables are empty, except for a valid default template."""
    return lambda **rows_by_table: Tables(
        spark, write_tables(tmp_path_factory.mktemp("input"), **rows_by_table)
    )


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out put"), str(tmp_path / "state"))


@pytest.fixture
def events_of(spark, tmp_path_factory):
    """Return a function that runs an action and captures the Spark events logged during it."""

    def capture_events(action):
        context = spark._jsc.sc()
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        return list(map(json.loads, (log_dir / "log").read_bytes().splitlines()))

    return capture_events


@pytest.fixture
def tiny_groups(spark):
    """Lower the skew threshold so groups of more than five rows are treated as too large for one task."""
    with settings(spark, {GROUP_LIMIT_SETTING: "5"}):
        yield
