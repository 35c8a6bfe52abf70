import os
from pathlib import Path

import pytest

from decklens.operators import joins
from decklens.session import build_session
from decklens.sources.files import Folder
from decklens.sources.table_folder import Transaction
from tests.odd_rows import make_edge_case_tables
from tests.support import write_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a large UTC offset to expose any dependence on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def landings(data_root, tmp_path_factory):
    """Return landing folders by name: sample telemetry, synthetic edge cases, and an empty dataset."""
    edge_cases = make_edge_case_tables()
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": write_landing(tmp_path_factory.mktemp("odd"), **edge_cases),
        "empty": write_landing(
            tmp_path_factory.mktemp("empty"), mapping_files=edge_cases["mapping_files"]
        ),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, landings):
    return landings[request.param]


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths by disabling broadcast joins and shuffle partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that runs a job and injects a failure just before it writes the named table or `manifest`."""

    def run_with_failure(step, job):
        real_append = Transaction.append

        def interrupt(*_):
            raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(
                Transaction,
                "append",
                lambda *args: interrupt() if args[1] == step else real_append(*args),
            )
            if step == "manifest":
                patch.setattr(Folder, "create_text", interrupt)
            job()

    return run_with_failure
