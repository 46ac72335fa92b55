"""Shared pytest fixtures."""

from __future__ import annotations

import pytest

from crossfoot.plans.workspace import Workspace
from crossfoot.session import build_session, scoped_settings
from crossfoot.sources.files import Folder
from tests.awkward import make_edge_case_tables
from tests.support import Stopped, get_test_data_dir, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in make_edge_case_tables(seed=1).items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def sample_folder():
    return get_test_data_dir("sf0.01")


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(spark, request):
    """Yield each input folder. Edge-case tables run with auto-broadcast off, like large tables."""
    no_broadcast_settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with scoped_settings(
        spark, no_broadcast_settings if request.param == "awkward" else {}
    ):
        yield request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def stop_at_write(monkeypatch):
    """Return a function that makes a job fail once, just before its n-th table write commits."""
    original_publish = Folder.publish_text

    def inject_failure(write_number: int) -> None:
        countdown = iter(range(write_number - 1, -1, -1))

        def publish_or_stop(self, name, text):
            if next(countdown, None) == 0:
                raise Stopped
            original_publish(self, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_stop)

    return inject_failure
