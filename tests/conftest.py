import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from itemlake.scratch import CHECKPOINT_SETTING
from itemlake.session import get_session
from itemlake.sources.commit import Commit, CommitMarker
from itemlake.sources.lake import Lake
from itemlake.sources.table import Table
from tests import odd_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the paths of a realistic sample, an edge-case dataset and an empty dataset."""
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": odd_dataset.write(
            tmp_path_factory.mktemp("odd"), odd_dataset.make_tables()
        ),
        "empty": odd_dataset.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def crash_once(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that makes the named table's next write fail just before its commit, or just ``after`` it."""
    original_publish = Table._publish

    def inject_failure(name: str, after: bool = False) -> None:
        def failing_publish(
            table: Table, commit: Commit, marker: CommitMarker | None
        ) -> Commit:
            if table.name != name:
                return original_publish(table, commit, marker)
            if after:
                original_publish(table, commit, marker)
            monkeypatch.setattr(Table, "_publish", original_publish)
            raise OSError("simulated crash")

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure
