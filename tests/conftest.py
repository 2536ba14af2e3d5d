import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartwright.operators import joins
from cartwright.session import build_session
from cartwright.sources.warehouse import Warehouse
from tests.awkward_shop import generate_edge_case_shop
from tests.support import SimulatedCrash, Tables, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a non-UTC time zone and Turkish locale; neither may affect results."""
    settings = {
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
            for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> Tables:
    return generate_edge_case_shop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, awkward: Tables) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"), awkward, files=3)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def set_conf(key: str, value: object) -> None:
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small tables through the large-table code paths: shuffle joins with salted hot keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)


@pytest.fixture
def stop_before(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that injects one crash between writing and publishing a table's rows."""
    original_publish = Warehouse.publish

    def inject_crash(table: str, after: int = 0) -> None:
        crash_schedule = iter([False] * after + [True])

        def publish_or_crash(self, name, draft, **options):
            if name == table and draft.folders and next(crash_schedule, False):
                raise SimulatedCrash(f"stopped before {table}")
            original_publish(self, name, draft, **options)

        monkeypatch.setattr(Warehouse, "publish", publish_or_crash)

    return inject_crash
