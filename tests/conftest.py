from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tests.support import write_shop
from tillworks import build_session
from tillworks.sources.files import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def shop_with(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given rows as a shop dataset and returns its directory."""
    counter = count()
    return lambda **tables: write_shop(tmp_path / f"shop{next(counter)}", **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopped_before_publishing(monkeypatch) -> Callable[[], AbstractContextManager]:
    """Provide a context in which a job writes all its tables but fails to write its manifest."""

    def raise_error(*_: object) -> None:
        raise RuntimeError("stopped by the test")

    @contextmanager
    def fail_manifest_write() -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "create_text", raise_error)
            yield

    return fail_manifest_write
