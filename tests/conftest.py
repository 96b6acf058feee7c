"""Shared pytest fixtures: a local Spark session and common test inputs."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from entrymart.plans.dimensions import CodeDimensions
from entrymart.session import create_session
from tests import dirty_tables
from tests.samples import CODE_LIST, airport_line, city_line, numbered_lines, records

_SETTINGS_TEMPLATE = """
[inputs]
records = {folder}/records
code_list = {folder}/labels.sas
cities = {folder}/cities.csv
airports = {folder}/airports.csv
[outputs]
star = {folder}/out/star
published = {folder}/out/published
runs = {folder}/out/runs
[warehouse]
database = {database}
location = {folder}/out/warehouse
[daily]
retry_delay_seconds = 0
"""


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return dirty_tables.write(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def dims(spark: SparkSession) -> CodeDimensions:
    """Build the dimensions from the sample code list."""
    return CodeDimensions.from_lines(numbered_lines(spark, CODE_LIST))


@pytest.fixture
def settings_file(spark: SparkSession, tmp_path: Path) -> str:
    """Write settings and inputs to ``tmp_path``: two valid visits, a duplicate, and one with an unknown port."""
    visits = [
        {"cicid": 1},
        {"cicid": 1},
        {"cicid": 2, "i94port": "BBB", "i94mon": 5.0},
        {"cicid": 3, "i94port": "XXX"},
    ]
    records(spark, *visits).write.parquet(str(tmp_path / "records"))
    files = {
        "labels.sas": CODE_LIST,
        "cities.csv": f"header\n{city_line('Alder')}\na broken line\n",
        "airports.csv": f"header\n{airport_line('K1')}\n",
        "entrymart.ini": _SETTINGS_TEMPLATE.format(
            folder=tmp_path, database=f"mart_{uuid.uuid4().hex}"
        ),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    return str(tmp_path / "entrymart.ini")
