import os
from pathlib import Path

import pytest

from tests.support.awkward_rows import EDGE_CASE_ROWS
from tests.support.compare import get_query_plan
from tests.support.tables import read_rows, write_tables
from tillstone.operators import joins
from tillstone.runtime import sizing
from tillstone.runtime.session import local_session
from tillstone.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {"spark.sql.warehouse.dir": str(base_dir / "warehouse")}
    # The tests run thousands of tiny jobs, which are fastest with only the JVM's C1 JIT compiler.
    session = local_session(4, "4g", spark_conf, jvm_options="-XX:TieredStopAtLevel=1")
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples, tmp_path_factory) -> str:
    """Return a directory of the sf0.001 sample tables, each extended with hand-written edge-case rows."""
    tables = {
        name: read_rows(samples / "sf0.001", name) + EDGE_CASE_ROWS[name]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory containing an empty table for every schema."""
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write during the test, including intermediate tables."""
    plans, writer_cls = [], type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def record_plan_and_write(self, *args, **kwargs):
        plans.append(get_query_plan(self._df))
        return original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", record_plan_and_write)
    return plans


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table query plans on small inputs by disabling auto-broadcast joins and splitting skewed keys."""
    monkeypatch.setattr(joins, "UNSPLIT_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 3)
    monkeypatch.setattr(sizing, "shuffle_partitions", lambda session: 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
