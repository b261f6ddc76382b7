import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallynet.session import build_session
from tallynet.sources.schemas import TABLE_SCHEMAS
from tests.events import event_log_settings
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import LARGE_DATA_SETTINGS, get_sample_data_dir, settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR that the jobs are tested on",
    )
    parser.addoption(
        "--no-odd-rows", action="store_true", help="use those tables as they are"
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="force the strategies meant for large data",
    )


def pytest_make_parametrize_id(argname):
    return "sql" if argname == "sql" else None


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use an unusual UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            **event_log_settings(tmp_path_factory.mktemp("events")),
            **(
                LARGE_DATA_SETTINGS if request.config.getoption("--as-if-large") else {}
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test twice: with the session defaults, then with broadcasts disabled and every group over the row limit."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield request.param


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return the sample table directory, with ``EDGE_CASE_ROWS`` appended unless ``--no-odd-rows`` is set."""
    source_dir = get_sample_data_dir(request.config.getoption("--tables"))
    if request.config.getoption("--no-odd-rows"):
        return str(source_dir)
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    yield connection
    connection.close()


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
