import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tables(data_dir, pytestconfig) -> str:
    return str(data_dir / pytestconfig.getoption("--scale"))


@pytest.fixture(scope="session")
def stored(tables):
    """Return a function that reads columns of an input table as tuples, without Spark."""

    def read_columns(table: str, *columns: str) -> list[tuple]:
        values = pq.read_table(
            f"{tables}/{table}.parquet", columns=list(columns)
        ).to_pydict()
        return list(zip(*values.values()))

    return read_columns
