import os
import tempfile

import pytest

from forecastflow.session import get_session
from forecastflow.sources import schemas


@pytest.fixture(scope="session")
def spark():
    session = get_session(master="local[4]", shuffle_partitions=8,
                          conf={"spark.sql.session.timeZone": "UTC"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forecastflow-test-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    """The small tables with nulls, repeated rows and repeated keys, kept beside the scale folders."""
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip(f"no odd tables at {path}")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="forecastflow-case-", dir="/tmp")


def write_tables(spark, root, tables):
    """Write small tables given as lists of tuples in declared column order to ``root``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.DECLARED[name]).coalesce(1) \
             .write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
