import os
import tempfile

import pytest

from lotprice.session import build_session

RAW_SCHEMA = ("reading_id bigint, SystemCodeNumber string, Capacity bigint, Occupancy bigint, "
              "VehicleType string, TrafficConditionNearby string, QueueLength bigint, "
              "IsSpecialDay bigint, LastUpdatedDate string, LastUpdatedTime string")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture()
def raw(spark):
    def make(rows):
        return spark.createDataFrame(rows, RAW_SCHEMA)
    return make
