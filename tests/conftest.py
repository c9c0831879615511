import os
import uuid
from functools import partial

import pytest

from landfall.frames import small_frame
from landfall.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session(f"local[{min(8, os.cpu_count())},2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"), seed=7)


@pytest.fixture(params=["platform", "odd"])
def data_dir(request, odd_tables) -> str:
    return odd_tables if request.param == "odd" else get_data_dir("sf0.01")


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from rows and a DDL schema string."""
    return partial(small_frame, spark)


@pytest.fixture
def table_name() -> str:
    return f"t_{uuid.uuid4().hex}"
