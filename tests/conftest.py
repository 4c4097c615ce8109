import os

import pytest

from spellgrid.session import local_session
from spellgrid.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to expose hidden dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return local_session(cores=8, settings=settings)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark)
