import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from caudal.session import build_session
    lake = tmp_path_factory.mktemp("lake")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.caudal.lakeRoot": str(lake),
                                   "spark.checkpoint.dir": str(lake / "_checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def fresh_lake(spark, tmp_path):
    """Point the session's lake root at an empty folder for one test."""
    from caudal.sources.lake import LAKE_ROOT_CONF
    before = spark.conf.get(LAKE_ROOT_CONF)
    spark.conf.set(LAKE_ROOT_CONF, str(tmp_path / "lake"))
    yield tmp_path / "lake"
    spark.conf.set(LAKE_ROOT_CONF, before)
