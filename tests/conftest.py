import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from palletrec.session import tune


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("palletrec-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    tune(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-", dir="/tmp"))
    yield session


@pytest.fixture()
def store_root(spark):
    """A fresh store folder for one test."""
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    spark.conf.set("spark.palletrec.store", root)
    return root
