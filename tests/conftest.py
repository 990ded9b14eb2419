import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from tracelens.session import build_session
    session = build_session("local[4]", "tracelens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tracelens-ckpt-"))
    yield session
    session.stop()
