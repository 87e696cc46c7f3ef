import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from dockfeeds import session as S


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark = S.build(
        "local[8]",
        app_name="dockfeeds-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))},
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_dir():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return base


def files_df(spark, bodies, network="net-1", feed="availability", start_id=1):
    """A stored-files table from (name, body) pairs or bodies alone."""
    rows = []
    for i, item in enumerate(bodies):
        name, body = item if isinstance(item, tuple) else (f"2024-01-01-0800{i:02d}-{feed}.txt", item)
        rows.append((start_id + i, network, f"feeds/{network}/{feed}/{name}", None, len(body.encode()), body))
    return spark.createDataFrame(
        rows, "file_id bigint, network string, path string, modified_at timestamp, size_bytes bigint, body string"
    )
