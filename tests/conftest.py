import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from gridrollup.session import checkpoint_root, configure


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("gridrollup-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    # Uses the session's spark.checkpoint.dir; a private folder only when unset.
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gridrollup-case-")


def messages_frame(spark, bodies, topic="t", partition=0, start_offset=0, sent_at=None):
    """Topic records from (sent_at text, body) pairs or bodies (all sent at one time)."""
    from gridrollup.schemas import MESSAGES
    rows = []
    for i, b in enumerate(bodies):
        sent, body = b if isinstance(b, tuple) else (sent_at or "2024-02-01 00:00:00", b)
        rows.append((topic, partition, start_offset + i, sent, body))
    df = spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset bigint, sent string, value string")
    from pyspark.sql import functions as F
    return df.select("topic", "topic_partition", "msg_offset", F.to_timestamp("sent").alias("sent_at"), "value") \
             .select(*MESSAGES.fieldNames())
