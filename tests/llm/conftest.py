import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def large_plan(configure):
    """Simulate the query plans of a large corpus by disabling automatic broadcast joins and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 4)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
