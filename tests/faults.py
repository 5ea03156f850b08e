"""Fault injection helpers that simulate commit and task failures."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from flyby.sources.files import CommitLog

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def fail_at_commit(table_path: str, *, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before or after a table commit, once the data files are written."""
    original_write = CommitLog.write

    def write_with_failure(commit_log: CommitLog, version: int, entry: dict) -> None:
        is_target_table = commit_log.folder.startswith(f"{table_path}/")
        if after or not is_target_table:
            original_write(commit_log, version, entry)
        if is_target_table:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        monkeypatch.setattr(CommitLog, "write", write_with_failure)
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)
