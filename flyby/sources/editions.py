"""Publish plain files at stable paths for external tools, replacing them as a set without deleting old versions."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from flyby.sources.files import CommitLog, exists, list_names, move


@contextmanager
def overwrite_on_success(
    spark: SparkSession, output_dir: str, seal: str | None = None
) -> Iterator[str]:
    """Yield a hidden staging directory whose contents replace the previous version in ``output_dir`` on success.

    The previous version stays readable until then and is archived under ``_editions``. ``seal`` names the completion
    marker, which is moved out first and moved in last, so its presence indicates a complete version. Only entries
    published by this function are ever moved; a conflict with any other entry raises ``FileExistsError``.
    """
    commit_log = CommitLog(spark, f"{output_dir}/_editions")
    last_version = commit_log.last_number()
    version_dir = f"{commit_log.folder}/{last_version + 1:08d}-{uuid.uuid4().hex[:8]}"
    yield f"{version_dir}/draft"

    published_names = (
        set(commit_log.read(last_version).get("names", [])) if last_version else set()
    )
    staged_names = list_names(spark, f"{version_dir}/draft")
    if conflicts := [
        name
        for name in staged_names
        if name not in published_names and exists(spark, f"{output_dir}/{name}")
    ]:
        raise FileExistsError(
            f"{output_dir} already holds {', '.join(conflicts)} from elsewhere"
        )
    commit_log.write(
        last_version + 1, {"names": sorted(published_names.union(staged_names))}
    )
    for name in sorted(published_names, key=lambda name: name != seal):
        if exists(spark, f"{output_dir}/{name}"):
            move(spark, f"{output_dir}/{name}", f"{version_dir}/superseded/{name}")
    for name in sorted(staged_names, key=lambda name: name == seal):
        move(spark, f"{version_dir}/draft/{name}", f"{output_dir}/{name}")
