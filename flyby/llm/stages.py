"""Stage checkpointing for corpus jobs, so that an interrupted job resumes after the last completed stage.

Each checkpoint records its lineage: the input files, or a version of the previous stage's output. A stage is rerun
only if that has changed. Changes to a stage's own code are not detected; use a new folder or stage name for those.
"""

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from flyby.operators.frames import union_all
from flyby.sources.inputs import read_with_inferred_schema
from flyby.sources.table import VersionedTable

log = logging.getLogger(__name__)

type Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[Stage], folder: str
) -> DataFrame:
    """Run the stages in order on the ``documents`` table, checkpoint each in ``folder``, and return the final output."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    input_version = _files_checksum(docs)
    for name, stage in stages:
        checkpoint = VersionedTable(spark, f"{folder}/{name}")
        if checkpoint.version().notes.get("basis") != input_version:
            log.info("running the stage %s", name)
            checkpoint.replace(stage(spark, docs, data_dir), basis=input_version)
        docs = checkpoint.read()
        input_version = _get_result_subfolder(checkpoint)
    return docs


def stage_report(spark: SparkSession, names: Sequence[str], folder: str) -> DataFrame:
    """Report the ``rows``, remaining ``text_bytes`` and output ``path`` of each completed stage, in order.

    ``text_bytes`` is null if the stage's output has no ``text`` column.
    """

    def get_stage_stats(step: int, name: str) -> DataFrame:
        table = VersionedTable(spark, f"{folder}/{name}")
        df = table.read()
        size = (
            zeroifnull(F.sum(octet_length("text")))
            if "text" in df.columns
            else lit(None).cast("bigint")
        )
        stats = df.agg(
            lit(step),
            lit(name),
            count("*"),
            size,
            lit(f"{table.path}/{_get_result_subfolder(table)}"),
        )
        return stats.toDF("step", "stage", "rows", "text_bytes", "path")

    return union_all(
        get_stage_stats(step, name) for step, name in enumerate(names, start=1)
    ).orderBy("step")


def _get_result_subfolder(table: VersionedTable) -> str:
    """Return the single subfolder that holds a stage's output. Its name is unique to each write."""
    ((name,),) = table.version().folders.values()
    return name


def _files_checksum(scan: DataFrame) -> str:
    """Return a checksum that changes when a file with rows is added, removed or rewritten. Reads no data columns."""
    files = scan.select(scan.metadataColumn("_metadata").alias("file"))
    file_hashes = files.select(
        xxhash64(
            "file.file_path", "file.file_size", "file.file_modification_time"
        ).alias("mark")
    )
    return f"files {file_hashes.distinct().agg(bit_xor('mark')).first()[0]}"
