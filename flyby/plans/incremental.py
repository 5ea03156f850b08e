"""Update stored tables incrementally instead of rebuilding them.

Every change is a single commit to a :class:`~flyby.sources.table.VersionedTable`, so an interrupted job never leaves
a table partially written. Jobs are idempotent: rerunning with the same input changes nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from flyby.operators.dedupe import first_per_key, last_per_key
from flyby.operators.history import build_scd2_versions
from flyby.operators.joins import (
    find_new_rows,
    null_safe_join,
    salted_join,
    split_by_candidate_keys,
)
from flyby.plans import staging, star
from flyby.plans.warehouse import DIM_OBJECT, FACT, Warehouse
from flyby.schemas import APPROACH_KEY, DAY, HAZARD, SENTRY, SIZE
from flyby.settings import Settings
from flyby.sources.scratch import temporarily_materialize
from flyby.sources.table import VersionedTable

OBJECT_STATE_COLUMNS = ("name", SIZE, HAZARD, SENTRY)


def merge_approaches(
    staged: VersionedTable,
    incoming: DataFrame,
    order: Sequence[Column | str],
    last_wins: bool,
) -> None:
    """Upsert the last (or first) incoming row per approach by ``order``, if it also outranks any existing rows.

    Only partitions with replaced rows are rewritten; others are appended to. The commit metadata lists the changed days.
    """
    deduped = (last_per_key if last_wins else first_per_key)(
        incoming, APPROACH_KEY, order
    )
    if not staged.version().folders:
        staged.replace(
            staged.arranged(deduped), **staged.version().notes | {"changed_days": None}
        )
        return

    rank = struct(*order)
    stored_rank = col("stored_rank")
    candidates, _ = split_by_candidate_keys(
        _read_matching_buckets(staged, incoming), incoming, APPROACH_KEY
    )
    existing = candidates.groupBy(*APPROACH_KEY).agg(
        (F.max(rank) if last_wins else F.min(rank)).alias("stored_rank"),
        count("*").alias("stored_rows"),
        # The set is bounded by the number of calendar days, regardless of the duplicate count.
        collect_set(DAY).alias("stored_days"),
    )
    should_upsert = stored_rank.isNull() | (
        rank > stored_rank if last_wins else rank < stored_rank
    )
    with temporarily_materialize(
        null_safe_join(deduped, existing, APPROACH_KEY, "left").filter(should_upsert),
        "merge",
    ) as changes:
        _apply_changes(staged, changes)


def _read_matching_buckets(staged: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Read the buckets matching the incoming rows across all days, since a correction may change an approach's date."""
    if len(staged.partition_by) == 1:
        return staged.read()
    buckets = {name.partition("/")[2] for name in staged.partitions_of(incoming)}
    return staged.read(
        {name for name in staged.version().folders if name.partition("/")[2] in buckets}
    )


def _apply_changes(staged: VersionedTable, changes: DataFrame) -> None:
    new_and_old_days = array_prepend(coalesce("stored_days", array()), col(DAY))
    affected_partitions = (
        changes.select(
            *APPROACH_KEY, "source", posexplode(new_and_old_days).alias("position", DAY)
        )
        .groupBy(
            col(DAY).cast("string").alias("day"),
            staged.partition().alias("partition"),
            "source",
        )
        .agg(bool_or(col("position") > 0).alias("loses_rows"))
        .collect()
    )
    if not affected_partitions:
        return
    partitions_to_rewrite = {
        row.partition for row in affected_partitions if row.loses_rows
    }
    replaced_keys = changes.filter(col("stored_rows") > 0).select(
        *APPROACH_KEY, "stored_rows"
    )
    # Most rows in a rewritten partition are unaffected and are copied to the new files without a shuffle.
    candidates, unaffected = split_by_candidate_keys(
        staged.read(partitions_to_rewrite), replaced_keys, APPROACH_KEY
    )
    retained = salted_join(
        candidates,
        replaced_keys,
        APPROACH_KEY,
        matches="stored_rows",
        row_id=staging.SOURCE_COLUMNS,
        how="left_anti",
    )
    merged = unaffected.unionByName(
        staged.arranged(retained.unionByName(changes.select(*retained.columns)))
    )
    days = {row.day for row in affected_partitions}
    sources = {row.source for row in affected_partitions}
    staged.swap(
        partitions_to_rewrite,
        merged,
        **staging.build_commit_metadata(staged, days, merged_from=sources),
    )


def upsert(staged: VersionedTable, updates: DataFrame) -> None:
    """Upsert into the staged table by latest fetch time, then highest id. Updates override rows from other sources."""
    incoming = staging.with_source(updates, "update", "update_id")
    merge_approaches(staged, incoming, ["fetched_at", "source_id"], last_wins=True)


def backfill(staged: VersionedTable, raw: DataFrame, settings: Settings) -> None:
    """Overwrite the staged partitions in the configured window with the cleaned ``raw`` rows, even if there are none."""
    days = {day.isoformat() for day in settings.window}
    partitions = {
        name for name in staged.version().folders if name.partition("/")[0] in days
    }
    cleaned = staged.arranged(staging.clean_raw_approaches(raw, settings))
    staged.swap(
        partitions,
        cleaned,
        **staging.build_commit_metadata(staged, days, backfilled=days),
    )


def append_new_facts(fact: VersionedTable, updates: DataFrame) -> DataFrame:
    """Append each new approach's first update to the fact table, continuing the id sequence. Return the rows as stored."""
    existing = fact.read()
    max_id = star.get_max_approach_id(existing)
    incoming = updates.select(
        "update_id", *(name for name in star.FACT_COLUMNS if name in updates.columns)
    )
    with temporarily_materialize(
        find_new_rows(incoming, existing, APPROACH_KEY, ["update_id"]), "new-facts"
    ) as new_rows:
        if not new_rows.isEmpty():
            new_facts = star.fact(
                new_rows.withColumnRenamed("update_id", "record_id"), after=max_id
            )
            # These rows were never staged, so record_id has no staged record to reference.
            fact.append(
                new_facts.withColumn("record_id", lit(None)), **fact.version().notes
            )
    return fact.read().filter(col("approach_id") > max_id).select(*star.FACT_COLUMNS)


def merge_object_dimension(
    dimension: VersionedTable, origin: str, approaches: DataFrame, through: int
) -> None:
    """Merge approaches into the object dimension, unless batches from ``origin`` up to ``through`` are already applied.

    Replaying a batch would double-count, so the batch number is committed with the counts. Only the batch's objects
    are written, as partial aggregates, so the table must be one that merges them, such as a warehouse table.
    """
    metadata = dimension.version().notes
    if metadata.get(origin, -1) < through:
        dimension.append(
            star.object_dimension(approaches),
            **metadata | {origin: through, "seen": None},
        )


def open_ledger_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the ledger of approaches counted in an object dimension beyond the staged ones, partitioned by ``delivery``.

    Rebuilding the dimension requires a new ledger.
    """
    return VersionedTable(spark, path, "delivery")


def merge_new_objects(
    dimension: VersionedTable,
    ledger: VersionedTable,
    staged: DataFrame,
    updates: DataFrame,
) -> None:
    """Merge the first update of each approach that is neither staged nor in the ledger into the dimension.

    New approaches are written to the ledger first and merged from there, so a rerun recovers from a failure in between.
    """
    ledger.create(updates.withColumn("delivery", lit(0)).schema)
    batch_id = ledger.version().number
    existing_keys = staged.select(*APPROACH_KEY).unionByName(
        ledger.read().select(*APPROACH_KEY)
    )
    ledger.append(
        find_new_rows(updates, existing_keys, APPROACH_KEY, ["update_id"]).withColumn(
            "delivery", lit(batch_id)
        )
    )
    pending_batches = range(
        dimension.version().notes.get("ledger", 0) + 1, batch_id + 1
    )
    merge_object_dimension(
        dimension, "ledger", ledger.read(set(map(str, pending_batches))), batch_id
    )


def classify_object_changes(
    dimension: VersionedTable, ledger: VersionedTable
) -> DataFrame:
    """Return the dimension with a ``change`` column: inserted, updated or unchanged, according to the ledger."""
    num_added = col("count")
    change = (
        when(num_added.isNull(), "unchanged")
        .when(num_added == col("approach_count"), "inserted")
        .otherwise("updated")
    )
    objects = null_safe_join(
        dimension.read(), ledger.read().groupBy("neo_id").count(), ["neo_id"], "left"
    )
    return objects.withColumn("change", change).drop("count")


def load_new_approaches(
    staged: VersionedTable,
    warehouse: Warehouse,
    ledger: VersionedTable,
    updates: DataFrame,
) -> None:
    """Load the first update of each new approach into the object dimension, the fact table and the staged table.

    Existing rows are never rewritten or renumbered. Each table skips rows it has, so a rerun resumes an interrupted load.
    """
    with temporarily_materialize(
        find_new_rows(
            updates,
            _read_matching_buckets(staged, updates),
            APPROACH_KEY,
            ["update_id"],
        ),
        "new",
    ) as new_rows:
        if days := {name.partition("/")[0] for name in staged.partitions_of(new_rows)}:
            merge_new_objects(
                warehouse.table(DIM_OBJECT), ledger, new_rows.limit(0), new_rows
            )
            append_new_facts(warehouse.table(FACT), new_rows)
            rows_to_stage = staged.arranged(
                staging.with_source(new_rows, "update", "update_id")
            )
            staged.append(rows_to_stage, **staging.build_commit_metadata(staged, days))


def write_object_history(updates: DataFrame, history: VersionedTable) -> None:
    """Overwrite ``history`` with the SCD Type 2 history of each object's name, size and flags.

    Among updates with the same fetch time, the highest id supplies the entire state. Arrival order does not matter.
    """
    object_updates = star.filter_known_objects(updates).select(
        "neo_id", "fetched_at", "update_id", *OBJECT_STATE_COLUMNS
    )
    with (
        temporarily_materialize(
            last_per_key(object_updates, ["neo_id", "fetched_at"], ["update_id"]),
            "states",
        ) as states,
        build_scd2_versions(
            states, "neo_id", "fetched_at", OBJECT_STATE_COLUMNS
        ) as versions,
    ):
        history.replace(versions)
