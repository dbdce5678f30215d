"""Apply technicians' additions and deletions to the stored trap counts exactly once.

Edits are first written to a write-ahead journal, which assigns each new capture a permanent id, and are then applied
from it. The captures table records the last applied journal step, so the next run can complete an interrupted one.
The journal retains edits after their captures are deleted, so a redelivered form cannot reinsert a deleted capture.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from phenorisk.plans.edits import (
    STATUS_ACCEPTED,
    ADD,
    ADDS,
    DELETE,
    DELETES,
    preview_deletes,
    build_new_captures,
    validate_additions,
)
from phenorisk.sources.scratch import checkpoint
from phenorisk.sources.store import Store
from phenorisk.sources.table import StoredTable


def edit_journal(store: Store) -> StoredTable:
    """Return the journal of accepted edits, each with its ``outcome`` and the capture it added or deleted."""
    return store.table("capture_journal")


def last_capture_id(store: Store) -> int:
    """Return the highest capture id ever assigned, so that the ids of deleted captures are not reused."""
    recorded_id = edit_journal(store).notes.get("last_capture_id")
    return (
        recorded_id
        if recorded_id is not None
        else store.read("captures").agg(F.max("capture_id")).first()[0] or 0
    )


def apply_capture_edits(
    store: Store, edits: DataFrame, deletable_up_to: int | None = None
) -> None:
    """Apply unprocessed edits. Deletes affect only pre-existing captures, with ids up to ``deletable_up_to`` if set."""
    _apply_pending_journal_step(store)
    journal = edit_journal(store)
    captures = store.read("captures")
    last_id = last_capture_id(store)
    if journal.exists:
        edits = edits.join(journal.read(), "edit_id", "left_anti")
        if edits.isEmpty():
            return
    if deletable_up_to is not None:
        captures = captures.filter(col("capture_id") <= deletable_up_to)

    entries = checkpoint(validate_additions(edits, store.read("plots")))
    store.table("refused_entries").merge(
        entries.filter(col("status") != STATUS_ACCEPTED), remove=entries
    )
    additions = build_new_captures(entries, last_id).withColumn("outcome", lit(ADDS))
    deletions = preview_deletes(edits, captures)

    step = journal.notes.get("step", 0) + 1
    accepted_edits = additions.unionByName(deletions).withColumn("step", lit(step))
    journal.append(
        accepted_edits, step=step, last_capture_id=last_id + additions.count()
    )
    _apply_pending_journal_step(store)


def _apply_pending_journal_step(store: Store) -> None:
    """Merge the latest journal step into the captures table if it has not been applied yet."""
    journal = edit_journal(store)
    table = store.maintained("captures")
    step = journal.notes.get("step", 0)
    if step > table.notes.get("journal_step", 0):
        pending = journal.read([str(step)])
        outcome = col("outcome")
        table.merge(
            pending.filter(outcome == ADDS),
            remove=pending.filter(outcome == DELETES),
            journal_step=step,
        )


def append_captures(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append valid submitted counts with new ids, and quarantine invalid ones in ``refused_entries``.

    Returns the full captures table, where ``edit_id`` identifies each row's source form.
    """
    store = Store(spark, data_dir, store_dir)
    apply_capture_edits(
        store, store.read("capture_edits").filter(col("edit_kind") == ADD)
    )
    return store.maintained("captures").read()


def delete_captures(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Delete incorrectly entered counts by id, and return the full captures table."""
    store = Store(spark, data_dir, store_dir)
    apply_capture_edits(
        store, store.read("capture_edits").filter(col("edit_kind") == DELETE)
    )
    return store.read("captures")
