"""Processing of trap edits submitted by technicians: validating additions and matching deletes to stored captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from phenorisk.functions.dates import parse_entry_date
from phenorisk.functions.numbers import parse_integer
from phenorisk.operators.ordering import number_rows
from phenorisk.operators.skew import auto_salted_join
from phenorisk.sources.schemas import TABLE_SCHEMAS

# The kinds of edit, the status of a valid addition, and the outcomes of edits that change the captures.
ADD, DELETE = "add", "delete"
STATUS_ACCEPTED = "ok"
ADDS, DELETES = "adds", "deletes"


def _distinct_edits_of_kind(edits: DataFrame, kind: str) -> DataFrame:
    """Return the edits of the given kind, deduplicating redelivered rows."""
    return edits.filter(col("edit_kind") == kind).distinct()


def validate_additions(edits: DataFrame, plots: DataFrame) -> DataFrame:
    """Return each submitted addition with its parsed ``capture_date`` and ``moths`` and a validation ``status``."""
    status = (
        when(col("_listed").isNull(), "unknown_plot")
        .when(col("capture_date").isNull(), "bad_date")
        .when(col("moths").isNull(), "bad_count")
        .otherwise(STATUS_ACCEPTED)
    )
    known_plots = plots.select("plot_id", lit(True).alias("_listed"))
    return (
        auto_salted_join(
            _distinct_edits_of_kind(edits, ADD), known_plots, "plot_id", "edit_id"
        )
        .withColumn(
            "capture_date", parse_entry_date(col("date_text"), col("date_origin"))
        )
        .withColumn("moths", parse_integer(col("moths_text")))
        .withColumn("status", status)
        .drop("_listed")
    )


def build_new_captures(additions: DataFrame, last_id: int) -> DataFrame:
    """Return accepted additions as captures with their ``edit_id``, assigning IDs after ``last_id`` in edit order."""
    accepted = additions.filter(col("status") == STATUS_ACCEPTED).select(
        "edit_id", "plot_id", "capture_date", "moths"
    )
    numbered = number_rows(accepted, ["edit_id"], "position").withColumn(
        "capture_id", col("position") + last_id
    )
    return numbered.select(*TABLE_SCHEMAS["captures"], "edit_id")


def preview_deletes(edits: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each pending delete with the stored capture it references and its ``outcome``."""
    deletes = _distinct_edits_of_kind(edits, DELETE).select("edit_id", "capture_id")
    targets = (
        deletes.groupBy("capture_id")
        .agg(F.min("edit_id").alias("first_edit"))
        .join(captures, "capture_id")
    )
    outcome = (
        when(col("first_edit").isNull(), "not_found")
        .when(col("first_edit") == col("edit_id"), DELETES)
        .otherwise("repeated")
    )
    joined = auto_salted_join(deletes, targets, "capture_id", "edit_id")
    return joined.select(
        "edit_id", *TABLE_SCHEMAS["captures"], outcome.alias("outcome")
    )
