"""The catalogue of target items and change data capture for its additions and removals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LISTING_DDL = "item_id bigint, was_listed boolean, is_listed boolean, last_update_id bigint, updated_at timestamp_ntz"


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null item ids in the catalogue."""
    return catalog.select("item_id").dropna().distinct()


def _is_change_type(change_type: str) -> Column:
    return F.col("change_type").rlike(rf"(?i)\A *{change_type} *\z")


def update_rejection_reason() -> Column:
    """Return the reason an update is rejected, or null if it is valid."""
    return (
        F.when(F.col("item_id").isNull(), "missing_item")
        .when(_is_change_type("add") | _is_change_type("remove"), None)
        .otherwise("unknown_change")
    )


def initial_listings(catalog: DataFrame) -> DataFrame:
    """Build the listing state of each catalogue item before any updates."""
    return dedupe_catalog(catalog).withColumns(
        {
            "was_listed": F.lit(True),
            "is_listed": F.lit(True),
            "last_update_id": F.lit(None).cast("bigint"),
            "updated_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def changed_listings(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert for items whose latest valid update is newer than their state in `listings`.

    Timestamp ties are broken by the larger update id, so input order and duplicates do not affect the result.
    """
    change = F.struct(
        "updated_at", "update_id", _is_change_type("add").alias("is_listed")
    )
    valid_updates = updates.filter(update_rejection_reason().isNull())
    latest_updates = valid_updates.groupBy("item_id").agg(F.max(change).alias("change"))
    updated_at = F.col("change.updated_at")
    update_id = F.col("change.update_id")
    is_newer = (
        F.col("last_update_id").isNull()
        | (updated_at > F.col("updated_at"))
        | ((updated_at == F.col("updated_at")) & (update_id > F.col("last_update_id")))
    )
    return (
        latest_updates.join(listings, "item_id", "left")
        .filter(is_newer)
        .select(
            "item_id",
            F.coalesce("was_listed", F.lit(False)).alias("was_listed"),
            "change.is_listed",
            update_id.alias("last_update_id"),
            updated_at,
        )
    )


def membership_changes(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the net catalogue changes from the updates, with `change_kind` set to "insert" or "delete"."""
    changed = changed_listings(initial_listings(catalog), updates)
    change_kind = (
        F.when(F.col("is_listed"), "insert").otherwise("delete").alias("change_kind")
    )
    return changed.filter(F.col("is_listed") != F.col("was_listed")).select(
        "item_id", change_kind
    )
