"""Batch maintenance jobs for a store: correct, backfill, rebuild, migrate, expire and recover.

Every job is idempotent: rerunning it after a failure or a success produces the same tables.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from heatledger.functions.sql_text import matches, named_columns
from heatledger.functions.times import (
    LAST_EPOCH_S,
    parse_date_prefix,
    offset_text,
    parse_local_text,
)
from heatledger.operators.decode import (
    filter_accepted,
    decode_enveloped,
    decode_readings,
)
from heatledger.operators.overwrite import last_write_wins
from heatledger.operators.rows import (
    KEY_SUFFIX,
    as_decoded,
    checked_readings,
    from_text_rows,
    to_text_rows,
    with_day,
    with_key_day,
    with_row_key,
)
from heatledger.operators.skew import join_skewed, semi_join
from heatledger.schemas import (
    ARRIVAL_ORDER,
    DEVICE_DAY,
    DEVICE_SECOND,
    READINGS,
    TEXT_COLUMNS,
    TEXT_ROWS,
)
from heatledger.sources.files import companion_path
from heatledger.sources.keyed_table import KeyedTable, Layout
from heatledger.sources.stores import (
    ARRIVAL_COLUMNS,
    EXPIRIES,
    to_store_rows,
    expired_summaries,
    open_summaries,
)
from heatledger.sources.workspace import materialize, meanwhile

MAX_OFFSET_S = 18 * 3600

REJECTED_READINGS = Layout(f"{READINGS}, reason string", key=["reading_id"])

DISPLACED_ROWS = Layout(TEXT_ROWS, key=["row_key", "raw_value"])

RECOVERED_READINGS = Layout(
    f"device_id string, epoch_s bigint, {ARRIVAL_COLUMNS}, temperature int, "
    "latitude decimal(18, 15), longitude decimal(18, 15), already_ingested boolean",
    key=DEVICE_SECOND,
    version=ARRIVAL_ORDER,
)


def upsert_readings(readings: DataFrame, store: KeyedTable) -> DataFrame:
    """Upsert typed readings into a text store and return the store's rows with their outcomes.

    A reading inherits the arrival metadata of the row it replaces and increments its revision.
    Replaying the original message therefore cannot undo the correction, but a newer message still
    overwrites it. Invalid readings are written to ``<store>_rejected_readings``.
    """
    run_id = f"upsert-{uuid4().hex}"
    # Rejected readings must not overwrite each other, so each gets its own deduplication key.
    dedup_key = "if(reason IS NULL, coalesce(epoch_s, 0), reading_id) AS place"
    validated = checked_readings(readings).selectExpr("*", dedup_key)
    latest = last_write_wins(
        validated, ["reason", "device_id", "place"], ["reading_id"]
    )
    latest = materialize(latest.drop("place"), "checked-readings")

    rejected_table = KeyedTable(
        store.spark, companion_path(store.path, "rejected_readings"), REJECTED_READINGS
    )
    write_rejected = partial(
        rejected_table.upsert, latest.filter("reason IS NOT NULL"), unique=True
    )
    with meanwhile(store.spark, write_rejected):
        rows = to_store_rows(as_decoded(filter_accepted(latest)), run_id)
        store.upsert(_as_revisions(rows, store), unique=True)
    return store.read().selectExpr(
        *TEXT_COLUMNS,
        f"""CASE WHEN written_by != '{run_id}' THEN 'kept'
            WHEN revision = 0 THEN 'inserted' ELSE 'replaced' END AS outcome""",
    )


def backfill(decoded: DataFrame, store: KeyedTable) -> DataFrame:
    """Insert decoded messages whose keys never existed in a text store; return the new rows."""
    latest = last_write_wins(
        with_row_key(filter_accepted(decoded)), ["row_key"], ARRIVAL_ORDER
    )
    latest = with_day(materialize(latest, "backfill"), name="key_day")
    existing = store.lookup(latest.select(*store.key), with_deleted=True)
    missing = latest.join(existing, "row_key", "left_anti")
    store.upsert(to_store_rows(missing, "backfill"), unique=True)
    return store.last_written().select(*TEXT_COLUMNS)


def rebuild_from_raw(store: KeyedTable) -> DataFrame:
    """Recompute each row's key and values from its raw message; return the store with outcomes.

    Rows with undecodable messages are left unchanged. Key collisions are resolved in favour of a
    rebuilt row, then the row that already had the key, then the smallest old key. The other rows
    are moved intact to ``<store>_displaced``. Only changed rows are written.
    """
    new_values = f"struct({', '.join(TEXT_COLUMNS)})"
    decoded = decode_readings(store.read().selectExpr("raw_value", "struct(*) AS old"))
    old_values = f"struct({', '.join(f'old.{name}' for name in TEXT_COLUMNS)})"
    outcome = f"""CASE WHEN reason IS NOT NULL THEN 'unreadable' WHEN row_key != old.row_key
        THEN 'moved' WHEN {new_values} <=> {old_values} THEN 'unchanged' ELSE 'repaired' END"""
    rebuilt = to_text_rows(decoded).selectExpr(
        f"if(reason IS NULL, {new_values}, {old_values}) AS new",
        "old",
        f"{outcome} AS outcome",
    )
    rebuilt = materialize(rebuilt.selectExpr("new.*", "old", "outcome"), "rebuilt")
    precedence = "(outcome = 'unreadable', outcome = 'moved', old.row_key)"
    key_mapping = rebuilt.groupBy("row_key").agg(
        *named_columns(old_key=f"min_by(old.row_key, {precedence})")
    )
    candidates = join_skewed(
        rebuilt, materialize(key_mapping, "claims"), ["row_key"], "inner"
    )
    retained = candidates.filter("old.row_key = old_key")

    displaced_table = KeyedTable(
        store.spark, companion_path(store.path, "displaced"), DISPLACED_ROWS
    )
    displaced_table.upsert(
        candidates.filter("old.row_key != old_key").select("old.*"), unique=True
    )
    changed = with_key_day(retained.filter("outcome IN ('moved', 'repaired')"))
    stale_rows = (
        rebuilt.filter("outcome = 'moved'")
        .select("old.*")
        .join(key_mapping, "row_key", "anti")
    )
    revised = _as_revisions(changed.withColumn("written_by", lit("rebuild")), store)
    store.upsert(revised, unique=True, delete=stale_rows)
    outcomes = retained.select("row_key", "old_key", "outcome")
    return store.read().select(*TEXT_COLUMNS).join(outcomes, "row_key")


def migrate_time_text(stored_rows: DataFrame) -> DataFrame:
    """Add a UTC offset to each local time, inferred from its difference to the row key's epoch.

    Rows with an invalid inferred offset and rows that are already migrated are left unchanged.
    """
    key_epoch_s = (
        f"if({matches('_suffix', '-?[0-9]++')}, try_cast(_suffix AS BIGINT), NULL)"
    )
    is_valid_offset = (
        f"_shift_s % 60 = 0 AND _shift_s BETWEEN -{MAX_OFFSET_S} AND {MAX_OFFSET_S}"
    )
    return (
        stored_rows.selectExpr(
            "*",
            f"{KEY_SUFFIX} AS _suffix",
            f"{parse_local_text('time_text')} AS _clock",
        )
        .selectExpr("*", f"try_subtract(_clock, {key_epoch_s}) AS _shift_s")
        .selectExpr(
            "*",
            f"CAST(if({is_valid_offset}, _shift_s DIV 60, NULL) AS INT) AS offset_minutes",
        )
        .withColumns(
            {
                "time_text": expr(
                    f"coalesce({offset_text('_clock', 'offset_minutes')}, time_text)"
                ),
                "migrated": expr("offset_minutes IS NOT NULL"),
            }
        )
        .drop("_suffix", "_clock", "_shift_s")
    )


def expire_rows(store: KeyedTable, cutoff: date) -> DataFrame:
    """Replace a text store's rows before ``cutoff`` with daily summaries; return all summaries.

    Summaries are written to ``<store>_daily`` first but only take effect with the commit that
    deletes the rows, so a failure in between does not affect query results. Only months containing
    expired rows are rewritten.

    Each expired row leaves a tombstone with the maximum arrival time, so no replay or backfill can
    restore it and cause double counting. Late readings for other seconds are still stored.
    """
    is_expired = f"coalesce({parse_date_prefix('time_text')} < DATE '{cutoff.isoformat()}', false)"
    commit = store.commit
    summary_table = open_summaries(store)
    expiry_id = commit.notes.get(EXPIRIES, 0) + 1
    expired = store.read().filter(is_expired)
    if not summary_table.is_new:
        uncommitted = summary_table.lookup_where(f"expiry = {expiry_id}")
        summary_table.upsert(uncommitted.limit(0), unique=True, delete=uncommitted)
    new_summaries = _merge_summaries(rows_as_summaries(expired)).withColumn(
        "expiry", lit(expiry_id)
    )
    summary_table.upsert(new_summaries, unique=True)

    def tombstone_expired(df: DataFrame) -> DataFrame:
        tombstone = {name: "NULL" for name in df.columns if name not in store.key}
        tombstone |= {
            "arrived_at": f"timestamp_seconds({LAST_EPOCH_S})",
            "_deleted": "true",
        }
        updates = {
            name: expr(f"if(_expired, {value}, {name})")
            for name, value in tombstone.items()
        }
        return (
            df.withColumn("_expired", expr(is_expired))
            .withColumns(updates)
            .drop("_expired")
        )

    store.replace_months(
        commit, store.months_with(expired), tombstone_expired, **{EXPIRIES: expiry_id}
    )
    store.remove_superseded()
    return _merge_summaries(expired_summaries(store))


def rows_as_summaries(stored_rows: DataFrame) -> DataFrame:
    """Convert text rows to the daily summary schema so both can be queried together."""
    return from_text_rows(stored_rows).selectExpr(
        "row_key",
        *DEVICE_DAY,
        "1L AS data_points",
        "temperature AS min_temperature",
        "temperature AS max_temperature",
    )


def replay_quarantine(
    quarantine: KeyedTable, ingested: DataFrame, path: str
) -> DataFrame:
    """Move enveloped messages from quarantine to a readings table and return that table's rows.

    ``ingested`` holds the device-second keys already in the store and is used to flag duplicates.
    """
    commit = quarantine.commit
    decoded = materialize(
        filter_accepted(decode_enveloped(quarantine.read())).drop("raw_value"), "opened"
    )
    latest = last_write_wins(decoded, DEVICE_SECOND, ARRIVAL_ORDER)
    replay_keys = decoded.select(*DEVICE_SECOND).distinct()
    existing_keys = semi_join(ingested.select(*DEVICE_SECOND), replay_keys).distinct()
    flagged = latest.join(
        existing_keys.selectExpr("*", "true AS already_ingested"),
        replay_keys.columns,
        "left",
    )

    recovered_table = KeyedTable(quarantine.spark, path, RECOVERED_READINGS)
    recovered_table.upsert(flagged.fillna(False, ["already_ingested"]), unique=True)
    months = quarantine.months_with(decoded)
    quarantine.replace_months(
        commit, months, lambda df: df.join(decoded, quarantine.key, "anti")
    )
    return recovered_table.read().drop("arrived_at")


def _as_revisions(updates: DataFrame, store: KeyedTable) -> DataFrame:
    """Copy arrival metadata from the rows being replaced and increment their revision."""
    existing = store.lookup(updates.select(*store.key))
    existing = existing.selectExpr("row_key", *ARRIVAL_ORDER, "revision AS former")
    revised = updates.join(existing, "row_key", "left")
    return revised.withColumn("revision", expr("coalesce(former + 1, 0)"))


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*DEVICE_DAY).agg(
        *named_columns(
            data_points="sum(data_points)",
            min_temperature="min(min_temperature)",
            max_temperature="max(max_temperature)",
        )
    )
