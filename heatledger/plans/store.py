"""Store maintenance and audit jobs. Jobs that modify the store run against a copy on disk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators import audits, cells, maintenance
from heatledger.operators.decode import decode_readings, extract_payload
from heatledger.plans.inputs import copy_of_store, flat_topic
from heatledger.plans.readings import FLATTEN_READINGS_SQL
from heatledger.plans.shared_sql import (
    IN_VALID_EPOCH_RANGE,
    FLAT,
    TEXT_CELLS,
    TYPED_ROWS,
    decode_flat_sql,
)
from heatledger.sources.tables import read_input, write_table
from heatledger.sources.workspace import work_folder

KEEP_FROM = date(2020, 3, 27)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed readings into the store and return each row's outcome."""
    store = copy_of_store(spark, data_dir, "upsert")
    return maintenance.upsert_readings(
        read_input(spark, data_dir, "sensor_readings"), store
    )


UPSERT_READINGS_SQL = f"""
WITH usable AS (
    SELECT * REPLACE (coalesce(temperature, 0) AS temperature, coalesce(epoch_s, 0) AS epoch_s)
    FROM ({FLATTEN_READINGS_SQL} WHERE device_id IS NOT NULL AND coords IS NOT NULL)),
merged AS (
    SELECT {TEXT_CELLS} FROM usable WHERE epoch_s {IN_VALID_EPOCH_RANGE}
    QUALIFY row_number() OVER (PARTITION BY device_id, epoch_s ORDER BY reading_id DESC) = 1)
SELECT *, if(row_key IN (SELECT row_key FROM stored_rows), 'replaced', 'inserted') AS outcome
FROM merged
UNION ALL SELECT *, 'kept' FROM stored_rows ANTI JOIN merged USING (row_key)"""


def backfill_missed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill topic readings that are missing from the store and return the inserted rows."""
    decoded_df = decode_readings(extract_payload(flat_topic(data_dir).read(spark)))
    return maintenance.backfill(decoded_df, copy_of_store(spark, data_dir, "backfill"))


BACKFILL_MISSED_READINGS_SQL = f"""WITH {FLAT}
SELECT * FROM (SELECT {TEXT_CELLS} FROM winners) ANTI JOIN stored_rows USING (row_key)"""


def reconcile_topic_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, differing, topic-only and store-only rows per device."""
    stored_df = read_input(spark, data_dir, "stored_rows")
    return audits.reconcile(flat_topic(data_dir).read(spark), stored_df)


RECONCILE_TOPIC_WITH_STORE_SQL = f"""WITH {FLAT}
SELECT coalesce(t.device_id, s.device_id) AS device_id,
       count(*) FILTER (t.raw_value = s.raw_value) AS matching,
       count(*) FILTER (t.row_key = s.row_key AND t.raw_value IS DISTINCT FROM s.raw_value)
           AS differing,
       count(*) FILTER (s.row_key IS NULL) AS topic_only,
       count(*) FILTER (t.row_key IS NULL) AS store_only
FROM (SELECT {TEXT_CELLS} FROM winners) t FULL JOIN stored_rows s ON t.row_key = s.row_key
GROUP BY 1"""


def audit_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose row key or cells do not match their raw message."""
    return audits.audit_rows(read_input(spark, data_dir, "stored_rows"))


AUDIT_STORED_ROWS_SQL = f"""
WITH packed AS (SELECT raw_value, stored_rows AS was FROM stored_rows),
again AS (SELECT was, reason, {TEXT_CELLS} FROM {decode_flat_sql("packed")})
SELECT was.row_key AS row_key, if(reason IS NOT NULL, ['raw_value'], flatten([
    if(was.row_key = again.row_key, [], ['row_key']),
    if(was.device_id = device_id, [], ['device_id']),
    if(was.temperature = temperature, [], ['temperature']),
    if(was.latitude = latitude, [], ['latitude']),
    if(was.longitude = longitude, [], ['longitude']),
    if(was.time_text = time_text, [], ['time_text'])])) AS bad_columns
FROM again WHERE len(bad_columns) > 0"""


def rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from its raw messages and return each row's outcome."""
    return maintenance.rebuild_from_raw(copy_of_store(spark, data_dir, "rebuild"))


_CELLS = "row_key, raw_value, device_id, temperature, latitude, longitude, time_text"

REBUILD_FROM_RAW_SQL = f"""
WITH packed AS (SELECT raw_value, struct_pack({_CELLS}) AS was FROM stored_rows),
again AS (SELECT was, reason, {TEXT_CELLS} FROM {decode_flat_sql("packed")}),
rebuilt AS (SELECT was, reason, if(reason IS NULL, struct_pack({_CELLS}), was) AS now FROM again)
SELECT now.*, was.row_key AS old_key,
       CASE WHEN reason IS NOT NULL THEN 'unreadable' WHEN now.row_key != was.row_key THEN 'moved'
            WHEN now IS DISTINCT FROM was THEN 'repaired' ELSE 'unchanged' END AS outcome
FROM rebuilt
QUALIFY row_number() OVER (
    PARTITION BY now.row_key
    ORDER BY reason IS NOT NULL, now.row_key != was.row_key, was.row_key) = 1"""


def migrate_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the store's local timestamps to the format with a UTC offset and write the result."""
    migrated_df = maintenance.migrate_time_text(
        read_input(spark, data_dir, "stored_rows")
    )
    written_df = write_table(migrated_df, work_folder(spark, "migrated-store"))
    return written_df.select("row_key", "time_text", "offset_minutes", "migrated")


MIGRATE_TIME_TEXT_SQL = """
WITH shifts AS (
    SELECT *, try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.000') AS clock,
           epoch_us(clock) // 1000000
               - TRY_CAST(regexp_extract(row_key, '_(-?[0-9]+)$', 1) AS HUGEINT) AS shift,
           CAST(if(strftime(clock, '%Y-%m-%dT%H:%M:%S.000') = time_text
                   AND shift % 60 = 0 AND abs(shift) <= 64800, shift // 60, NULL) AS INT) AS m
    FROM stored_rows)
SELECT row_key,
       CASE WHEN m IS NULL THEN time_text WHEN m = 0 THEN left(time_text, 19) || 'Z'
            ELSE printf('%s%s%02d:%02d', left(time_text, 19), if(m < 0, '-', '+'),
                        abs(m) // 60, abs(m) % 60) END AS time_text,
       m AS offset_minutes, m IS NOT NULL AS migrated
FROM shifts"""


def bulk_load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store as sorted cells in five balanced key ranges."""
    stored_df = read_input(spark, data_dir, "stored_rows")
    return cells.write_bulk_load(stored_df, work_folder(spark, "bulk-load"))


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each value for cells that have changed."""
    return cells.cell_history(read_input(spark, data_dir, "stored_cells"))


CELL_HISTORY_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY row_key, col_family, qualifier ORDER BY written_at)
            - row_number() OVER (PARTITION BY row_key, col_family, qualifier, cell_value
                                 ORDER BY written_at) AS island
    FROM (SELECT DISTINCT * FROM stored_cells)),
periods AS (
    SELECT row_key, col_family, qualifier, cell_value, island,
           min(written_at) AS valid_from, count(*) AS writes
    FROM numbered GROUP BY ALL)
SELECT row_key, col_family, qualifier, valid_from,
       lead(valid_from) OVER (cell ORDER BY valid_from) AS valid_to, cell_value, writes
FROM periods WINDOW cell AS (PARTITION BY row_key, col_family, qualifier)
QUALIFY count(*) OVER cell > 1"""


def retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace expired rows with daily summaries; return the summaries and the retained rows."""
    store = copy_of_store(spark, data_dir, "retention")
    summaries_df = maintenance.expire_rows(store, KEEP_FROM)
    retained_df = maintenance.rows_as_summaries(store.read())
    return retained_df.unionByName(summaries_df, allowMissingColumns=True)


RETENTION_ROLLUP_SQL = f"""WITH {TYPED_ROWS}
SELECT if(reading_day < DATE '{KEEP_FROM}', NULL, row_key) AS row_key, device_id, reading_day,
       count(*) AS data_points, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM typed GROUP BY 1, 2, 3"""


def device_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored device IDs are UUIDs and which are variants of the same canonical ID."""
    return audits.audit_device_ids(read_input(spark, data_dir, "stored_rows"))


DEVICE_ID_AUDIT_SQL = """
WITH ids AS (
    SELECT device_id, count(*) AS data_points,
           nullif(regexp_extract(lower(trim(device_id, ' ')),
                                 '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'), '') AS canonical_id
    FROM stored_rows WHERE device_id IS NOT NULL GROUP BY device_id)
SELECT *, coalesce(canonical_id = device_id, false) AS well_formed,
       if(canonical_id IS NULL, 1, count(*) OVER same) AS spellings,
       CAST(if(canonical_id IS NULL, data_points, sum(data_points) OVER same) AS BIGINT)
           AS merged_points
FROM ids WINDOW same AS (PARTITION BY canonical_id)"""
