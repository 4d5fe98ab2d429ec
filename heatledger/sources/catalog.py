"""Register tables as temporary views for Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.numbers import parse_cell_integer
from heatledger.functions.sql_text import alias_expressions, quoted
from heatledger.functions.times import parse_date_prefix, format_month_partition
from heatledger.operators.cells import rows_from_cells
from heatledger.schemas import ARRIVAL_ORDER, COLUMN_TO_CELL, TEXT_COLUMNS
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.stores import EXPIRIES, TEXT_STORE, open_summaries

_METADATA_COLUMNS = {*ARRIVAL_ORDER, "revision", "written_by", "key_day"}
_COMMIT_SCHEMA = "partitions array<struct<folder: string>>, appends array<string>, notes map<string, int>"

# Sentinel day number for null dates, because collect_set drops nulls.
_NULL_DAY_SENTINEL = -(2**31)


def register_table(table: KeyedTable, name: str) -> DataFrame:
    """Register temporary views over a readings table of any layout.

    ``name`` exposes the current rows. ``<name>_daily`` exposes ``data_points``, ``min_temperature``
    and ``max_temperature`` per ``device_id`` and ``reading_day``, including expired days. Both are
    defined in SQL, so Spark resolves them against the table's latest commit on every query.
    """
    summary_exprs = summary_columns(table)
    subqueries = [
        f"SELECT {', '.join(alias_expressions(summary_exprs))} FROM {_current_rows_sql(table)}"
    ]
    if table.layout.columns == TEXT_STORE.columns:
        last_expiry_sql = (
            f"(SELECT state.notes['{EXPIRIES}'] FROM {_last_commit_sql(table)})"
        )
        summaries_sql = _current_rows_sql(open_summaries(table))
        subqueries.append(
            f"SELECT {', '.join(summary_exprs)} FROM {summaries_sql} WHERE expiry <= {last_expiry_sql}"
        )
    select_list = ", ".join(
        quoted(column)
        for column in table.schema.names
        if column not in _METADATA_COLUMNS
    )
    views = {
        name: f"SELECT {select_list} FROM {_current_rows_sql(table)}",
        f"{name}_daily": f"""
            SELECT device_id, reading_day, sum(data_points) AS data_points,
                   min(min_temperature) AS min_temperature, max(max_temperature) AS max_temperature
            FROM ({" UNION ALL ".join(subqueries)}) GROUP BY device_id, reading_day""",
    }
    for view, query in views.items():
        table.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quoted(view)} AS {query}")
    return table.spark.table(quoted(name))


def summary_columns(table: KeyedTable) -> dict[str, str]:
    """Return SQL expressions that map a row of any readings table to the daily summary columns."""
    column_types = {field.name: field.dataType.simpleString() for field in table.schema}
    if "data" in column_types:
        device_expr = "row_key"
        temperature_expr = "data.temperature"
        day_expr = parse_date_prefix("string(data.time)")
    elif {"device_id", "temperature"} <= set(column_types) and {
        "reading_day",
        "time_text",
    } & set(column_types):
        device_expr = "device_id"
        is_string = column_types["temperature"] == "string"
        temperature_expr = (
            parse_cell_integer("temperature", "INT") if is_string else "temperature"
        )
        day_expr = (
            "reading_day"
            if "reading_day" in column_types
            else parse_date_prefix("time_text")
        )
    else:
        raise ValueError(f"{table.path} holds no readings")
    return {
        "device_id": device_expr,
        "reading_day": day_expr,
        "data_points": "1L",
        "min_temperature": temperature_expr,
        "max_temperature": temperature_expr,
    }


def register_readings(stored_rows: DataFrame, name: str) -> DataFrame:
    """Register exported text rows as the temporary view ``name`` and return it as a DataFrame."""
    stored_rows.select(*TEXT_COLUMNS).createOrReplaceTempView(name)
    return stored_rows.sparkSession.sql(
        "SELECT * FROM IDENTIFIER(:name)", {"name": name}
    )


def register_cells(cells: DataFrame, name: str) -> DataFrame:
    """Register a cell-level export as the temporary view ``name``, with one row per key."""
    return register_readings(rows_from_cells(cells), name)


def register_with_cell_names(stored_rows: DataFrame, name: str) -> None:
    """Register text rows as a view compatible with queries written for a wide-column store.

    Columns are named after their cell qualifiers (``deviceId``, ``time``), and
    ``from_timestamp(time, pattern)`` reformats a stored timestamp. These queries cast strings
    without validating them, so they require ``spark.sql.ansi.enabled=false`` and a UTC session.
    """
    cell_exprs = [
        f"{column} AS `{qualifier}`"
        for column, (_, qualifier) in COLUMN_TO_CELL.items()
    ]
    stored_rows.selectExpr("row_key AS rowKey", *cell_exprs).createOrReplaceTempView(
        name
    )
    stored_rows.sparkSession.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION from_timestamp(stored STRING, pattern STRING)
        RETURNS STRING RETURN date_format(try_cast(stored AS TIMESTAMP_NTZ), pattern)"""
    )


def _last_commit_sql(table: KeyedTable) -> str:
    """Build a single-row subquery that returns the table's latest commit as ``state``."""
    # A writer may delete old commit files during the read.
    commits_source = (
        f"text.{quoted(f'{table.path}/commits')} WITH (ignoreMissingFiles = true)"
    )
    state_expr = f"from_json(max_by(value, _metadata.file_name), '{_COMMIT_SCHEMA}')"
    return f"(SELECT {state_expr} AS state FROM {commits_source})"


def _current_rows_sql(table: KeyedTable) -> str:
    """Build a subquery that returns the latest row for each key.

    Folders outside the latest commit are pruned. Only days with appended rows are shuffled, and
    only their month partitions are scanned to find them. Keys are unique within a folder, so a
    ranking window, which Spark would partially evaluate before the shuffle, would drop no rows there.
    """
    table.declare_columns()

    def build_scan_sql(folders_expr: str) -> str:
        row_folder_expr = "concat('_write=', _write, '/_month=', _month)"
        return f"(SELECT * FROM files WHERE array_contains((SELECT {folders_expr} FROM latest), {row_folder_expr}))"

    day_expr = f"ifnull(unix_date({table.layout.day or 'NULL'}), {_NULL_DAY_SENTINEL})"
    is_changed = f"array_contains((SELECT days FROM touched), {day_expr})"
    month_expr = format_month_partition(
        f"date_from_unix_date(if(_day = {_NULL_DAY_SENTINEL}, NULL, _day))"
    )
    changed_months_sql = f"(SELECT transform(days, _day -> {month_expr}) FROM touched)"
    key_columns = ", ".join(map(quoted, table.key))
    order_by = ", ".join(
        f"{quoted(name)} DESC" for name in [*table.layout.version, "_write"]
    )
    has_newer_version = (
        f"lag(true, 1, false) OVER (PARTITION BY {key_columns} ORDER BY {order_by})"
    )
    return f"""(
        WITH latest AS {_last_commit_sql(table)},
        files AS (SELECT * FROM parquet.{quoted(f"{table.path}/data")}),
        compacted AS {build_scan_sql("state.partitions.folder")},
        appended AS {build_scan_sql("state.appends")},
        touched AS (SELECT collect_set({day_expr}) AS days FROM appended),
        changed AS (
            SELECT * FROM compacted WHERE array_contains({changed_months_sql}, _month) AND {is_changed}),
        versions AS (
            SELECT *, {has_newer_version} AS _outdated
            FROM (SELECT * FROM changed UNION ALL SELECT * FROM appended))
        SELECT *, false AS _outdated FROM compacted WHERE NOT {is_changed} AND NOT _deleted
        UNION ALL SELECT * FROM versions WHERE NOT _outdated AND NOT _deleted)"""
