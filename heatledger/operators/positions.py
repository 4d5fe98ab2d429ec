"""Analyses of the precise GPS fixes in enveloped messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.geo import great_circle_km
from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import HOUR_S
from heatledger.operators.components import find_component_roots
from heatledger.operators.series import SERIES_COLUMNS
from heatledger.operators.skew import (
    UP_TO_THIS_ROW,
    join_skewed,
    over,
    with_day_overlap,
)
from heatledger.schemas import DEVICE_DAY
from heatledger.sources.workspace import materialize


def temperature_map(fixes: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Compute daily temperature statistics per grid cell."""
    return (
        _with_grid_cell(fixes, cells_per_degree)
        .groupBy("lat_cell", "lon_cell", "reading_day")
        .agg(
            *named_columns(
                fixes="count(*)",
                devices="count(DISTINCT device_id)",
                max_temperature="max(temperature)",
                mean_temperature="avg(temperature)",
            )
        )
    )


def distance_travelled(fixes: DataFrame) -> DataFrame:
    """Compute the distance travelled and maximum speed per device and day.

    A leg is attributed to the day on which it ends. Legs within a day are aggregated first; legs
    that cross a day boundary are then derived from each day's first and last fixes.
    """
    fix_expr = (
        "struct(epoch_s, double(latitude) AS latitude, double(longitude) AS longitude)"
    )
    daily_stats = (
        fixes.selectExpr(*DEVICE_DAY, f"{fix_expr} AS fix")
        .selectExpr("*", f"lag(fix) {over(DEVICE_DAY, 'fix.epoch_s')} AS previous")
        .selectExpr("*", f"{great_circle_km('previous', 'fix')} AS leg_km")
        .groupBy(*DEVICE_DAY)
        .agg(
            *named_columns(
                fixes="count(*)",
                km="sum(leg_km)",
                kmh=f"max({_speed('previous', 'fix')})",
                first_fix="min(fix)",
                last_fix="max(fix)",
            )
        )
    )
    return (
        daily_stats.selectExpr(
            "*", f"lag(last_fix) {over(['device_id'], 'reading_day')} AS previous"
        )
        .selectExpr("*", f"{great_circle_km('previous', 'first_fix')} AS leg_km")
        .selectExpr(
            *DEVICE_DAY,
            "fixes",
            "coalesce(km, 0) + coalesce(leg_km, 0) AS distance_km",
            f"greatest(kmh, {_speed('previous', 'first_fix')}) AS max_speed_kmh",
        )
    )


def with_latest_position(
    points: DataFrame, fixes: DataFrame, max_age_s: int = HOUR_S
) -> DataFrame:
    """Join each point to the device's latest fix in the preceding ``max_age_s`` seconds, if any.

    This as-of join avoids a range join: points and fixes are unioned into one sorted series, and
    the latest fix is forward-filled.
    """
    positions = fixes.selectExpr(
        "device_id", "epoch_s", "(epoch_s, latitude, longitude) AS fix"
    )
    series = points.select(*SERIES_COLUMNS).unionByName(
        positions, allowMissingColumns=True
    )
    fixes_first_window = over(
        ["device_id", "block"], "epoch_s, fix IS NULL", UP_TO_THIS_ROW
    )
    return (
        with_day_overlap(series, f"if(fix IS NULL, 0, {max_age_s})")
        .selectExpr("*", f"last(fix, true) {fixes_first_window} AS latest")
        .filter("fix IS NULL")
        .selectExpr(
            *SERIES_COLUMNS,
            f"if(epoch_s - latest.epoch_s <= {max_age_s}, latest, NULL) AS fix",
        )
        .selectExpr(
            *SERIES_COLUMNS,
            "fix.epoch_s AS fix_epoch_s",
            "fix.latitude",
            "fix.longitude",
        )
    )


def find_site_groups(fixes: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Find connected components of devices, linked by visits to the same grid cell.

    Each cell is represented by its minimum device id (``host``), so a dense cell produces one edge
    per device rather than one per pair. The component search runs only on these representatives,
    connected by devices that visit several cells.
    """
    cell_keys = ["lat_cell", "lon_cell"]
    visits = (
        _with_grid_cell(fixes, cells_per_degree)
        .select("device_id", *cell_keys)
        .distinct()
    )
    visits = materialize(visits, "visits")
    representatives = visits.groupBy(*cell_keys).agg(
        *named_columns(host="min(device_id)")
    )
    labelled_visits = join_skewed(visits, representatives, cell_keys, "inner")
    device_nodes = labelled_visits.groupBy("device_id").agg(
        *named_columns(node="min(host)")
    )
    edges = join_skewed(labelled_visits, device_nodes, ["device_id"], "inner")
    roots = find_component_roots(edges.selectExpr("host AS a", "node AS b"))
    device_groups = join_skewed(device_nodes, roots, ["node"], "left").selectExpr(
        "device_id", "coalesce(root, node) AS group_id"
    )
    group_sizes = device_groups.groupBy("group_id").agg(
        *named_columns(group_size="count(*)")
    )
    groups_with_size = join_skewed(device_groups, group_sizes, ["group_id"], "inner")
    return groups_with_size.select("device_id", "group_id", "group_size")


def _with_grid_cell(fixes: DataFrame, cells_per_degree: int) -> DataFrame:
    return fixes.selectExpr(
        "*",
        f"CAST(floor(latitude * {cells_per_degree}) AS INT) AS lat_cell",
        f"CAST(floor(longitude * {cells_per_degree}) AS INT) AS lon_cell",
    )


def _speed(start_fix: str, end_fix: str) -> str:
    return f"leg_km * {HOUR_S} / ({end_fix}.epoch_s - {start_fix}.epoch_s)"
