"""A model of each device's daily temperature cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.functions.sql_text import named_columns
from heatledger.functions.times import DAY_S, utc_hour


def with_phase(series: DataFrame, epoch_s: str) -> DataFrame:
    """Add ``c`` and ``s``, the cosine and sine of the UTC time of day."""
    angle = f"2 * pi() * pmod({epoch_s}, {DAY_S}) / {DAY_S}"
    return series.selectExpr("*", f"cos({angle}) AS c", f"sin({angle}) AS s")


def fit_daily_cycles(points: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit an intercept plus a 24-hour sinusoid to each device's temperatures by least squares.

    Devices need readings in at least ``min_hours`` distinct hours of the day. A single aggregation
    computes the means and covariances, from which the fit is solved in closed form.
    """
    moments = named_columns(
        points="count(*)",
        hours_seen=f"bit_count(bit_or(shiftleft(1, {utc_hour('epoch_s')})))",
        c="avg(c)",
        s="avg(s)",
        t="avg(temperature)",
        cc="var_pop(c)",
        ss="var_pop(s)",
        tt="var_pop(temperature)",
        cs="covar_pop(c, s)",
        ct="covar_pop(c, temperature)",
        st="covar_pop(s, temperature)",
    )
    return (
        with_phase(points, "epoch_s")
        .groupBy("device_id")
        .agg(*moments)
        .filter(f"hours_seen >= {min_hours}")
        .selectExpr(
            "*",
            "try_divide(ct * ss - st * cs, cc * ss - cs * cs) AS cos_weight",
            "try_divide(st * cc - ct * cs, cc * ss - cs * cs) AS sin_weight",
        )
        .selectExpr(
            "device_id",
            "points",
            "t - cos_weight * c - sin_weight * s AS base_level",
            "cos_weight",
            "sin_weight",
            "sqrt(greatest(0, tt - cos_weight * ct - sin_weight * st)) AS rmse",
        )
    )
