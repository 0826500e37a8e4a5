"""Forecasting of many monthly time series at once, using closed-form least squares."""

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.functions.dates import month_number
from cratehouse.operators.windows import group_total


def forecast_series(
    series: DataFrame,
    by: Sequence[str],
    measure: str,
    months: Sequence[date],
    *,
    confidence: float = 0.95,
    shrink_trend: bool = False,
) -> DataFrame:
    """Fit a linear trend with twelve monthly intercepts to each series and forecast ``months``.

    ``series`` has one row per ``by`` group and monthly ``period``. The result contains ``period``, the calendar
    month's ``past_mean``, the ``forecast`` and the ``lower`` and ``upper`` bounds of its normal prediction
    interval. With only one year of data no trend can be fitted, and the last three columns are null.

    The slope is estimated after demeaning by calendar month (Lovell, JASA 1963), so the fit needs only
    two aggregations. ``shrink_trend`` shrinks the slope towards zero according to its statistical
    significance, which avoids extrapolating a spurious trend from a sparse series.
    """
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    observations = series.select(
        *by, month_number("period").alias("t"), F.col(measure).cast("double").alias("y")
    )
    agg_exprs = ["count(*) AS n", "avg(t) AS centre", "avg(y) AS past_mean"]
    agg_exprs += [f"regr_{name}(y, t) AS {name}" for name in ("sxx", "sxy", "syy")]
    seasonal_stats = observations.groupBy(*by, (F.col("t") % 12).alias("season")).agg(
        *map(F.expr, agg_exprs)
    )

    pooled_sums = {name: group_total(name, by) for name in ("sxx", "sxy", "syy")}
    fitted_df = seasonal_stats.withColumns(
        {**pooled_sums, "freedom": group_total(F.col("n") - 1, by) - 1}
    ).selectExpr(
        "*",
        "try_divide(sxy, sxx) AS slope",
        "IF(freedom > 0, greatest(syy - sxy * sxy / sxx, 0) / freedom, NULL) AS variance",
        f"explode(array({', '.join(f'DATE{month.isoformat()!r}' for month in months)})) AS period",
    )
    slope = F.col("slope")
    if shrink_trend:
        slope *= F.expr(
            f"greatest(1 - try_divide({z_critical**2} * variance, slope * slope * sxx), 0)"
        )
    months_from_centre = month_number("period") - F.col("centre")
    forecast = F.col("past_mean") + slope * months_from_centre
    margin = z_critical * F.sqrt(
        F.col("variance")
        * (1 + 1 / F.col("n") + F.try_divide(months_from_centre**2, "sxx"))
    )
    return fitted_df.where("month(period) = season + 1").select(
        *by,
        "period",
        "past_mean",
        forecast.alias("forecast"),
        (forecast - margin).alias("lower"),
        (forecast + margin).alias("upper"),
    )
