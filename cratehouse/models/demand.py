"""Forecasting, backtesting and smoothing of monthly demand by product, category and region."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratehouse.functions.text import UNKNOWN
from cratehouse.operators.members import is_known
from cratehouse.operators.projection import forecast_series
from cratehouse.operators.windows import group_total
from cratehouse.periods import PLANNING_MONTHS, SALES_YEARS, Years
from cratehouse.scratch import materialize
from cratehouse.warehouse.star import Star

_PRODUCT_REGION_KEYS = ("product_key", "region")


def forecast_product_region(
    star: Star, years: Years = SALES_YEARS, months: Sequence[date] = PLANNING_MONTHS
) -> DataFrame:
    """Forecast units per product and region with a 95% interval, clipping negative values to 0.

    Most of these series are sparse, so a trend is extrapolated only if it is strong relative to the noise.
    """
    units = _monthly_units(star, years)
    forecasts = forecast_series(
        units, _PRODUCT_REGION_KEYS, "quantity", months, shrink_trend=True
    )
    clipped_cols = {
        name: F.expr(f"IF({name} < 0, 0, {name})")
        for name in ("forecast", "lower", "upper")
    }
    return forecasts.withColumns(clipped_cols)


def forecast_backtest(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Compare the final year's actual amounts by region and category with forecasts fitted on earlier years.

    ``naive`` is the seasonal naive baseline that a model should beat: the same month of the previous year.
    """
    keys = ["region", "category"]
    is_train = F.year("period") < years.last
    amounts = materialize(
        star.series(keys, ["amount", "line_count"], years)
        .where(f"region <> '{UNKNOWN}' AND category <> '{UNKNOWN}'")
        .withColumns(
            {
                "naive": F.lag("amount", 12).over(
                    Window.partitionBy(*keys).orderBy("period")
                ),
                "past_sales": group_total(F.when(is_train, F.col("line_count")), keys),
            }
        )
        .where("past_sales > 0"),
        "series",
    )
    forecasts = forecast_series(
        amounts.where(is_train),
        keys,
        "amount",
        [date(years.last, month, 1) for month in range(1, 13)],
    )
    return amounts.join(forecasts, [*keys, "period"]).selectExpr(
        *keys, "period", "amount AS actual", "naive", "forecast"
    )


def smooth_monthly_demand(
    star: Star,
    years: Years = SALES_YEARS,
    alpha: float = 0.3,
    beta: float = 0.1,
    gamma: float = 0.2,
) -> DataFrame:
    """Apply additive Holt-Winters smoothing to monthly units per product and region.

    The first year initialises the level and seasonality. Each later month gets a one-step-ahead forecast,
    ``fitted``, and the updated level, trend and season, smoothed by ``alpha``, ``beta`` and ``gamma`` respectively.
    """
    state_type = "struct<fitted double, level double, trend double, season double>"

    def append_state(states: Column, units: Column) -> Column:
        previous = F.element_at(states, -1)
        season = F.element_at(states, -12)["season"]
        expected_level = previous["level"] + previous["trend"]
        level = alpha * (units - season) + (1 - alpha) * expected_level
        trend = beta * (level - previous["level"]) + (1 - beta) * previous["trend"]
        state = F.struct(
            expected_level + season,
            level,
            trend,
            gamma * (units - level) + (1 - gamma) * season,
        )
        return F.array_append(states, state.cast(state_type))

    initial_states = F.expr(
        f"transform(slice(units, 1, 12), y -> CAST((0, mean, 0, y - mean) AS {state_type}))"
    )
    return (
        _monthly_units(star, years)
        .groupBy(*_PRODUCT_REGION_KEYS)
        .agg(
            F.expr("sort_array(collect_list((period, quantity))).quantity AS units"),
            F.expr(
                f"avg(quantity) FILTER (WHERE year(period) = {years.first}) AS mean"
            ),
        )
        .select(
            "*",
            F.posexplode(
                F.aggregate(
                    F.expr("slice(units, 13, size(units))"),
                    initial_states,
                    append_state,
                )
            ),
        )
        .where("pos >= 12")
        .selectExpr(
            *_PRODUCT_REGION_KEYS,
            f"add_months(DATE'{years.start}', pos) AS period",
            "units[pos] AS quantity",
            "col.*",
        )
    )


def run_forecast_product_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per product and region for the planning quarter."""
    return forecast_product_region(Star.open(spark, data_dir))


def run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecasting model on the final year, by region and category."""
    return forecast_backtest(Star.open(spark, data_dir))


def run_smooth_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly units per product and region into level, trend and seasonality."""
    return smooth_monthly_demand(Star.open(spark, data_dir))


def _monthly_units(star: Star, years: Years) -> DataFrame:
    return star.series(_PRODUCT_REGION_KEYS, ["quantity"], years).where(
        is_known("product_key")
    )
