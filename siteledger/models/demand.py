"""Demand forecasting by material category."""

from __future__ import annotations

from datetime import date
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from siteledger.functions.columns import month_label, safe_divide, sum_or_zero
from siteledger.models.regression import report_metrics
from siteledger.operators.relational import known
from siteledger.sources.scratch import new_scratch_path, materialize
from siteledger.sources.tables import observe_metrics, read_inputs, write_table

FORECAST_START_DATE = date(2025, 2, 1)

# Annual order count at which category and global seasonality are weighted equally.
SEASON_SHRINKAGE_ORDERS = 20_000


def category_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_month: date = FORECAST_START_DATE,
    months: int = 3,
    max_growth: float = 2.0,
) -> DataFrame:
    """Forecast monthly demand per category and report the forecast and flat baseline errors."""
    output_dir = output_dir or new_scratch_path(spark, "demand-forecast")
    inputs = read_inputs(spark, input_dir)

    def total_absolute_error(prediction_col: str) -> Column:
        return F.sum(F.abs(F.col(prediction_col) - F.col("actual_qty")))

    orders = inputs.raw_orders
    categories = inputs.material_categories
    forecast, observation = observe_metrics(
        forecast_demand(orders, categories, first_month, months, max_growth),
        forecast_absolute_error=total_absolute_error("forecast_qty"),
        baseline_absolute_error=total_absolute_error("baseline_qty"),
    )
    saved_forecast = write_table(forecast, f"{output_dir}/forecast")
    report_metrics(spark, output_dir, observation.get)
    return saved_forecast


def forecast_demand(
    orders: DataFrame,
    categories: DataFrame,
    first_month: date,
    months: int,
    max_growth: float,
) -> DataFrame:
    """Forecast demand as last year's quantity * annual growth * the month's seasonal share.

    Growth and seasonality are estimated from all prior years. They use order counts, which unlike
    quantities are additive across categories, so small categories can be shrunk toward the global
    pattern. Annual growth or decline is capped at a factor of ``max_growth``. The baseline is last
    year's monthly mean.
    """
    if not 1 <= months <= 12:
        raise ValueError("the forecast reaches from 1 to 12 months ahead")
    monthly = materialize(
        known(_aggregate_monthly_demand(orders, first_month), categories, "cat_id")
    )
    growth, effective_years = _estimate_market_trend(monthly, max_growth)

    def sum_if(column: str, condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col(column)))

    year = F.col("year")
    monthly_stats = monthly.groupBy("cat_id", "step").agg(
        sum_if("quantity", year == 0).alias("actual_qty"),
        sum_if("quantity", year == -1).alias("recent_qty"),
        (sum_if("orders", year < 0) / F.lit(effective_years)[F.col("step")]).alias(
            "usual_orders"
        ),
    )
    calendar = categories.selectExpr("cat_id", "explode(sequence(0, 11)) AS step")

    # The input to these windows is only twelve rows per category.
    by_category, by_month, overall = (
        Window.partitionBy(*keys) for keys in (["cat_id"], ["step"], [])
    )

    def sum_avg_orders(window: WindowSpec) -> Column:
        return F.sum("usual_orders").over(window)

    global_share = F.zeroifnull(
        safe_divide(sum_avg_orders(by_month), sum_avg_orders(overall))
    )
    share = (F.col("usual_orders") + SEASON_SHRINKAGE_ORDERS * global_share) / (
        sum_avg_orders(by_category) + SEASON_SHRINKAGE_ORDERS
    )
    last_year_qty = F.sum("recent_qty").over(by_category)
    return (
        calendar.join(monthly_stats, ["cat_id", "step"], "left")
        .fillna(0)
        .withColumns(
            {
                "baseline_qty": last_year_qty / 12,
                "forecast_qty": last_year_qty * growth * share,
            }
        )
        .filter(F.col("step") < months)
        .select(
            "cat_id",
            month_label(F.add_months(F.lit(first_month), F.col("step"))).alias("month"),
            "actual_qty",
            "baseline_qty",
            "forecast_qty",
        )
    )


def _aggregate_monthly_demand(orders: DataFrame, first_month: date) -> DataFrame:
    """Aggregate order count and quantity by category and month.

    ``year`` is the year offset from ``first_month``; ``step`` is the month offset within that year.
    """
    start_month_index = first_month.year * 12 + first_month.month
    offset = F.year("order_date") * 12 + F.month("order_date") - start_month_index
    return (
        orders.filter("quantity > 0 AND order_date IS NOT NULL")
        .groupBy(
            "cat_id",
            F.floor(offset / 12).alias("year"),
            F.pmod(offset, 12).alias("step"),
        )
        .agg(F.count("*").alias("orders"), F.sum("quantity").alias("quantity"))
    )


def _estimate_market_trend(
    monthly: DataFrame, max_growth: float
) -> tuple[float, list[float]]:
    """Return the annual order growth factor and the effective years of history for each month.

    Years are weighted by trend relative to last year, and months with no orders are treated as
    missing data. The collect is bounded at one row per month of history.
    """
    history = monthly.filter("year < 0").groupBy("year", "step").sum("orders").collect()
    counts = {(year, step): count for year, step, count in sorted(history)}
    yoy_pairs = [
        (count, counts.get((year + 1, step))) for (year, step), count in counts.items()
    ]
    prev_total, next_total = (
        sum(pair[i] for pair in yoy_pairs if pair[1]) for i in (0, 1)
    )
    growth = (
        min(max(next_total / prev_total, 1 / max_growth), max_growth)
        if prev_total
        else 1.0
    )

    # With declining demand, an outlier date far in the past would get a huge weight, so cap each
    # month's weight based on its own order count.
    effective_years = [0.0] * 12
    max_count = max(counts.values(), default=1)
    for (year, step), count in counts.items():
        trend_weight = exp(min((year + 1) * log(growth), log(12 * count / max_count)))
        effective_years[step] += 1 if year == -1 else trend_weight
    return growth, [years or 1.0 for years in effective_years]
