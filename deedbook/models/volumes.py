"""Forecast quarterly sales volume per district, one year ahead.

District-level quarterly counts are noisy, so the forecast is top-down: annual market volume, times the
quarter's seasonal share, times the district's market share. Each factor is an exponentially weighted
average over past years, with a decay factor suited to how quickly it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.calendar import FIRST_YEAR
from deedbook.sources.scratch import materialize

# Annual decay factors: each year of history is weighted by decay ** age.
_VOLUME_DECAY = 0.4
_DISTRICT_DECAY = 0.75
_SEASON_DECAY = 0.9


def forecast(sales: DataFrame, year: int) -> DataFrame:
    """Forecast sales per district and quarter of `year` from earlier years, alongside actual and prior-year counts."""
    counts = materialize(
        sales.filter(
            f"district_code != '' AND contract_year BETWEEN {FIRST_YEAR} AND {year}"
        )
        .groupBy(
            "district_code",
            "contract_quarter",
            F.expr(f"{year - 1} - contract_year AS age"),
        )
        .agg(F.count("*").alias("n"))
    )
    history = counts.filter("age >= 0")
    # One row per quarter: the rate that converts a district's weighted historical count into a forecast.
    quarterly_rates = (
        history.groupBy("contract_quarter")
        .agg(
            F.expr(f"{_decayed_sum_sql(_VOLUME_DECAY)} AS volume"),
            F.expr(f"{_decayed_sum_sql(_DISTRICT_DECAY)} AS districts"),
            F.expr(f"{_decayed_sum_sql(_SEASON_DECAY)} AS season"),
            F.expr("max(age) + 1 AS years"),
        )
        .selectExpr(
            "contract_quarter",
            f"""sum(volume) OVER () * (1 - {_VOLUME_DECAY}D) / (1 - pow({_VOLUME_DECAY}D, max(years) OVER ()))
                * season / sum(season) OVER () / sum(districts) OVER () AS rate""",
        )
    )
    actuals = counts.groupBy("district_code", "contract_quarter").agg(
        F.expr("sum(if(age = -1, n, 0)) AS actual_sales"),
        F.expr("sum(if(age = 0, n, 0)) AS baseline_sales"),
    )
    return (
        history.groupBy("district_code")
        .agg(F.expr(f"{_decayed_sum_sql(_DISTRICT_DECAY)} AS weight"))
        .selectExpr("*", "explode(sequence(1, 4)) AS contract_quarter")
        .join(F.broadcast(quarterly_rates), "contract_quarter", "left")
        .join(actuals, ["district_code", "contract_quarter"], "left")
        .selectExpr(*actuals.columns, "weight * rate AS forecast_sales")
        .fillna(0)
    )


def evaluate_forecasts(forecasts: DataFrame) -> tuple[float | None, float | None]:
    """Return the total absolute error of the forecast and of the seasonal naive (prior-year) baseline."""
    error_exprs = (
        f"double(sum(abs({column} - actual_sales)))"
        for column in ("forecast_sales", "baseline_sales")
    )
    return tuple(forecasts.selectExpr(*error_exprs).first())


def _decayed_sum_sql(decay: float) -> str:
    return f"sum(n * pow({decay}D, age))"
