"""Metrics for reporting lag, settlement periods and the unsettled backlog."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.calendar import FIRST_YEAR
from deedbook.operators.percentiles import compute_exact_percentiles, count_values

_DAY_PERCENTILES = {"median_days": 0.5, "p90_days": 0.9}
_OVER_ONE_YEAR_COUNT_SQL = "if(value > 365, n, 0)"


def reporting_lag(sales: DataFrame) -> DataFrame:
    """Summarize the days from contract to first load for sales from weekly archives, per load month."""
    weekly_sales = sales.filter("contains(source_file, '/weekly/')").withColumn(
        "load_month", F.expr("trunc(date(first_loaded_at), 'month')")
    )
    lag_counts = count_values(
        weekly_sales, ["load_month"], "datediff(date(first_loaded_at), contract_date)"
    )
    count_exprs = {
        "sales_count": "n",
        "early_count": "if(value < 0, n, 0)",
        "over_year_count": _OVER_ONE_YEAR_COUNT_SQL,
    }
    return compute_exact_percentiles(
        lag_counts, ["load_month"], _DAY_PERCENTILES, count_exprs
    )


def settlement_periods(sales: DataFrame, run_date: date) -> DataFrame:
    """Summarize the days from contract to settlement per settlement year and property type.

    Sales settled before their contract date are counted but excluded from the percentiles.
    """
    keys = ["settlement_year", "property_type"]
    days_sql = "if(settlement_date >= contract_date, datediff(settlement_date, contract_date), NULL)"
    period_counts = count_values(
        sales.filter(F.col("settlement_date") <= run_date), keys, days_sql
    )
    count_exprs = {
        "sales_count": "n",
        "reversed_count": "if(value IS NULL, n, 0)",
        "over_year_count": _OVER_ONE_YEAR_COUNT_SQL,
    }
    return compute_exact_percentiles(period_counts, keys, _DAY_PERCENTILES, count_exprs)


def unsettled_backlog(sales: DataFrame, run_date: date) -> DataFrame:
    """Compute the count and value of unsettled contracts per district at each month end from 1990 to `run_date`.

    To avoid exploding a sale into every month it is open, each emits +1 in its contract month and -1 in its
    settlement month. The backlog is the cumulative sum of these deltas over a district's few hundred months.
    """
    next_day = run_date + timedelta(days=1)
    num_months = (next_day.year - FIRST_YEAR) * 12 + next_day.month - 1

    def month_index_sql(column: str) -> str:
        return f"(year({column}) - {FIRST_YEAR}) * 12 + month({column}) - 1"

    monthly_deltas = (
        sales.filter("settlement_date IS NOT NULL")
        .selectExpr(
            "district_code",
            "purchase_price",
            f"greatest({month_index_sql('contract_date')}, 0) AS opens",
            f"least({month_index_sql('settlement_date')}, {num_months}) AS closes",
        )
        .filter("opens < closes")
        .selectExpr(
            "district_code",
            "purchase_price",
            "stack(2, opens, 1, closes, -1) AS (month, step)",
        )
        .groupBy("district_code", "month")
        .agg(
            F.expr("sum(step) AS sales"),
            F.expr("sum(if(purchase_price IS NULL, 0, step)) AS priced"),
            F.expr("sum(purchase_price * step) AS value"),
        )
    )
    window_sql = "OVER (PARTITION BY district_code ORDER BY month)"
    return (
        monthly_deltas.selectExpr(
            "district_code",
            "month",
            f"lead(month) {window_sql} AS next_change",
            *(
                f"sum({name}) {window_sql} AS open_{name}"
                for name in ("sales", "priced", "value")
            ),
        )
        .filter("open_sales > 0")
        .withColumn("month", F.expr("explode(sequence(month, next_change - 1))"))
        .selectExpr(
            f"last_day(add_months(DATE '{FIRST_YEAR}-01-01', month)) AS month_end",
            "district_code",
            "open_sales",
            "cast(if(open_priced > 0, open_value, NULL) AS decimal(30,2)) AS open_value",
        )
    )
