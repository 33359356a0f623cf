"""Price indexes fitted by exact least squares.

Both models reduce to one unknown per period. Spark aggregates the normal equations over all sales, so the
driver only collects and solves a square matrix with one row per year or quarter, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.calendar import FIRST_YEAR
from deedbook.functions.numbers import MIN_MARKET_PRICE
from deedbook.sources.scratch import materialize

MAX_RESALE_PRICE_RATIO = 20


def repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Compute a yearly repeat-sales index (Bailey, Muth and Nourse, 1963), with the first year set to 100."""
    year_pairs = materialize(
        pairs.filter(
            f"year(bought_on) >= {FIRST_YEAR} AND year(sold_on) > year(bought_on)"
        )
        .filter(
            f"greatest(sold_for, bought_for) <= least(sold_for, bought_for) * {MAX_RESALE_PRICE_RATIO}"
        )
        .groupBy(F.year("bought_on").alias("bought"), F.year("sold_on").alias("sold"))
        .agg(F.expr("count(*) AS resales"), F.expr("sum(ln(price_ratio)) AS gain"))
    )
    bought, sold, resale_counts, log_returns = (
        column.to_numpy() for column in year_pairs.toArrow().columns
    )
    years = np.union1d(bought, sold)
    bought = np.searchsorted(years, bought)
    sold = np.searchsorted(years, sold)
    adjacency = np.zeros((len(years), len(years)))
    adjacency[bought, sold] = adjacency[sold, bought] = resale_counts
    rhs = np.bincount(sold, log_returns, len(years)) - np.bincount(
        bought, log_returns, len(years)
    )
    return (
        year_pairs.selectExpr(
            "explode(array(bought, sold)) AS contract_year", "resales"
        )
        .groupBy("contract_year")
        .agg(F.sum("resales").alias("pair_count"))
        .withColumn("price_index", _solve_index("contract_year", years, adjacency, rhs))
    )


def mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Compute a quarterly index with a fixed effect per (suburb, property type), with the first quarter set to 100.

    The segment fixed effects are eliminated algebraically. Each segment is reduced to a short vector of
    quarterly aggregates, and each task sums the outer products of its vectors.
    """
    segment_cols = ["suburb", "property_type"]
    segment_stats = materialize(
        sales.filter(
            f"contract_year >= {FIRST_YEAR} AND suburb IS NOT NULL AND purchase_price >= {MIN_MARKET_PRICE}"
        )
        .groupBy(
            *segment_cols, F.expr("contract_year * 4 + contract_quarter - 1 AS period")
        )
        .agg(
            F.expr("count(*) AS sales"), F.expr("sum(ln(purchase_price)) AS log_total")
        )
    )
    periods = np.sort(
        segment_stats.select("period").distinct().toArrow()["period"].to_numpy()
    )
    n_periods = len(periods)
    entries = (
        segment_stats.groupBy(*segment_cols)
        .agg(F.expr("collect_list(struct(period, sales, log_total)) AS quarters"))
        .select("quarters")
        .mapInArrow(
            partial(_accumulate_normal_equations, periods=periods),
            "entry bigint, amount double",
        )
        .groupBy("entry")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    system = np.zeros((n_periods + 1, n_periods))
    system.flat[entries["entry"].to_numpy()] = entries["amount"].to_numpy()
    return (
        segment_stats.groupBy("period")
        .agg(F.sum("sales").alias("sales_count"))
        .select(
            F.expr("int(period div 4) AS contract_year"),
            F.expr("period % 4 + 1 AS contract_quarter"),
            "sales_count",
            _solve_index(
                "period", periods, system[:n_periods], system[n_periods]
            ).alias("price_index"),
        )
    )


def _accumulate_normal_equations(
    batches: Iterable[pa.RecordBatch], periods: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's nonzero partial sums: the quarter adjacency matrix, then a row for the right-hand side."""
    system = np.zeros((len(periods) + 1, len(periods)))
    for batch in batches:
        quarters = batch["quarters"].flatten()
        indices = pc.list_parent_indices(batch["quarters"]).to_numpy(), np.searchsorted(
            periods, quarters.field("period")
        )
        sales, log_totals = np.zeros((2, len(batch), len(periods)))
        sales[indices], log_totals[indices] = quarters.field("sales"), quarters.field(
            "log_total"
        )
        shares = sales / sales.sum(axis=1, keepdims=True)
        system[:-1] += sales.T @ shares
        system[-1] += log_totals.sum(axis=0) - log_totals.sum(axis=1) @ shares
    nonzero = np.flatnonzero(system)
    yield pa.record_batch({"entry": nonzero, "amount": system.flat[nonzero]})


def _solve_index(
    period_col: str, periods: Sequence[int], adjacency: np.ndarray, rhs: np.ndarray
) -> Column:
    """Solve for each period's index and look it up by `period_col`; null if not connected to the first period.

    The normal equations are `L @ log_levels = rhs`, where L is the graph Laplacian of the weighted `adjacency` matrix.
    """
    connected = np.arange(len(periods)) == 0
    for _ in periods:
        connected |= (adjacency[connected] > 0).any(axis=0)
    unknowns = np.flatnonzero(connected)[1:]
    log_levels = np.zeros(len(periods))
    log_levels[unknowns] = np.linalg.solve(
        (np.diag(adjacency.sum(axis=1)) - adjacency)[np.ix_(unknowns, unknowns)],
        rhs[unknowns],
    )
    map_entries = ", ".join(
        f"{periods[i]}, {100 * np.exp(log_levels[i])}D"
        for i in np.flatnonzero(connected)
    )
    return F.expr(
        f"try_element_at(cast(map({map_entries}) AS map<int, double>), {period_col})"
    )
