"""Appraise house sales with an exact k-nearest-neighbour search that avoids a self-join.

A sale's *comparables* are the five sales of other properties in its postcode, contracted in the 180
days before it, that are closest in land area. Ties are broken by latest date, then lowest price.

Dates are bucketed into 180-day periods, so a *cell* (one postcode and period) needs only its own sales
and those of the previous period. Within a cell, rows act as *queries* (non-null `record`), *candidates*
(`offers` is true) or both, and a binary search resolves every query. Skewed cells are split further into
area *bands*, each of which also receives the few candidates from other bands that could still be among
the nearest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.functions.numbers import log_bucket
from deedbook.operators.joins import get_hot_key_threshold, lookup_join
from deedbook.operators.records import RECORD_KEY
from deedbook.sources.scratch import materialize

NUM_COMPARABLES = 5
LOOKBACK_DAYS = 180

# Encode area as an integer in units of 0.0001 square metres, offset so that the maximum fits in a bigint.
_AREA_UNITS = "bigint(area * 10000 - 5000000000000000000)"
_SEARCH_COLUMNS = ["cell", "record", "offers", "property_id", "day", "units", "cents"]
_RESULT_SCHEMA = """record struct<source_file: string, line_number: int, raw_line: string>,
    cents bigint, units bigint, comparables bigint, middle_cents bigint, farthest_units bigint"""


def appraise(sales: DataFrame) -> DataFrame:
    """Return the count, median price and largest area gap of the comparables for each priced house sale with an area."""
    houses = materialize(
        sales.filter(
            "property_type = 'House' AND area_type = 'M' AND area > 0 AND purchase_price > 0"
        )
        .filter("property_id IS NOT NULL AND post_code IS NOT NULL")
        .select(
            *RECORD_KEY,
            "post_code",
            "property_id",
            "area",
            "purchase_price",
            "contract_date",
        )
    )
    cell_rows = houses.selectExpr("*", "explode(array(0, 1)) AS ahead").selectExpr(
        f"concat_ws(';', post_code, floor(unix_date(contract_date) / {LOOKBACK_DAYS}) + ahead) AS cell",
        f"if(ahead = 0, struct({', '.join(RECORD_KEY)}), NULL) AS record",
        "true AS offers",
        "property_id",
        f"pmod(unix_date(contract_date), {LOOKBACK_DAYS}) - ahead * {LOOKBACK_DAYS} AS day",
        f"{_AREA_UNITS} AS units",
        "bigint(purchase_price * 100) AS cents",
        "area",
        f"hash({', '.join(RECORD_KEY)}) AS sale",
    )
    skew_threshold = get_hot_key_threshold(sales)
    total_rows, max_cell_rows = (
        cell_rows.groupBy("cell")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    if max_cell_rows > skew_threshold:
        cell_rows = _split_skewed_cells(cell_rows, skew_threshold)

    # Batch small cells into search groups of about `skew_threshold` rows.
    num_groups = max(
        sales.sparkSession.sparkContext.defaultParallelism, total_rows // skew_threshold
    )
    results = (
        cell_rows.selectExpr(
            *_SEARCH_COLUMNS, f"pmod(xxhash64(cell), {num_groups}) AS search_group"
        )
        .groupBy("search_group")
        .applyInArrow(_search_comparables, _RESULT_SCHEMA)
    )
    area_gap = "abs(cast(farthest_units AS decimal(20,0)) - units) / 10000"
    return results.selectExpr(
        "record.*",
        "cast(cents * 0.01 AS decimal(20,2)) AS purchase_price",
        "int(comparables) AS comparables",
        "if(comparables > 0, middle_cents / 200, NULL) AS estimate",
        f"if(comparables > 0, cast({area_gap} AS decimal(20,4)), NULL) AS largest_area_gap",
    )


def _split_skewed_cells(cell_rows: DataFrame, skew_threshold: int) -> DataFrame:
    """Split each cell with more than `skew_threshold` rows into area bands.

    A band can still be large when many sales have the same area. Its queries are then salted (the `share`
    column), and its pruned candidates are replicated to every salt value.
    """
    bucketed = cell_rows.withColumn("step", log_bucket("area"))
    bands = materialize(
        bucketed.groupBy("cell", "step")
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY cell) AS in_cell",
            f"(sum(n) OVER (PARTITION BY cell ORDER BY step) - n) div {skew_threshold} AS fill",
        )
        .filter(f"in_cell > {skew_threshold}")
        .selectExpr(
            "cell",
            "step",
            "n",
            "dense_rank() OVER (PARTITION BY cell ORDER BY fill) AS band",
        )
        .selectExpr(
            "cell",
            "step",
            "band",
            "max(band) OVER (PARTITION BY cell) AS last_band",
            f"ceil(sum(n) OVER (PARTITION BY cell, band) / {2 * skew_threshold}) AS shares",
        )
    )
    with_bands = materialize(lookup_join(bucketed, bands, ["cell", "step"], "left"))
    skewed = with_bands.filter("band IS NOT NULL")

    pruned = materialize(
        _top_candidates_per_group(
            skewed.drop("record", "sale", "area", "step", "shares"),
            "cell, day, units",
            "cents",
        )
    )
    candidates = (
        pruned.unionByName(_replicate_boundary_candidates(pruned))
        .join(bands.select("cell", "band", "shares").distinct(), ["cell", "band"])
        .withColumn("share", F.expr("explode(sequence(0, shares - 1))"))
    )
    queries = skewed.filter("record IS NOT NULL").withColumns(
        {"share": F.expr("pmod(sale, shares)"), "offers": F.lit(False)}
    )
    salted = queries.unionByName(candidates, allowMissingColumns=True).withColumn(
        "cell", F.concat_ws(";", "cell", "band", "share")
    )
    return (
        with_bands.filter("band IS NULL")
        .select(*_SEARCH_COLUMNS)
        .unionByName(salted.select(*_SEARCH_COLUMNS))
    )


def _top_candidates_per_group(
    candidates: DataFrame, group_by: str, order_by: str
) -> DataFrame:
    """Keep the top ten candidates per group, with at most five per property.

    This preserves the top five for any query once its own property is excluded.
    """
    for partition_by, limit in (
        (f"{group_by}, property_id", NUM_COMPARABLES),
        (group_by, 2 * NUM_COMPARABLES),
    ):
        row_number = F.expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        )
        candidates = (
            candidates.withColumn("place", row_number)
            .filter(f"place <= {limit}")
            .drop("place")
        )
    return candidates


def _replicate_boundary_candidates(candidates: DataFrame) -> DataFrame:
    """Replicate each band's boundary candidates, per day, to the higher and lower bands where they may be selected.

    A candidate is dominated once five from the same day and property are nearer, or once the property has
    changed ten times among the nearer ones, since at least five of those are then eligible for any query.
    """
    partition_by = "cell, day, direction"
    window = f"OVER (PARTITION BY {partition_by} ORDER BY direction * units, cents DESC, property_id)"
    boundary_candidates = _top_candidates_per_group(
        candidates.selectExpr("*", "explode(array(1, -1)) AS direction"),
        f"{partition_by}, band",
        "direction * units DESC, cents",
    )
    run_count_cutoff = f"""min(direction * band) OVER (PARTITION BY {partition_by} ORDER BY run DESC
                      RANGE BETWEEN UNBOUNDED PRECEDING AND {2 * NUM_COMPARABLES} PRECEDING)"""
    same_property_cutoff = f"if(lead(run, {NUM_COMPARABLES}) {window} = run, direction * lead(band, {NUM_COMPARABLES}) {window}, NULL)"
    return (
        boundary_candidates.selectExpr(
            "*", f"int(NOT property_id <=> lag(property_id) {window}) AS changes"
        )
        .selectExpr("*", f"sum(changes) {window} AS run")
        .selectExpr(
            "*",
            f"least({run_count_cutoff}, {same_property_cutoff}, if(direction = 1, last_band, -1)) AS reach",
        )
        .filter("reach > direction * band")
        .withColumn(
            "band", F.expr("explode(sequence(band + direction, direction * reach))")
        )
        .select(*candidates.columns)
    )


def _search_comparables(cells: pa.Table) -> pa.Table:
    """Find the comparables for every query in a group of cells. `middle_cents` is the sum of the two middle prices."""
    cell_ids, property_ids = (
        pc.index_in(cells[name], cells[name].unique()).to_numpy()
        for name in ("cell", "property_id")
    )
    day, units, cents = (cells[name].to_numpy() for name in ("day", "units", "cents"))
    queries = np.flatnonzero(cells["record"].is_valid().to_numpy())
    candidates = np.flatnonzero(cells["offers"].to_numpy())
    sort_key = (
        cell_ids.astype(np.int64) * len(cells)
        + np.unique(units, return_inverse=True)[1]
    )

    # Candidates with the same area as the query count as below it, so the two search directions never overlap.
    per_direction = []
    for key, side in ((sort_key, "right"), (-sort_key, "left")):
        sorted_candidates = candidates[
            np.lexsort((-cents[candidates], day[candidates], key[candidates]))
        ]
        per_direction.append(
            _find_preceding_candidates(
                queries, sorted_candidates, key, side, day, property_ids
            )
        )
    neighbours = np.hstack(per_direction)

    is_valid = (neighbours >= 0) & (cell_ids[neighbours] == cell_ids[queries, None])
    neighbour_units = units[neighbours]
    query_units = units[queries, None]
    # The largest possible gap overflows int64, but is correct when reinterpreted as uint64.
    area_gap = (
        np.maximum(neighbour_units, query_units)
        - np.minimum(neighbour_units, query_units)
    ).view(np.uint64)
    neighbours = np.take_along_axis(
        neighbours,
        np.lexsort((cents[neighbours], -day[neighbours], area_gap, ~is_valid)),
        axis=1,
    )
    count = np.minimum(is_valid.sum(axis=1), NUM_COMPARABLES)
    rows = np.arange(len(queries))
    is_selected = np.arange(neighbours.shape[1]) < count[:, None]
    prices_desc = -np.sort(np.where(is_selected, -cents[neighbours], 0), axis=1)
    return pa.table(
        {
            "record": cells["record"].take(queries),
            "cents": cents[queries],
            "units": units[queries],
            "comparables": count,
            "middle_cents": prices_desc[rows, (count - 1) // 2]
            + prices_desc[rows, count // 2],
            "farthest_units": units[neighbours[rows, count - 1]],
        }
    )


def _find_preceding_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    key: np.ndarray,
    side: str,
    day: np.ndarray,
    property_ids: np.ndarray,
) -> np.ndarray:
    """Return the row indices of the five candidates preceding each query in `key` order, padded with -1.

    Only candidates from other properties within the lookback window are considered.
    """
    neighbours = np.full((len(queries), NUM_COMPARABLES), -1)
    query_days = day[queries]
    candidate_days = day[candidates]
    for query_day in np.unique(query_days):
        recent = candidates[
            (candidate_days < query_day) & (candidate_days >= query_day - LOOKBACK_DAYS)
        ]
        if not len(recent):
            continue
        rows = np.flatnonzero(query_days == query_day)
        candidate_properties = property_ids[recent]
        query_properties = property_ids[queries[rows]]
        # Precompute the index before each run, so that a run of the query's own property is skipped in one step.
        before_run = (
            np.maximum.accumulate(
                np.where(
                    np.diff(candidate_properties, prepend=-1), np.arange(len(recent)), 0
                )
            )
            - 1
        )
        cursor = np.searchsorted(key[recent], key[queries[rows]], side) - 1
        for rank in range(NUM_COMPARABLES):
            cursor = np.where(
                (cursor >= 0) & (candidate_properties[cursor] == query_properties),
                before_run[cursor],
                cursor,
            )
            neighbours[rows, rank] = np.where(cursor >= 0, recent[cursor], -1)
            cursor = np.maximum(cursor - 1, -1)
    return neighbours
