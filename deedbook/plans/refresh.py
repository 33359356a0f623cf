"""Full refresh of the sales snapshot and its derived tables from a raw table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deedbook.operators import records, rollups
from deedbook.plans import marks
from deedbook.plans.steps import run_concurrently
from deedbook.sources import tables
from deedbook.sources.scratch import scratch_scope
from deedbook.sources.tables import Table
from deedbook.sources.warehouse import Draft, Edition, Warehouse

ROLLUP_KEYS = {
    tables.ROLLUP_STATS: rollups.STATS_KEYS,
    tables.ROLLUP_QUARTERLY: rollups.QUARTERLY_KEYS,
    tables.ROLLUP_SUBURB: rollups.SUBURB_KEYS,
}
DERIVED_TABLES = (*ROLLUP_KEYS, tables.RECENT_SALES)

# Sentinel partition value for non-sale records. No real contract has this year.
_NO_YEAR = 0


class MalformedRecordsError(ValueError):
    """Raised when a strict refresh finds records it cannot parse. Nothing is published."""

    def __init__(self, count: int, example: Row):
        super().__init__(
            f"{count} malformed record(s), such as line {example.line_number} of {example.source_file}: "
            f"{example.bad_field} is {example.bad_value!r}"
        )
        self.count = count
        self.example = example


def refresh_warehouse(
    warehouse: Warehouse,
    run_date: date,
    raw: DataFrame | None = None,
    derived: Sequence[Table] = DERIVED_TABLES,
    strict: bool = False,
) -> Edition:
    """Atomically replace the snapshot, the rejected and withheld records and the `derived` tables.

    `raw` defaults to the warehouse's own raw table. Existing derived tables are rebuilt even if not listed
    in `derived`, so none is left stale. If `strict`, any malformed record raises `MalformedRecordsError`
    and nothing is published. The new tables are registered so they can be queried by name in SQL.
    """
    with scratch_scope(warehouse.spark), warehouse.publishing() as draft:
        rebuilt_tables = rebuild_tables(draft, run_date, raw, derived, strict)
    draft.register(*rebuilt_tables)
    return draft


def rebuild_tables(
    draft: Draft,
    run_date: date,
    raw: DataFrame | None = None,
    derived: Sequence[Table] = DERIVED_TABLES,
    strict: bool = False,
) -> list[Table]:
    """Run the rebuild step of `refresh_warehouse` in an existing draft and return the replaced tables.

    Raw lines are shuffled once, as text, and parsed in the write task. The few non-sale records are written to a
    sentinel partition of the snapshot, which is then detached. The derived tables read only the columns they need.
    If `strict`, lines are validated before the shuffle, so a validation failure costs a scan but no snapshot write.
    """
    draft.marks[marks.SNAPSHOT_DATE] = run_date.toordinal()
    draft.marks.pop(marks.SNAPSHOT_RAW_ID, None)
    if raw is None:
        raw = draft.read(tables.RAW_RECORDS)
        draft.marks[marks.SNAPSHOT_RAW_ID] = draft.marks.get(marks.LAST_RAW_ID, 0)
    if strict:
        _raise_if_malformed(
            records.get_rejected_records(
                records.get_non_sale_records(
                    raw.select(*records.RECORD_KEY, "ingested_at"), run_date
                )
            )
        )
    partition_year = F.expr(f"if(status = 'accepted', contract_year, {_NO_YEAR})")
    parsed = records.parse_records(records.deduplicate_and_cluster(raw), run_date)
    draft.replace(
        tables.SALES, parsed.withColumn("contract_year", partition_year), clustered=True
    )
    non_sales = draft.detach(tables.SALES, [_NO_YEAR]).select(
        *records.RECORD_KEY, "first_loaded_at"
    )
    non_sales = records.parse_records(non_sales, run_date)
    if strict:
        # A live source, such as a database, may have gained rows since it was validated.
        _raise_if_malformed(records.get_rejected_records(non_sales))
    sales = draft.read(tables.SALES)
    derived = [
        table
        for table in DERIVED_TABLES
        if table in derived or table.name in draft.folders
    ]
    run_concurrently(
        draft.spark,
        partial(draft.replace, tables.REJECTS, records.get_rejected_records(non_sales)),
        partial(
            draft.replace,
            tables.WITHHELD,
            records.get_withheld_records(non_sales, run_date),
        ),
        *(
            partial(_rebuild_derived_table, draft, table, sales, run_date)
            for table in derived
        ),
    )
    return [tables.SALES, tables.REJECTS, tables.WITHHELD, *derived]


def compute_control_totals(edition: Edition) -> DataFrame:
    """Return the row count, sales count and total price per table. The snapshot and rollups must reconcile."""

    def compute_table_totals(table: Table) -> DataFrame:
        count_expr, price_col = (
            ("sales_count", "price_sum")
            if table in ROLLUP_KEYS
            else ("1", "purchase_price")
        )
        return edition.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({count_expr}), 0) AS sales_count",
            f"cast(sum({price_col}) AS decimal(30,2)) AS price_sum",
        )

    return reduce(
        DataFrame.union, map(compute_table_totals, (tables.SALES, *DERIVED_TABLES))
    )


def attribute_sales_growth(before: Edition, after: Edition) -> DataFrame:
    """Break down the sales added between two refreshes of an append-only raw table, per contract quarter.

    Added sales are either `matured` (previously withheld as future-dated) or `newly_loaded` between the refreshes.
    """
    quarter_keys = ["contract_year", "contract_quarter"]
    run_date = date.fromordinal(after.marks[marks.SNAPSHOT_DATE])
    matured = before.read(tables.WITHHELD).filter(F.col("contract_date") <= run_date)
    counts = (
        before.read(tables.ROLLUP_QUARTERLY)
        .selectExpr(*quarter_keys, "sales_count AS earlier", "0 AS due", "0 AS later")
        .union(
            matured.selectExpr(
                "year(contract_date)", "quarter(contract_date)", "0", "1", "0"
            )
        )
        .union(
            after.read(tables.ROLLUP_QUARTERLY).selectExpr(
                *quarter_keys, "0", "0", "sales_count"
            )
        )
    )
    return counts.groupBy(*quarter_keys).agg(
        F.expr("sum(earlier) AS sales_before"),
        F.expr("sum(due) AS matured"),
        F.expr("sum(later - earlier - due) AS newly_loaded"),
        F.expr("sum(later) AS sales_after"),
    )


def _raise_if_malformed(rejects: DataFrame) -> None:
    count, example = rejects.agg(
        F.count("*"), F.min(F.struct(*rejects.columns))
    ).first()
    if count:
        raise MalformedRecordsError(count, example)


def _rebuild_derived_table(
    draft: Draft, table: Table, sales: DataFrame, run_date: date
) -> None:
    if table == tables.RECENT_SALES:
        draft.replace(table, rollups.recent_sales(sales, run_date))
    else:
        draft.replace(table, rollups.build_rollup(sales, ROLLUP_KEYS[table]))
