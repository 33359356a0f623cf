"""Price analysis over individual sales. All medians and quartiles are exact."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.filters import DEFAULT_FILTERS, Filters
from deedbook.functions.numbers import PRICE, area_in_square_metres
from deedbook.operators.dashboard import TOP_SUBURBS
from deedbook.operators.percentiles import (
    compute_exact_percentiles,
    rank_descending,
    count_values,
    with_subtotals,
)
from deedbook.operators.rollups import STATS_KEYS, compute_price_measures, build_rollup
from deedbook.sources.scratch import materialize

MAP_BANDS = 5

_YEAR_KEYS = ["contract_year"]
_MARKET_KEYS = ["property_type", "contract_year"]
_SUBURB_MARKET_KEYS = ["suburb", *_MARKET_KEYS]
_HAS_SUBURB_AND_PRICE = "suburb IS NOT NULL AND purchase_price > 0"


def year_on_year_growth(sales: DataFrame) -> DataFrame:
    """Compare sales volume and median price per suburb, type and year with the previous calendar year."""
    previous_year_window = (
        Window.partitionBy("suburb", "property_type")
        .orderBy("contract_year")
        .rangeBetween(-1, -1)
    )
    return (
        build_rollup(sales.filter(_HAS_SUBURB_AND_PRICE), _SUBURB_MARKET_KEYS)
        .drop("price_sum")
        .withColumns(
            {
                "previous_count": F.coalesce(
                    F.max("sales_count").over(previous_year_window), F.lit(0)
                ),
                "previous_median": F.max("median_price").over(previous_year_window),
            }
        )
        .selectExpr("*", "median_price / previous_median AS growth_factor")
    )


def suburb_comparison(
    sales: DataFrame, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Compute each suburb's price quartiles, ratio to the market median and rank by median, per type and year."""
    quartiles = {"p25_price": 0.25, "median_price": 0.5, "p75_price": 0.75}
    price_counts = count_values(
        sales.filter(_HAS_SUBURB_AND_PRICE).filter(filters.matches()),
        _SUBURB_MARKET_KEYS,
        PRICE,
    )
    price_counts = with_subtotals(
        price_counts, _SUBURB_MARKET_KEYS, [_SUBURB_MARKET_KEYS, _MARKET_KEYS]
    )
    price_stats = materialize(
        compute_exact_percentiles(
            price_counts, _SUBURB_MARKET_KEYS, quartiles, {"sales_count": "n"}
        )
    )
    # Small enough to broadcast: one row per selected year and property type.
    market_medians = F.broadcast(
        price_stats.filter("suburb IS NULL").selectExpr(
            *_MARKET_KEYS, "median_price AS market_median"
        )
    )
    return (
        rank_descending(
            price_stats.filter("suburb IS NOT NULL"),
            _MARKET_KEYS,
            "median_price",
            "price_rank",
        )
        .join(market_medians, _MARKET_KEYS)
        .selectExpr(
            *_SUBURB_MARKET_KEYS,
            "sales_count",
            *quartiles,
            "median_price / market_median AS market_ratio",
            "price_rank",
        )
    )


def rank_suburbs_by_volume(
    sales: DataFrame, filters: Filters = DEFAULT_FILTERS, top_n: int = TOP_SUBURBS
) -> DataFrame:
    """Return each year's `top_n` suburbs by sales volume, with their market share and previous year's rank.

    No year is fully ranked. A top suburb's previous rank is the number of suburbs sorting at or before it
    that year, which takes `top_n` comparisons per suburb. All broadcasts have at most `top_n` rows per year.
    """
    volumes = materialize(
        sales.filter("suburb IS NOT NULL")
        .filter(filters.matches())
        .groupBy("contract_year", "suburb")
        .agg(F.count("*").alias("sales_count"))
    )
    volume_rank = F.row_number().over(
        Window.partitionBy("contract_year").orderBy(F.desc("sales_count"), "suburb")
    )
    top_suburbs = volumes.withColumn("suburb_rank", volume_rank).filter(
        F.col("suburb_rank") <= top_n
    )
    previous_top_suburb_volumes = volumes.join(
        F.broadcast(
            top_suburbs.selectExpr("contract_year - 1 AS contract_year", "suburb")
        ),
        ["contract_year", "suburb"],
    ).selectExpr("contract_year", "suburb AS leader", "sales_count AS leader_sales")
    previous_ranks = (
        volumes.join(F.broadcast(previous_top_suburb_volumes), "contract_year")
        .filter(
            "sales_count > leader_sales OR (sales_count = leader_sales AND suburb <= leader)"
        )
        .groupBy(
            F.expr("contract_year + 1 AS contract_year"), F.expr("leader AS suburb")
        )
        .agg(F.expr("int(count(*)) AS previous_rank"))
    )
    yearly_totals = volumes.groupBy("contract_year").agg(
        F.sum("sales_count").alias("market_sales")
    )
    return (
        top_suburbs.join(F.broadcast(yearly_totals), "contract_year")
        .join(F.broadcast(previous_ranks), ["contract_year", "suburb"], "left")
        .withColumn("market_share", F.expr("sales_count / market_sales"))
        .select(
            "contract_year",
            "suburb",
            "suburb_rank",
            "sales_count",
            "market_share",
            "previous_rank",
        )
    )


def assign_postcode_bands(
    sales: DataFrame, filters: Filters = DEFAULT_FILTERS, num_bands: int = MAP_BANDS
) -> DataFrame:
    """Assign each year's postcodes to quantile bands by median price. The postcode filter bounds the window size."""
    keys = ["contract_year", "post_code"]
    zero_based_rank = (
        "(rank() OVER (PARTITION BY contract_year ORDER BY median_price) - 1)"
    )
    return build_rollup(
        sales.filter("purchase_price > 0").filter(filters.matches()), keys
    ).selectExpr(
        *keys,
        "sales_count",
        "median_price",
        f"int(1 + ({num_bands} * {zero_based_rank}) div count(*) OVER (PARTITION BY contract_year)) AS price_band",
    )


def dashboard_bias(sales: DataFrame, filters: Filters = DEFAULT_FILTERS) -> DataFrame:
    """Compare the dashboard's average and median of medians with the true values, per year and overall (null year)."""
    price_counts = count_values(sales.filter(filters.matches()), STATS_KEYS, PRICE)
    price_stats = compute_exact_percentiles(
        with_subtotals(price_counts, STATS_KEYS, [STATS_KEYS, _YEAR_KEYS, []]),
        STATS_KEYS,
        {"middle": 0.5},
        {"sales": "n", "priced": "if(value IS NULL, 0, n)", "total": "value * n"},
    )
    # Filtered sales have postcodes, so a null postcode marks a subtotal. Detail rows feed both their year and the overall row.
    periods = "if(post_code IS NULL, array(contract_year), array(contract_year, NULL))"
    return (
        price_stats.withColumn("contract_year", F.explode(F.expr(periods)))
        .groupBy("contract_year")
        .agg(
            F.expr(
                "first(struct(sales, priced, total, middle)) FILTER (WHERE post_code IS NULL) AS whole"
            ),
            F.expr(
                "median(middle) FILTER (WHERE post_code IS NOT NULL) AS dashboard_median"
            ),
        )
        .selectExpr(
            "contract_year",
            "whole.sales AS sales_count",
            "whole.priced AS priced_count",
            "double(whole.total) / whole.sales AS dashboard_average",
            "try_divide(double(whole.total), whole.priced) AS true_average",
            "dashboard_median",
            "whole.middle AS true_median",
        )
    )


def market_cube(sales: DataFrame) -> DataFrame:
    """Compute sales volume, total value and exact median for every grouping set of year, district and type.

    Prices are counted once at the finest grain, and only those counts are expanded for the subtotals.
    """
    keys = ["contract_year", "district_code", "property_type"]
    grouping_sets = [
        subset for size in range(len(keys) + 1) for subset in combinations(keys, size)
    ]
    return compute_price_measures(
        with_subtotals(count_values(sales, keys, PRICE), keys, grouping_sets),
        ["totalled_over", *keys],
    )


def compute_rolling_median(sales: DataFrame, window_quarters: int = 4) -> DataFrame:
    """Compute the median price over the trailing `window_quarters`, per postcode, type and quarter with sales."""
    keys = ["post_code", "property_type", "period"]
    priced_sales = sales.filter("post_code IS NOT NULL AND purchase_price > 0")
    rolling_price_counts = (
        count_values(
            priced_sales.withColumn(
                "period", F.expr("contract_year * 4 + contract_quarter - 1")
            ),
            keys,
            PRICE,
        )
        .selectExpr("*", f"explode(sequence(0, {window_quarters - 1})) AS age")
        .withColumn("period", F.expr("period + age"))
        .groupBy(*keys, "value")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(if(age = 0, n, 0)) AS in_quarter"))
    )
    return (
        compute_exact_percentiles(
            rolling_price_counts,
            keys,
            {"median_price": 0.5},
            {"sales_count": "n", "own_sales": "in_quarter"},
        )
        .filter("own_sales > 0")
        .selectExpr(
            "post_code",
            "property_type",
            "int(period div 4) AS contract_year",
            "period % 4 + 1 AS contract_quarter",
            "sales_count",
            "median_price",
        )
    )


def compute_land_prices(sales: DataFrame) -> DataFrame:
    """Compute median land area and median price per square metre for houses, by district, zone and year."""
    keys = ["district_code", "zone_code", "contract_year"]
    measures = (
        sales.withColumn("sqm", area_in_square_metres().cast("double"))
        .filter("property_type = 'House' AND purchase_price > 0 AND sqm IS NOT NULL")
        .selectExpr(
            *keys,
            "stack(2, 'area', sqm, 'rate', double(purchase_price) / sqm) AS (measure, amount)",
        )
    )
    measure_keys = [*keys, "measure"]
    return (
        compute_exact_percentiles(
            count_values(measures, measure_keys, "amount"),
            measure_keys,
            {"middle": 0.5},
            {"sales": "n"},
        )
        .groupBy(*keys)
        .agg(
            F.expr("max(sales) AS sales_count"),
            F.expr("max(middle) FILTER (WHERE measure = 'area') AS median_sqm"),
            F.expr(
                "max(middle) FILTER (WHERE measure = 'rate') AS median_price_per_sqm"
            ),
        )
    )
