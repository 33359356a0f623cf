"""Data quality checks for sales: duplicates, multi-property dealings, outliers, misspellings and missing postcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.functions.numbers import MIN_MARKET_PRICE, PRICE
from deedbook.functions.text import sha256_digest
from deedbook.operators.joins import lookup_join
from deedbook.operators.percentiles import compute_exact_percentiles, count_values
from deedbook.operators.records import RECORD_KEY
from deedbook.operators.rollups import STATS_KEYS
from deedbook.sources.scratch import materialize

OUTLIER_FACTOR = 5

_SUBURB_KEY = ["district_code", "suburb"]
_STREET_KEY = [*_SUBURB_KEY, "street_name"]


def find_duplicate_transactions(sales: DataFrame) -> DataFrame:
    """Return transactions reported by more than one record, e.g. where weekly and yearly archives overlap."""
    return (
        sales.filter("property_id IS NOT NULL")
        .groupBy("property_id", "unit_number", "contract_date", "purchase_price")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count(DISTINCT source_file) AS file_count"),
            F.expr(
                "bool_or(contains(source_file, '/weekly/')) AND bool_or(contains(source_file, '/yearly/'))"
            ).alias("weekly_and_yearly"),
        )
        .filter("copies > 1")
    )


def multi_property_dealings(sales: DataFrame) -> DataFrame:
    """Return dealings that cover several properties. Each of their sales repeats the total price, inflating sums."""
    return (
        sales.filter("dealing_number IS NOT NULL AND property_id IS NOT NULL")
        .groupBy("dealing_number")
        .agg(
            F.expr("count(DISTINCT property_id) AS property_count"),
            F.expr("count(*) AS sales_count"),
            F.expr("max(purchase_price) AS dealing_price"),
            F.expr("sum(purchase_price) AS counted_price"),
        )
        .filter("property_count > 1")
        .selectExpr("*", "double(dealing_price) / property_count AS price_per_property")
    )


def filter_market_transfers(sales: DataFrame) -> DataFrame:
    """Return deduplicated transfers of whole, individually priced dwellings.

    Nominal prices, partial interests and multi-property dealings are excluded. The remaining sales are
    deduplicated by dwelling and contract date, keeping the highest price. If the property id is null, the
    address is the fallback key; if the house number, street or suburb is also null, the record key is used.
    """
    transfer_key = [
        "property_id",
        "unit_number",
        "contract_date",
        "contract_year",
        "contract_quarter",
        "property_type",
    ]
    is_whole = (
        "coalesce(percent_interest_of_sale NOT BETWEEN 1 AND 99, true) AS is_whole"
    )
    fallback_key = """CASE WHEN property_id IS NOT NULL THEN NULL
                       WHEN house_number || street_name || suburb IS NOT NULL THEN full_address
                       ELSE to_json(struct(source_file, line_number, raw_line)) END AS stand_in"""
    transfers = sales.selectExpr(
        *transfer_key, fallback_key, "dealing_number", "purchase_price", is_whole
    )
    transfers = materialize(transfers.distinct())
    return (
        lookup_join(
            transfers,
            multi_property_dealings(transfers),
            ["dealing_number"],
            "left_anti",
        )
        .filter(f"is_whole AND purchase_price >= {MIN_MARKET_PRICE}")
        .groupBy(*transfer_key, "stand_in")
        .agg(F.max("purchase_price").alias("purchase_price"))
        .drop("stand_in")
    )


def price_outliers(sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return sales priced more than `factor` times above or below the median for their postcode, type and year."""
    priced_sales = materialize(
        sales.filter("post_code IS NOT NULL AND purchase_price > 0").select(
            *RECORD_KEY, *STATS_KEYS, "purchase_price"
        )
    )
    # Keep the median as a decimal to avoid floating-point error for prices exactly on the threshold.
    medians = compute_exact_percentiles(
        count_values(priced_sales, STATS_KEYS, PRICE),
        STATS_KEYS,
        {"middle": 0.5},
        result_type="decimal(21,3)",
    )
    return (
        lookup_join(priced_sales, materialize(medians), STATS_KEYS)
        .filter(
            f"purchase_price > middle * {factor} OR purchase_price * {factor} < middle"
        )
        .selectExpr(
            *RECORD_KEY,
            "purchase_price",
            "double(middle) AS group_median",
            "if(purchase_price > middle, 'high', 'low') AS direction",
        )
    )


def suggest_spelling_fixes(sales: DataFrame) -> DataFrame:
    """For each suburb spelling, suggest the most frequent normalised name in its postcode within edit distance 1.

    To avoid pairwise comparison, each name is indexed by its wildcard patterns: the name with one character
    replaced by a wildcard, or with a wildcard inserted. Two names are within one edit if and only if they
    share a pattern, so it is enough to take the best match per pattern and then per name.
    """
    spellings = materialize(
        sales.filter("post_code IS NOT NULL AND trim(suburb) != ''")
        .groupBy("post_code", "suburb")
        .agg(F.count("*").alias("sales_count"))
        .selectExpr("*", "regexp_replace(trim(upper(suburb)), ' +', ' ') AS name")
    )
    names = (
        spellings.groupBy("post_code", "name")
        .agg(F.expr("struct(-sum(sales_count) AS rarity, name) AS best"))
        .withColumn("name_id", sha256_digest("post_code", "name"))
    )
    # Shuffle hashes instead of strings, so that shuffle size is not quadratic in the length of a name.
    prefix = F.expr("left(name, slot div 2)")
    suffix = F.expr("substr(name, (slot + 1) div 2 + 1)")
    patterns = names.withColumn(
        "slot", F.expr("explode(sequence(0, 2 * length(name)))")
    ).select("name_id", sha256_digest("post_code", prefix, suffix).alias("pattern"))
    # Names that share a pattern differ in one character, so the alphabet size bounds each window partition.
    pattern_window = Window.partitionBy("pattern")
    matches = (
        patterns.withColumn("names", F.count("*").over(pattern_window))
        .filter("names > 1")
        .join(names, "name_id")
        .select("post_code", "name", F.min("best").over(pattern_window).alias("best"))
    )
    best_matches = (
        matches.unionByName(names.drop("name_id"))
        .groupBy("post_code", "name")
        .agg(F.min("best").alias("best"))
    )
    return (
        lookup_join(spellings, best_matches, ["post_code", "name"])
        .filter("suburb != best.name")
        .selectExpr(
            "post_code",
            "suburb",
            "best.name AS suggested",
            "sales_count",
            "-best.rarity AS suggested_count",
        )
    )


def suggest_postcodes(sales: DataFrame) -> DataFrame:
    """For each sale without a postcode, suggest the most frequent one on its street, falling back to its suburb."""
    # Single pass: sales with a postcode are aggregated into counts, while those without one keep their record key.
    counts = materialize(
        sales.filter(r"post_code IS NULL OR post_code RLIKE r'\A[0-9]{4}\z'")
        .groupBy(
            *_STREET_KEY,
            "post_code",
            *(F.expr(f"if(post_code IS NULL, {c}, NULL) AS {c}") for c in RECORD_KEY),
        )
        .count()
    )
    postcode_counts = counts.filter("post_code IS NOT NULL")
    missing_postcode = counts.filter("post_code IS NULL").select(
        *RECORD_KEY, *_STREET_KEY
    )

    def find_top_postcodes(keys: list[str], basis: str) -> DataFrame:
        totals = postcode_counts.groupBy(*keys, "post_code").agg(
            F.sum("count").alias("votes")
        )
        mode_expr = f"min_by(struct(post_code, '{basis}' AS basis, votes), struct(-votes, post_code))"
        return totals.groupBy(*keys).agg(F.expr(f"{mode_expr} AS by_{basis}"))

    with_street = materialize(
        lookup_join(
            missing_postcode,
            find_top_postcodes(_STREET_KEY, "street"),
            _STREET_KEY,
            "left",
        )
    )
    return (
        lookup_join(
            with_street, find_top_postcodes(_SUBURB_KEY, "suburb"), _SUBURB_KEY, "left"
        )
        .selectExpr(*RECORD_KEY, "coalesce(by_street, by_suburb) AS best")
        .selectExpr(
            *RECORD_KEY,
            "best.post_code AS suggested_post_code",
            "coalesce(best.basis, 'none') AS basis",
            "coalesce(best.votes, 0) AS votes",
        )
    )
