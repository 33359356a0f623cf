"""Sales history per dwelling. A *dwelling* is identified by a property id and a nullable unit number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedbook.operators.components import connected_components
from deedbook.operators.joins import lookup_join
from deedbook.operators.records import RECORD_KEY
from deedbook.sources.scratch import materialize

DWELLING_KEY = ("property_id", "unit_number")

_ADDRESS_COLUMNS = ["house_number", "street_name", "suburb", "post_code"]


def build_repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Pair each transfer of a dwelling with its previous transfer.

    Sales on the same date are first merged into one transfer at their highest price. This prevents
    duplicates from pairing with each other and limits each window partition to one row per calendar day.
    """
    dwelling_window = Window.partitionBy(*DWELLING_KEY).orderBy("sold_on")
    return (
        sales.filter("property_id IS NOT NULL AND purchase_price > 0")
        .groupBy(*DWELLING_KEY, F.col("contract_date").alias("sold_on"))
        .agg(F.max("purchase_price").alias("sold_for"))
        .withColumns(
            {
                "bought_on": F.lag("sold_on").over(dwelling_window),
                "bought_for": F.lag("sold_for").over(dwelling_window),
            }
        )
        .filter("bought_on IS NOT NULL")
        .selectExpr(
            "*",
            "datediff(sold_on, bought_on) AS held_days",
            "double(sold_for) / double(bought_for) AS price_ratio",
        )
    )


def register(sales: DataFrame) -> DataFrame:
    """Build the dwelling register: one row per dwelling, with its latest address and last known price.

    Aggregates per day and then per dwelling to avoid a window over all of a dwelling's sales.
    """
    record_order = ", ".join(RECORD_KEY)
    transfers = (
        sales.filter("property_id IS NOT NULL")
        .groupBy(*DWELLING_KEY, "contract_date")
        .agg(
            F.expr(f"max(struct({record_order}, full_address, property_type)) AS last"),
            F.expr(
                f"max(struct({record_order}, purchase_price)) FILTER (WHERE purchase_price > 0) AS priced"
            ),
        )
        .select(
            *DWELLING_KEY,
            "contract_date",
            "last.full_address",
            "last.property_type",
            "priced.purchase_price",
        )
    )
    return transfers.groupBy(*DWELLING_KEY).agg(
        F.expr("count(*) AS transfers"),
        F.expr("min(contract_date) AS first_contract"),
        F.expr("max(contract_date) AS last_contract"),
        F.expr("max_by(full_address, contract_date) AS full_address"),
        F.expr("max_by(property_type, contract_date) AS property_type"),
        F.expr(
            "max_by(purchase_price, contract_date) FILTER (WHERE purchase_price > 0) AS last_price"
        ),
        F.expr(
            "max(contract_date) FILTER (WHERE purchase_price > 0) AS last_priced_on"
        ),
    )


def cluster_property_ids(sales: DataFrame) -> DataFrame:
    """Cluster property ids transitively connected by shared addresses, using the smallest id as the cluster id.

    Each id is linked only to the smallest id at its address, so the edge count is linear rather than quadratic.
    """
    property_addresses = materialize(
        sales.filter("property_id IS NOT NULL")
        .select("property_id", *_ADDRESS_COLUMNS)
        .distinct()
    )
    complete_addresses = property_addresses.dropna(subset=_ADDRESS_COLUMNS)
    address_groups = complete_addresses.groupBy(*_ADDRESS_COLUMNS).agg(
        F.min("property_id").alias("parent"), F.count("*").alias("ids")
    )
    edges = lookup_join(
        complete_addresses, address_groups.filter("ids > 1"), _ADDRESS_COLUMNS
    ).withColumnRenamed("property_id", "node")
    cluster_members = connected_components(edges).toDF("property_id", "cluster_id")

    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    clustered = lookup_join(cluster_members, cluster_sizes, ["cluster_id"]).unionByName(
        cluster_sizes.withColumn("property_id", F.col("cluster_id"))
    )
    return (
        property_addresses.select("property_id")
        .distinct()
        .join(clustered, "property_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "property_id"))
        .fillna({"cluster_size": 1})
    )
