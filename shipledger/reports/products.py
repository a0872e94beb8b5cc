"""Supplier reports based on product-level sales: the year-over-year revenue bridge and substitute suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, struct, when

from shipledger.functions.numbers import all_not_null, or_zero, ratio, set_digest
from shipledger.operators.frames import union_by_name
from shipledger.operators.joins import (
    HotKeys,
    repartition_for_aggregation,
    join_many_to_many,
    lookup,
)
from shipledger.operators.keys import count_by_key
from shipledger.scratch import release, staged, staged_briefly
from shipledger.sources.tables import SourceLike, read_table

# Products with more suppliers than this are compared by supplier group instead of pairwise. Both methods are exact;
# the threshold only bounds the join fan-out per sales row.
_RARE_PRODUCT_THRESHOLD = 32


def _revenue_at_prior_year_price(
    quantity: Column, prior_gross: Column, prior_quantity: Column
) -> Column:
    """Compute ``quantity * prior_gross / prior_quantity`` to the cent, using integer arithmetic to round only once."""
    amounts = quantity, prior_gross, prior_quantity
    units, prior_cents, prior_units = (
        (100 * amount).cast("decimal(30,0)") for amount in amounts
    )
    numerator = 2 * units * prior_cents + prior_units
    denominator = 2 * prior_units
    return ((numerator - numerator % denominator) / denominator / 100).cast(
        "decimal(32,2)"
    )


def compute_revenue_bridge(line_items: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in net revenue into five effects per supplier and ship year."""
    price = col("l_extendedprice")
    year = F.year("l_shipdate")
    valid_lines = line_items.where(
        all_not_null("l_suppkey", "l_partkey", "l_shipdate", "l_discount")
    )
    valid_lines = valid_lines.where((col("l_quantity") > 0) & (price > 0))
    max_year = valid_lines.agg(F.max(year)).first()[0]

    def sum_amounts(lag: int) -> Column:
        amounts = {
            "quantity": col("l_quantity"),
            "gross": price,
            "discount": price * col("l_discount"),
        }
        return struct(
            *(
                F.sum(when(col("age") == lag, amount)).alias(name)
                for name, amount in amounts.items()
            )
        )

    # Explode each line into its own year (age 0) and the next (age 1), so a single shuffle aligns both years.
    product_totals = (
        repartition_for_aggregation(valid_lines, ["l_suppkey", "l_partkey"])
        .withColumn("age", explode(lit([0, 1])))
        .where(year + col("age") <= max_year)
        .groupBy(
            col("l_suppkey").alias("supplier_key"),
            (year + col("age")).alias("ship_year"),
            "l_partkey",
        )
        .agg(sum_amounts(0).alias("now"), sum_amounts(1).alias("before"))
    )
    current, prior = col("now"), col("before")
    gross_at_prior_price = _revenue_at_prior_year_price(
        current.quantity, prior.gross, prior.quantity
    )

    def get_discount(year_totals: Column) -> Column:
        return or_zero(year_totals.discount).cast("decimal(36,4)")

    def sum_as_decimal(value: Column, scale: int) -> Column:
        return or_zero(F.sum(value)).cast(f"decimal(38,{scale})")

    return product_totals.groupBy("supplier_key", "ship_year").agg(
        sum_as_decimal(prior.gross - get_discount(prior), 4).alias("previous_revenue"),
        sum_as_decimal(current.gross - get_discount(current), 4).alias("net_revenue"),
        sum_as_decimal(gross_at_prior_price - prior.gross, 2).alias("volume_effect"),
        sum_as_decimal(current.gross - gross_at_prior_price, 2).alias("price_effect"),
        sum_as_decimal(when(prior.gross.isNull(), current.gross), 2).alias(
            "gained_effect"
        ),
        sum_as_decimal(when(current.gross.isNull(), -prior.gross), 2).alias(
            "lost_effect"
        ),
        sum_as_decimal(get_discount(prior) - get_discount(current), 4).alias(
            "discount_effect"
        ),
    )


def find_substitute_suppliers(
    lines: DataFrame, top_n: int, rare_threshold: int = _RARE_PRODUCT_THRESHOLD
) -> DataFrame:
    """For each supplier, find the ``top_n`` other suppliers whose products cover the most of its revenue.

    A supplier with no substitutes gets one row with a null ``substitute_key``.

    To avoid a full self-join on common products, suppliers are grouped by their set of common products (the
    ``circle`` column). All members of a group cover the same revenue through those products. Ties go to the smaller
    key, so only the first few members, the group's representatives, can be selected without sharing a rare product.
    """
    sales = _aggregate_product_revenue(lines, rare_threshold)
    is_common = col("is_common")
    offers = sales.drop("revenue").withColumnRenamed("supplier_key", "substitute_key")
    groups = offers.groupBy("substitute_key").agg(
        set_digest(when(is_common, col("product"))).alias("circle")
    )
    group_rank = row_number().over(
        Window.partitionBy("circle").orderBy("substitute_key")
    )
    # Keep one extra representative per group, since a supplier cannot be its own substitute.
    reps = staged(
        groups.withColumn("place", group_rank)
        .where(col("place") <= top_n + 1)
        .select("substitute_key")
    )

    rare_matches = sales.where(~is_common).join(
        offers.where(~is_common).drop("is_common"), "product"
    )
    common_offers = offers.where(is_common).drop("is_common")
    hot_keys = HotKeys(offers, ["substitute_key"])
    rep_offers = lookup(common_offers, reps, ["substitute_key"], "semi", hot=hot_keys)
    rep_matches = join_many_to_many(sales.where(is_common), rep_offers, ["product"])
    rare_product_pairs = rare_matches.select(
        "supplier_key", "substitute_key"
    ).distinct()
    non_rep_offers = lookup(
        common_offers, reps, ["substitute_key"], "anti", hot=hot_keys
    )
    candidate_offers = join_many_to_many(
        rare_product_pairs, non_rep_offers, ["substitute_key"], hot=hot_keys
    )
    non_rep_matches = lookup(
        candidate_offers, sales.where(is_common), ["supplier_key", "product"]
    )

    coverage = (
        union_by_name([rare_matches, rep_matches, non_rep_matches])
        .where(col("supplier_key") != col("substitute_key"))
        .groupBy("supplier_key", "substitute_key")
        .agg(
            F.count("*").alias("shared_products"),
            F.sum("revenue").alias("covered_revenue"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("supplier_key").orderBy(
            desc("covered_revenue"), "substitute_key"
        )
    )
    top_substitutes = coverage.withColumn("substitute_rank", rank).where(
        col("substitute_rank") <= top_n
    )
    result = staged(
        sales.groupBy("supplier_key")
        .agg(F.sum("revenue").alias("all_revenue"))
        .join(top_substitutes, "supplier_key", "left")
        .select(
            "supplier_key",
            "substitute_key",
            "substitute_rank",
            *(
                or_zero(name).alias(name)
                for name in ("shared_products", "covered_revenue")
            ),
            ratio(or_zero("covered_revenue"), "all_revenue").alias("covered_share"),
        )
    )
    release(sales, reps)
    return result


def _aggregate_product_revenue(line_items: DataFrame, threshold: int) -> DataFrame:
    """Sum ``revenue`` per supplier and product, setting ``is_common`` for products with over ``threshold`` sellers."""
    valid = line_items.where(
        all_not_null("l_suppkey", "l_partkey") & (col("l_extendedprice") > 0)
    )
    totals = (
        valid.groupBy("l_suppkey", "l_partkey")
        .sum("l_extendedprice")
        .toDF("supplier_key", "product", "revenue")
    )
    with staged_briefly(totals) as sales:
        products = count_by_key(sales, ["product"]).select(
            "product", (col("rows") > threshold).alias("is_common")
        )
        return staged(lookup(sales, products, ["product"]))


def supplier_revenue_bridge(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Break down each supplier's yearly net revenue change by volume, price, discounts, and products gained or lost."""
    return compute_revenue_bridge(read_table(spark, source, "lineitem"))


def supplier_substitutes(
    spark: SparkSession, source: SourceLike, *, count: int = 3
) -> DataFrame:
    """Report each supplier's top substitutes by revenue coverage, including suppliers that have no substitute."""
    return find_substitute_suppliers(read_table(spark, source, "lineitem"), count)
