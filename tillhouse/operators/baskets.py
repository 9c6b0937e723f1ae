"""Exact item co-occurrence counts for market basket analysis.

Both operators take `basket_items`: distinct, non-null rows of `basket` and `item`. The input is
scanned several times, so pass a stored or materialized table.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    nullifzero,
    sort_array,
)

from tillhouse.operators.joins import lookup
from tillhouse.sinks.scratch import materialize


def _basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def _with_large_basket_rank(
    basket_items: DataFrame, tile_size: int, top_n: int
) -> DataFrame:
    """Add `giant`: the 1-based size rank of the `top_n` baskets over `tile_size`, else NULL."""
    oversized = _basket_sizes(basket_items).filter(col("size") > tile_size)
    largest_ids = [
        row.basket for row in oversized.orderBy(desc("size"), "basket").take(top_n)
    ]
    rank = array_position(lit(largest_ids), col("basket")) if largest_ids else lit(0)
    return basket_items.withColumn("giant", nullifzero(rank))


def _build_tiles(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Split each basket into chunks of about `tile_size` items and build one tile per chunk pair.

    A typical basket is a single tile, while a larger one's tiles are distributed across tasks.
    Identical tiles from different baskets are merged and their `weight` is summed.
    """
    chunked = lookup(
        basket_items, _basket_sizes(basket_items).filter("size > 1"), ["basket"]
    ).selectExpr(
        "*",
        f"ceil(size / {tile_size}) AS chunks",
        "pmod(xxhash64(item), chunks) AS chunk",
    )
    tiles = (
        chunked.selectExpr("*", "explode(sequence(0, chunks - 1)) AS other")
        .groupBy(
            "basket", "weight", least("chunk", "other"), greatest("chunk", "other")
        )
        .agg(
            expr(
                "sort_array(collect_list(item) FILTER (WHERE chunk <= other)) AS lefts"
            ),
            expr(
                "sort_array(collect_list(item) FILTER (WHERE chunk >= other)) AS rights"
            ),
        )
    )
    return tiles.groupBy("lefts", "rights").agg(F.sum("weight").alias("weight"))


def count_item_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    tile_size: int = 64,
    max_large_baskets: int = 64,
) -> DataFrame:
    """Count the pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets.

    `shared` counts the baskets with both items; `baskets_a` and `baskets_b` those with each. The
    result is always exact, as `tile_size` and `max_large_baskets` only affect performance:

    * Infrequent items are pruned first, since they cannot appear in the result.
    * Up to `max_large_baskets` of the largest baskets are excluded from pairwise counting. Each
      item lists the large baskets containing it, and the size of the intersection of a pair's two
      lists is added to its count.
    * Large baskets only need to generate candidates for pairs that occur in no regular basket.
      Such a pair must share `min_baskets` large baskets, so each item can skip its
      `min_baskets - 1` largest and the pair still co-occurs in another (prefix filtering). Having
      only one or two huge baskets therefore generates no candidates.
    * The rest is counted in tiles of bounded size that feed directly into a map-side aggregation.
    """
    ranked = _with_large_basket_rank(basket_items, tile_size, max_large_baskets)
    item_stats = ranked.groupBy("item").agg(
        count("*").alias("baskets"), sort_array(collect_list("giant")).alias("giants")
    )
    item_stats = materialize(item_stats.filter(col("baskets") >= min_baskets))
    candidate_items = (
        ranked.join(item_stats, "item")
        .filter(f"giant IS NULL OR array_position(giants, giant) >= {min_baskets}")
        .selectExpr("basket", "item", "if(giant IS NULL, 1, 0) AS weight")
    )
    pair_counts = (
        _build_tiles(candidate_items, tile_size)
        .selectExpr(
            "weight", "rights", "lefts = rights AS same_chunk", "explode(lefts) AS a"
        )
        .selectExpr("weight", "a", "same_chunk", "explode(rights) AS b")
        .filter("a < b OR NOT same_chunk")
        .groupBy(least("a", "b").alias("item_a"), greatest("a", "b").alias("item_b"))
        .agg(F.sum("weight").alias("counted"))
    )
    return (
        pair_counts.join(item_stats.toDF("item_a", "baskets_a", "giants_a"), "item_a")
        .join(item_stats.toDF("item_b", "baskets_b", "giants_b"), "item_b")
        .withColumn(
            "shared", expr("counted + size(array_intersect(giants_a, giants_b))")
        )
        .filter(col("shared") >= min_baskets)
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least `min_baskets` baskets.

    Returns the sorted `items` and their support count, `shared`. Parallel FP-growth avoids
    candidate generation. Infrequent items are pruned before baskets are assembled, so basket size
    is bounded by the number of frequent items.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    baskets = materialize(
        lookup(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count < min_baskets:
        return baskets.limit(0).withColumn("shared", lit(0).cast("long"))
    parallelism = basket_items.sparkSession.sparkContext.defaultParallelism
    # FPGrowth uses ceil(minSupport * count), so subtracting 0.5 yields exactly `min_baskets`.
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=(min_baskets - 0.5) / basket_count,
        numPartitions=max(parallelism, baskets.rdd.getNumPartitions()),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter("size(items) > 1")
    return itemsets.selectExpr("sort_array(items) AS items", "freq AS shared")
