"""Item co-occurrence counts and frequent itemsets. Inputs are distinct (`basket`, `item`) rows."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from larder.operators.skew import lookup
from larder.scratch import materialize_with_count

# Approximate maximum number of a basket's items collected on each side of a tile.
TILE_WIDTH = 256


def count_item_pairs(items: DataFrame, tile_width: int = TILE_WIDTH) -> DataFrame:
    """Count the `baskets` containing each co-occurring pair `item_a` < `item_b`.

    Identical baskets are first deduplicated and weighted by count, so a common combination is
    exploded once. A basket too large for one task is hashed into buckets (`strips`), and each pair
    of buckets forms a separate tile. A typical basket has one bucket and therefore one tile.
    """
    basket_sizes = items.groupBy("basket").count()
    large_baskets = basket_sizes.filter(col("count") > tile_width).select(
        "basket", ceil(col("count") / tile_width).cast("int").alias("strips")
    )
    bucketed = (
        lookup(items, large_baskets, "basket", "left")
        .fillna({"strips": 1})
        .withColumn("strip", pmod(F.hash("item"), "strips"))
        .withColumn("partner", explode(sequence(lit(0), col("strips") - 1)))
    )
    low = least("strip", "partner")
    high = greatest("strip", "partner")
    tiles = bucketed.groupBy("basket", low.alias("low"), high.alias("high")).agg(
        sort_array(collect_list(when(col("strip") == low, col("item")))).alias("rows"),
        sort_array(collect_list(when(col("strip") > low, col("item")))).alias(
            "columns"
        ),
    )
    is_diagonal = (col("low") == col("high")).alias("is_diagonal")
    remaining_items = F.slice("rows", col("index") + 2, size("rows"))
    paired_items = when(col("is_diagonal"), remaining_items).otherwise(col("columns"))
    pair_cols = ("one", "other")
    return (
        tiles.groupBy(is_diagonal, "rows", "columns")
        .count()
        .select("*", posexplode("rows").alias("index", "one"))
        .withColumn("other", explode(paired_items))
        .groupBy(
            least(*pair_cols).alias("item_a"), greatest(*pair_cols).alias("item_b")
        )
        .agg(F.sum("count").alias("baskets"))
    )


def frequent_sets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Find itemsets of two or more items that occur in at least `min_baskets` baskets.

    Returns each itemset as a sorted `items` array with its `baskets` count. Infrequent items cannot
    be in a frequent itemset, so they are pruned before baskets are aggregated. This limits basket
    size to the number of frequent items, which the threshold bounds.
    """
    frequent_items = items.groupBy("item").count().filter(col("count") >= min_baskets)
    pruned_baskets = (
        lookup(items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )
    baskets, basket_count = materialize_with_count(pruned_baskets, "baskets")
    if basket_count < min_baskets:
        return baskets.filter(lit(False)).withColumn("baskets", lit(0).cast("bigint"))
    # Spark uses ceil(minSupport * basket_count); subtract 0.5 to guard against float error.
    itemsets = (
        FPGrowth(minSupport=(min_baskets - 0.5) / basket_count)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter("size(items) > 1").select(
        sort_array("items").alias("items"), col("freq").alias("baskets")
    )
