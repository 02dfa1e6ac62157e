"""Reports that join stored cluster labels to the catalogue. `_id` is unique in both tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.catalogue import CLUSTER_COUNT, KEY, get_nutrient_columns
from pantrylens.functions.numbers import has_numeric_value
from pantrylens.functions.text import normalize_brand, split_words
from pantrylens.operators.merging import shuffle_join
from pantrylens.operators.ordering import top_per_group

TOP_WORDS = 20


def find_coverage_problems(
    raw_df: DataFrame, labels: DataFrame, k: int = CLUSTER_COUNT
) -> DataFrame:
    """Reconcile products with labels, returning one row (_id, problem, cluster) per mismatch.

    `problem` is the first match of 'orphan' (no such product), 'empty_labelled' (the product has
    no nutrients), 'unlabelled' or 'bad_cluster' (outside 0 to k - 1).
    """
    products = raw_df.select(
        KEY,
        has_numeric_value(raw_df, get_nutrient_columns(raw_df.columns)).alias("usable"),
    )
    is_usable = F.col("usable")
    cluster = F.col("cluster")
    problem = (
        F.when(is_usable.isNull(), "orphan")
        .when(~is_usable & cluster.isNotNull(), "empty_labelled")
        .when(is_usable & cluster.isNull(), "unlabelled")
        .when(~cluster.between(0, k - 1), "bad_cluster")
    )
    joined = shuffle_join(products, labels, KEY, "full")
    return joined.select(KEY, problem.alias("problem"), cluster).filter(
        "problem IS NOT NULL"
    )


def brand_cluster_distribution(raw_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row (brand, cluster, n_products, share, lift) per observed brand-cluster pair.

    `share` is the fraction of the brand's products in the cluster. `lift` is `share` divided by
    the cluster's fraction of all labelled products. Totals are joined in, since a window would
    move all brands into a single partition.
    """
    products = raw_df.select(KEY, normalize_brand(F.col("brands")).alias("brand"))
    # The filter gives all four uses of `counts` the same plan, so Spark computes it only once.
    counts = (
        shuffle_join(products, labels, KEY)
        .filter("cluster IS NOT NULL")
        .groupBy("brand", "cluster")
        .agg(F.count("*").alias("n_products"))
    )
    brand_totals = counts.groupBy("brand").agg(F.sum("n_products").alias("of_brand"))
    cluster_totals = counts.groupBy("cluster").agg(
        F.sum("n_products").alias("of_cluster")
    )
    total = counts.agg(F.sum("n_products")).scalar()
    share = F.col("n_products") / F.col("of_brand")
    lift = share / (F.col("of_cluster") / total)
    return (
        shuffle_join(counts, brand_totals, "brand")
        .join(cluster_totals, "cluster")
        .select(
            "brand", "cluster", "n_products", share.alias("share"), lift.alias("lift")
        )
    )


def category_purity(raw_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each cluster's food category purity, over products with both a label and a category.

    Returns one row (cluster, n_products, n_categories, top_category, purity, entropy) per cluster.
    """
    categories = raw_df.select(KEY, "main_category").filter("main_category IS NOT NULL")
    counts = (
        shuffle_join(categories, labels, KEY)
        .groupBy("cluster", "main_category")
        .count()
    )
    count, total = F.col("count"), F.sum("count")
    entropy = F.log2(total) - F.sum(count * F.log2(count)) / total
    return counts.groupBy("cluster").agg(
        total.alias("n_products"),
        F.count("*").alias("n_categories"),
        F.min_by("main_category", F.struct(-count, "main_category")).alias(
            "top_category"
        ),
        (F.max(count) / total).alias("purity"),
        F.when(F.count("*") == 1, 0.0).otherwise(entropy).alias("entropy"),
    )


def find_barcode_conflicts(raw_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Find barcodes whose duplicate product records are assigned to different clusters.

    Returns one row (code, n_products, n_clusters, top_cluster, agreement) per barcode. `agreement`
    is the share of the most frequent cluster, with ties broken by the lowest cluster ID.
    """
    barcodes = raw_df.select(KEY, "code").filter("code IS NOT NULL")
    counts = shuffle_join(barcodes, labels, KEY).groupBy("code", "cluster").count()
    count, total = F.col("count"), F.sum("count")
    by_barcode = counts.groupBy("code").agg(
        total.alias("n_products"),
        F.count("*").alias("n_clusters"),
        F.min_by("cluster", F.struct(-count, "cluster")).alias("top_cluster"),
        (F.max(count) / total).alias("agreement"),
    )
    return by_barcode.filter("n_clusters > 1")


def top_ingredient_words(
    raw_df: DataFrame, labels: DataFrame, n: int = TOP_WORDS
) -> DataFrame:
    """Return the `n` most frequent ingredient words per cluster as (cluster, rank, word, count)."""
    ingredients = raw_df.select(KEY, "ingredients_text").filter(
        "ingredients_text IS NOT NULL"
    )
    word = F.explode(split_words(F.col("ingredients_text"))).alias("word")
    words = (
        shuffle_join(ingredients, labels, KEY)
        .select("cluster", word)
        .filter("word != ''")
    )
    counts = words.groupBy("cluster", "word").count()
    top_words = top_per_group(counts, "cluster", [F.desc("count"), "word"], n)
    return top_words.select("cluster", "rank", "word", "count")
