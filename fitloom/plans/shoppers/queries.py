"""Queries on `mall_shoppers`. Rows are deduplicated, and distances use standardised income and spending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.dbscan import dbscan
from fitloom.operators.joins import lookup_join
from fitloom.operators.kmeans import sweep_k
from fitloom.operators.points import Points, join_point_labels
from fitloom.operators.silhouette import cluster_quality
from fitloom.plans.shoppers.study import (
    CLUSTER_COUNTS,
    DEFAULT_DBSCAN_PARAMS,
    SILHOUETTE_ANCHORS,
    DensitySearch,
    prepare_shopper_features,
    segment_shoppers,
)
from fitloom.runtime import materialise_lookup, create_small_dataframe
from fitloom.sources.reports import ReportWriter
from fitloom.sources.tables import load_table


def _load_shoppers(spark: SparkSession, sf_dir: str) -> DataFrame:
    columns = ("shopper_id", "annual_income_k", "spending_score")
    return prepare_shopper_features(
        load_table(spark, sf_dir, "mall_shoppers").select(*columns).distinct(), *columns
    )


def shopper_scaled_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse and impute free-text income and spending, and return both unscaled and standardised values."""
    z_score_cols = [
        F.col("point")[axis].alias(name)
        for axis, name in enumerate(("income_z", "spending_z"))
    ]
    shopper_id = F.col("key").alias("shopper_id")
    return _load_shoppers(spark, sf_dir).select(
        shopper_id, "income", "spending", *z_score_cols, "imputed_count"
    )


def shopper_kmeans_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clusters from the best of ten k-means initialisations for each k from 2 to 10, flagging the best k."""
    sweep = sweep_k(
        Points.of(_load_shoppers(spark, sf_dir)), CLUSTER_COUNTS, SILHOUETTE_ANCHORS
    )
    rows = [
        (
            k,
            cluster,
            *centroid,
            int(clustering.sizes[cluster]),
            clustering.inertia,
            sweep.silhouettes[k],
            k == sweep.best_k,
        )
        for k, clustering in sweep.clusterings.items()
        for cluster, centroid in enumerate(clustering.centres)
    ]
    schema = (
        "k int, cluster int, centre_income double, centre_spending double, size long, "
        "inertia double, silhouette double, is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def shopper_dbscan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each shopper's DBSCAN cluster (-1 for noise) with its size and mean spending, using default parameters."""
    shoppers = _load_shoppers(spark, sf_dir)
    points = dbscan(Points.of(shoppers), [DEFAULT_DBSCAN_PARAMS]).rows
    point_labels = points.select(
        "point", F.col("labels")[0].alias("cluster"), F.col("cores")[0].alias("is_core")
    )
    clustered_df = join_point_labels(shoppers, point_labels)
    cluster_aggs = [
        F.count("*").alias("cluster_size"),
        F.avg("spending").alias("avg_spending_score"),
    ]
    enriched_df = lookup_join(
        clustered_df,
        materialise_lookup(clustered_df.groupBy("cluster").agg(*cluster_aggs)),
        ["cluster"],
    )
    shopper_id = F.col("key").alias("shopper_id")
    return enriched_df.select(
        shopper_id, "cluster", "is_core", "cluster_size", "avg_spending_score"
    )


def shopper_dbscan_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cluster count, noise count and exact silhouette of 36 DBSCAN parameter sets, flagging the best."""
    return DensitySearch.run(Points.of(_load_shoppers(spark, sf_dir))).table()


def shopper_segment_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact inertia and silhouette of the four quadrants around the mean, as a clustering baseline."""
    high_income, high_spending = (
        (F.col("point")[axis] > 0).cast("int") for axis in range(2)
    )
    quadrants = Points.of(_load_shoppers(spark, sf_dir)).labelled(
        F.array(2 * high_income + high_spending)
    )
    rows = [quality[1:] for quality in cluster_quality(quadrants)]
    return create_small_dataframe(
        spark, rows, "segment int, size long, inertia double, silhouette double"
    )


def shopper_segmentation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full segmentation study and return each shopper with k-means and DBSCAN cluster labels."""
    return segment_shoppers(
        load_table(spark, sf_dir, "mall_shoppers"),
        ReportWriter(spark, "shopper_segmentation"),
    )
