"""Cluster gardens into peer groups by grade mix."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from leafleague.functions.amounts import safe_divide, sum_quantity
from leafleague.operators.ordering import RowNumber, with_window_measures
from leafleague.operators.selection import filter_valid_year
from leafleague.segments import STANDARD_CUTOFF
from leafleague.sources.scratch import stage, stage_if_large
from leafleague.sources.tables import SourceLike, read_transactions


def garden_peer_groups(
    spark: SparkSession,
    data: SourceLike,
    *,
    groups: int = 8,
    min_qty: Decimal = STANDARD_CUTOFF,
    starts: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Cluster gardens into peer groups using k-means on each grade's share of their quantity.

    Runs `starts` random initialisations and keeps the model with the lowest training cost.
    `distance` is the Euclidean distance from a garden to its cluster centroid, over all grades.
    """
    shares = _compute_grade_shares(read_transactions(spark, data), min_qty)
    if shares.isEmpty():
        return shares.selectExpr(
            "garden_mdm", "sold_qty", "0L AS peer_group", "0D AS distance"
        )

    features = _build_feature_vectors(shares)
    # The block solver fails when there are fewer distinct feature vectors than clusters.
    kmeans = KMeans(k=groups, maxIter=50, tol=1e-3, solver="row")
    models = (kmeans.setSeed(seed + start).fit(features) for start in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(features).selectExpr(
        "garden_mdm", "bigint(prediction) AS peer_group"
    )
    return _compute_centroid_distances(
        shares.join(stage(assignments), "garden_mdm"), best_model.summary.clusterSizes
    )


def _compute_grade_shares(transactions: DataFrame, min_qty: Decimal) -> DataFrame:
    valid_lots = filter_valid_year(transactions, "garden_mdm", "grade_mdm").filter(
        "total_weight > 0"
    )
    grade_totals = stage_if_large(
        valid_lots.groupBy("garden_mdm", "grade_mdm").agg(sum_quantity().alias("qty"))
    )
    garden_totals = grade_totals.groupBy("garden_mdm").agg(
        sum_quantity("qty").alias("sold_qty")
    )
    eligible = grade_totals.join(garden_totals, "garden_mdm").filter(
        col("sold_qty") >= min_qty
    )
    return stage(
        eligible.withColumn("share", safe_divide("qty", "sold_qty")).drop("qty")
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build a sparse `features` vector of grade shares per garden, with one dimension per grade."""
    grades = shares.select("grade_mdm").distinct()
    grades = stage(
        with_window_measures(grades, [], ["grade_mdm"], grade_no=RowNumber())
    )
    vector_fields = f"0Y AS type, {grades.count()} AS size, mix.dimension AS indices, mix.share AS values"
    vectors = (
        shares.join(grades, "grade_mdm")
        .groupBy("garden_mdm")
        .agg(
            expr(
                "sort_array(collect_list((int(grade_no - 1) AS dimension, share))) AS mix"
            )
        )
        .selectExpr("garden_mdm", f"struct({vector_fields}) AS features")
    )
    # No Spark expression builds a sparse vector, but this struct matches VectorUDT's Parquet layout.
    return stage(
        vectors, StructType().add("garden_mdm", "string").add("features", VectorUDT())
    )


def _compute_centroid_distances(
    shares: DataFrame, cluster_sizes: list[int]
) -> DataFrame:
    """Compute each garden's distance to its cluster centroid, treating missing grades as zero."""
    mean_share = F.sum("share") / lit(cluster_sizes)[col("peer_group")]
    centroids = stage(
        shares.groupBy("peer_group", "grade_mdm").agg(mean_share.alias("mean"))
    )
    centroid_stats = centroids.groupBy("peer_group").agg(
        expr("count(*) AS all_grades"), expr("sum(mean * mean) AS all_squares")
    )
    present_sq_dist = "sum(pow(share - mean, 2))"
    missing_sq_dist = (
        "if(count(*) < all_grades, greatest(all_squares - sum(mean * mean), 0), 0)"
    )
    return (
        shares.join(
            centroids.join(centroid_stats, "peer_group"), ["peer_group", "grade_mdm"]
        )
        .groupBy("garden_mdm", "sold_qty", "peer_group", "all_grades", "all_squares")
        .agg(expr(f"sqrt({present_sq_dist} + {missing_sq_dist}) AS distance"))
        .drop("all_grades", "all_squares")
    )
