"""Segment debtors by portfolio, known phone numbers and collection activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, log1p, sqrt

from linekeeper.operators.debtors import PORTFOLIO_COUNTS, build_portfolios
from linekeeper.sources.scratch import materialise
from linekeeper.sources.tables import DataDir, Tables
from linekeeper.sources.versions import Store


def debtor_segments(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    segments: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Cluster debtors into at most ``segments`` groups using k-means on log-transformed counts.

    Debtors with identical counts are collapsed into one weighted point, so k-means iterates over a
    much smaller table. Publishes ``segment_centres`` and returns each debtor's segment and distance
    to its centroid.
    """
    log_features = {f"log_{name}": log1p(name) for name in PORTFOLIO_COUNTS}
    counts = materialise(
        build_portfolios(Tables(spark, data_dir)).select("moroso", *PORTFOLIO_COUNTS)
    )
    feature_cols = {
        **log_features,
        "features": array_to_vector(array(*log_features.values())),
    }
    debtors = counts.withColumns(feature_cols)
    points = materialise(counts.groupBy(*PORTFOLIO_COUNTS).count()).withColumns(
        feature_cols
    )
    if points.isEmpty():
        return counts.select(
            "moroso", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    kmeans = KMeans(
        k=segments, weightCol="count", predictionCol="segment", maxIter=100, seed=seed
    )
    model = kmeans.fit(points)
    means = (
        model.transform(points)
        .groupBy("segment")
        .agg(
            F.sum("count").alias("n_debtors"),
            *(
                (F.sum(col(c) * col("count")) / F.sum("count")).alias(f"mean_{c}")
                for c in log_features
            ),
        )
    )
    with Store(spark, out_dir).new_version() as version:
        centroids = version.write("segment_centres", means)
    distance = sqrt(sum((col(c) - col(f"mean_{c}")) ** 2 for c in log_features))
    # Safe to broadcast: there is only one centroid per segment.
    return (
        model.transform(debtors)
        .join(broadcast(centroids), "segment")
        .select("moroso", "segment", distance.alias("distance"))
    )
