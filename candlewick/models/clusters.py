"""Cluster symbols by volatility and signal behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    median,
    stddev_pop,
    struct,
)

from candlewick.analytics.regimes import signal_changed, signal_history
from candlewick.operators.bars import with_price_ratio
from candlewick.operators.signals import BUY
from candlewick.scratch import checkpoint

FEATURES = ("typical_move", "buy_share", "switch_rate")

_NUM_RESTARTS = 8


def symbol_profiles(bars: DataFrame, min_ratios: int = 60) -> DataFrame:
    """Compute ``FEATURES`` for every symbol with at least ``min_ratios`` price ratios."""
    profiles = (
        signal_history(with_price_ratio(bars))
        .groupBy("symbol")
        .agg(
            count("ratio").alias("ratios"),
            median(F.abs(col("ratio") - 1)).alias("typical_move"),
            (count_if(col("signal") == BUY) / count("*")).alias("buy_share"),
            (count_if(signal_changed()) / count("*")).alias("switch_rate"),
        )
    )
    return profiles.filter(col("ratios") >= min_ratios).drop("ratios")


def cluster_symbols(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add ``cluster`` using k-means on standardized features; cluster 0 is the least volatile."""
    profiles = checkpoint(profiles)
    moments = [struct(avg(name), stddev_pop(name)) for name in FEATURES]
    num_distinct, *feature_stats = profiles.agg(
        count_distinct(*FEATURES), *moments
    ).first()
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(0))

    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev > 0
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # A run can end with an empty cluster; each retry samples more candidate centroids.
    for attempt in range(_NUM_RESTARTS):
        kmeans = KMeans(
            k=num_clusters, seed=attempt, initSteps=2 + attempt, maxIter=60, tol=0.01
        )
        model = kmeans.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster = get(cluster_ids, "prediction").alias("cluster")
    return model.transform(features_df).select(*profiles.columns, cluster)
