"""Cluster reps into peer groups by trading style."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.sql import to_columns, literal, map_codes
from branchlens.functions.trading import IS_DIRECT, IS_REDEMPTION, IS_SWITCH
from branchlens.operators.population import trades_of_year
from branchlens.operators.profiles import get_client_reps
from branchlens.period import DEFAULT_AS_OF
from branchlens.sources.saved import SavedTable
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import DealerTables, Source, open_tables

SHARE_FEATURES = {
    "direct_share": IS_DIRECT,
    "redemption_share": IS_REDEMPTION,
    "switch_share": IS_SWITCH,
    "large_share": f"gross_amount >= {codes.SUPERVISED_AMOUNT}",
}

# K-means samples its initial centroids per partition, so fixed partitioning makes it reproducible across environments.
_TRAINING_PARTITIONS = 4
_SEEDS = range(1, 26)


def trading_styles(tables: DealerTables, as_of: datetime) -> DataFrame:
    """Return each rep's year-to-date trade count and shares of direct, redemption, switch and large trades."""
    return (
        trades_of_year(tables, as_of)
        .groupBy("client_id")
        .agg(
            *to_columns(
                "count(*) AS trades",
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in SHARE_FEATURES.items()
                ),
            )
        )
        .join(get_client_reps(tables), "client_id")
        .groupBy("rep_code")
        .agg(
            *to_columns(
                "sum(trades) AS trade_count",
                *(f"sum({name}) / sum(trades) AS {name}" for name in SHARE_FEATURES),
            )
        )
    )


def assign_peer_groups(rep_features: DataFrame, num_groups: int) -> DataFrame:
    """Add ``peer_group`` by k-means on the share features, with k capped at the number of distinct feature vectors."""
    num_groups = min(
        num_groups, rep_features.selectExpr(*SHARE_FEATURES).distinct().count()
    )
    if num_groups < 2:
        return rep_features.selectExpr("*", "0 AS peer_group")
    vectors = VectorAssembler(
        inputCols=list(SHARE_FEATURES), outputCol="features"
    ).transform(rep_features)
    model = _fit_without_empty_clusters(vectors, num_groups)
    # Number the groups in sorted centroid order so that group ids are stable across runs.
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    group_ids = {
        cluster: sorted(centroids).index(centroid)
        for cluster, centroid in enumerate(centroids)
    }
    return model.transform(vectors).selectExpr(
        *rep_features.columns, f"{map_codes('prediction', group_ids)} AS peer_group"
    )


def _fit_without_empty_clusters(vectors: DataFrame, num_groups: int) -> KMeansModel:
    partitioned = vectors.repartition(
        _TRAINING_PARTITIONS, "rep_code"
    ).sortWithinPartitions("rep_code")
    for seed in _SEEDS:
        model = KMeans(k=num_groups, seed=seed, maxIter=200, tol=1e-9).fit(partitioned)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"K-means left a group empty from each of {len(_SEEDS)} starts; ask for fewer groups."
    )


def rep_peer_groups(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    groups: int = 4,
    min_trades: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Cluster reps by trading style for peer comparison, and save the group centroids."""
    rep_features = trading_styles(open_tables(spark, source), as_of).filter(
        f"trade_count >= {literal(min_trades)}"
    )
    peers = assign_peer_groups(stage(rep_features, "trading-styles"), groups)
    means = (f"avg({name}) AS {name}" for name in SHARE_FEATURES)
    centroids = peers.groupBy("peer_group").agg(
        *to_columns("count(*) AS rep_count", *means)
    )
    SavedTable(
        spark, f"{resolve_output_folder(spark, output)}/peer_group_centres"
    ).replace(centroids, as_of=as_of)
    return peers
