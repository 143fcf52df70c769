"""K-means clustering of series by monthly seasonal profile."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, expr, lit

from panelcast.functions.arrays import demean, total
from panelcast.functions.frames import with_column_evaluated_once
from panelcast.functions.numbers import CONSTANT_TOLERANCE
from panelcast.layout import DEFAULT_SEED, Layout
from panelcast.sources.workspace import materialize

log = logging.getLogger(__name__)

MONTHS = range(1, 13)
MAX_ITERATIONS = 1000
MAX_STARTS = 10


def build_monthly_profiles(panel: DataFrame, layout: Layout) -> DataFrame:
    """Return each series' twelve standardised monthly means as `profile`, excluding constant or incomplete profiles."""
    means = array(
        *(
            expr(f"avg(`{layout.target}`) FILTER (WHERE month = {month})")
            for month in MONTHS
        )
    )
    monthly = panel.groupBy(*layout.keys).agg(means.alias("means"))
    return (
        with_column_evaluated_once(monthly, "deviations", expr(demean("means")))
        .withColumn(
            "spread",
            expr(f"sqrt({total('deviations', 'item * item')} / {len(MONTHS)})"),
        )
        .filter(col("spread") >= CONSTANT_TOLERANCE)
        .select(
            *layout.keys,
            expr(
                "zip_with(deviations, array_repeat(spread, 12), (a, b) -> a / b) AS profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each profile's k-means `cluster_id` and its squared `distance` to that cluster's centroid.

    K-means runs to convergence. If a cluster is empty despite there being enough distinct profiles, it restarts
    with a new seed and more initialisation steps. Hitting `MAX_ITERATIONS` or exhausting `MAX_STARTS` logs a warning.
    """
    profiles = materialize(profiles)
    effective_k = profiles.select("profile").distinct().limit(n_clusters).count()
    if effective_k < 2:
        return profiles.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    # Unlike the block solver, the row solver handles an initialisation that yields fewer than k centroids.
    kmeans = KMeans(k=effective_k, solver="row", tol=1e-9, maxIter=MAX_ITERATIONS)
    features = profiles.select(array_to_vector("profile").alias("features"))
    for attempt in range(MAX_STARTS):
        model = kmeans.setParams(initSteps=2 + attempt, seed=seed + attempt).fit(
            features
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == effective_k:
            break
    else:
        log.warning("K-means left a cluster empty in each of its %d starts", MAX_STARTS)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning("K-means had not settled after %d iterations", MAX_ITERATIONS)

    centroids = ", ".join(
        f"array({', '.join(f'{value}d' for value in centroid)})"
        for centroid in model.clusterCenters()
    )
    distance = total("zip_with(centre, profile, (a, b) -> a - b)", "item * item")
    distances = expr(f"transform(array({centroids}), centre -> {distance})")
    nearest = {
        "cluster_id": expr("int(array_position(_all, array_min(_all))) - 1"),
        "distance": array_min("_all"),
    }
    return profiles.withColumn("_all", distances).withColumns(nearest).drop("_all")
