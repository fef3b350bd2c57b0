"""Cluster bees by the centre and radius of their home range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col

from meadowgrid.plans.movement import summarize_home_ranges
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.tables import read_landings
from meadowgrid.workspace import materialize

_FEATURES = ["centre_x", "centre_y", "radius"]
_LATTICE_STEPS = 100
_SEED = 7


def _fit_centres(
    home_ranges: DataFrame, num_clusters: int, step: float
) -> list[list[float]]:
    point = array(
        *(F.round(col(feature) / step) * step for feature in _FEATURES)
    ).alias("point")
    # Sort so that the seeded initialization does not depend on input order.
    point_counts = materialize(home_ranges.groupBy(point).count().orderBy("point"))
    first_rows = point_counts.take(num_clusters + 1)
    if len(first_rows) <= num_clusters:
        return [row.point for row in first_rows]
    # Fitting fails if initialization finds fewer points than clusters, and each init step may find only one.
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        seed=_SEED,
        initSteps=num_clusters - 1,
        tol=step / 10,
        maxIter=30,
    )
    model = kmeans.fit(
        point_counts.select(array_to_vector("point").alias("features"), "count")
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def cluster_ranges(
    landings: DataFrame, settings: Settings = DEFAULTS, num_clusters: int = 4
) -> DataFrame:
    """Return each bee's centre and radius, with a ``cluster_id`` from k-means on these three features.

    Centroids are fitted on features quantized to a fine lattice and weighted by bee count, so iteration
    cost does not grow with the population. Each bee is then assigned to the centroid nearest its exact
    values. Clusters are numbered from left to right.
    """
    home_ranges = materialize(
        summarize_home_ranges(landings).select("bee_id", *_FEATURES)
    )
    centres = _fit_centres(
        home_ranges,
        num_clusters,
        step=max(settings.grid_width, settings.grid_height) / _LATTICE_STEPS,
    )
    distances = array(
        *(
            sum(
                (col(feature) - value) ** 2 for feature, value in zip(_FEATURES, centre)
            )
            for centre in sorted(centres)
        )
    ).cast("array<double>")
    return home_ranges.withColumn(
        "cluster_id", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def bee_range_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster bees into four foraging groups by the centre and radius of their home range."""
    return cluster_ranges(read_landings(spark, data_dir, settings), settings)
