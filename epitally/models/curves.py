"""Clustering of areas by the shape of their monthly case curves."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField, StructType

from epitally.errors import EpitallyError
from epitally.functions.defaults import zero_if_null
from epitally.plans import series
from epitally.session import create_literal_df
from epitally.storage.scratch import materialize

# Clustering has converged once no centre moves further than this. By the triangle inequality, an
# area's distance to its own centre then exceeds that to the nearest by at most twice the tolerance.
TOLERANCE = 0.0004
_MAX_PASSES = 500

_CENTRES_SCHEMA = StructType(
    [
        StructField("cluster_no", IntegerType()),
        StructField("month_start", DateType()),
        StructField("share", DoubleType()),
    ]
)

Curve = list[float]


@dataclass(frozen=True)
class CurveClusters:
    """Cluster assignments and distances per area, and the monthly shares of each cluster centre."""

    members: DataFrame
    centres: DataFrame


def cluster_curves(
    reports: DataFrame, areas: DataFrame, n_clusters: int = 5, seed: int = 0
) -> CurveClusters:
    """Run k-means on each known area's monthly case shares. Negative monthly totals count as 0.

    No cluster is empty if there are enough distinct curves, and each centre is exactly the mean
    of its members.
    """
    curves, months = _build_curves(reports, areas)
    assignment_centres, means = [[]], []
    if months:
        k_means = KMeans(
            k=n_clusters, seed=seed, tol=TOLERANCE / 2, maxIter=_MAX_PASSES
        )
        model = k_means.fit(
            curves.select(array_to_vector(F.col("curve")).alias("features"))
        )
        initial_centres = [centre.tolist() for centre in model.clusterCenters()]
        assignment_centres, means = _refine_centres(curves, initial_centres, n_clusters)

    members = _assign_clusters(curves, assignment_centres).select(
        "area_id",
        "total_cases",
        "cluster_no",
        _distances(means or assignment_centres)[F.col("cluster_no")].alias("distance"),
    )
    rows = [
        (index, *point)
        for index, mean in enumerate(means)
        for point in zip(months, mean)
    ]
    return CurveClusters(
        members, create_literal_df(reports.sparkSession, rows, _CENTRES_SCHEMA)
    )


def _build_curves(reports: DataFrame, areas: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return each area's normalised `curve` and its axis: the months in which any area has cases."""
    by_month = (
        series.aggregate_monthly(reports, "area_id")
        .filter(F.col("cases") > 0)
        .join(areas, "area_id", "left_semi")
        .groupBy("area_id")
        .agg(
            F.sum("cases").alias("total_cases"),
            F.map_from_entries(F.collect_list(F.struct("month_start", "cases"))).alias(
                "by_month"
            ),
        )
    )
    by_month = materialize(by_month, "curves")
    distinct_months = by_month.select(F.explode(F.map_keys("by_month"))).distinct()
    months = sorted(month for (month,) in distinct_months.collect())
    curve = F.transform(
        F.lit(months).cast("array<date>"),
        lambda month: zero_if_null(F.col("by_month")[month]) / F.col("total_cases"),
    )
    return by_month.select("area_id", "total_cases", curve.alias("curve")), months


def _refine_centres(
    curves: DataFrame, centres: list[Curve], n_clusters: int
) -> tuple[list[Curve], list[Curve]]:
    """Iterate to convergence with no empty clusters; return the assignment centres and the means.

    Spark's k-means may stop early or leave a cluster empty, so this continues from its result.
    """
    for _ in range(_MAX_PASSES):
        means = _cluster_means(curves, centres)
        if len(means) < n_clusters:
            n_clusters = curves.select("curve").distinct().limit(n_clusters).count()
        if len(means) < n_clusters:
            farthest = curves.orderBy(
                F.array_min(_distances(means)).desc(), "area_id"
            ).first()
            centres = [*means, farthest["curve"]]
        elif (
            len(means) == len(centres)
            and max(map(math.dist, centres, means)) <= TOLERANCE
        ):
            return centres, means
        else:
            centres = means
    raise EpitallyError(f"the clusters did not settle in {_MAX_PASSES} passes")


def _cluster_means(curves: DataFrame, centres: list[Curve]) -> list[Curve]:
    mean = Summarizer.mean(array_to_vector(F.col("curve")))
    clusters = (
        _assign_clusters(curves, centres).groupBy("cluster_no").agg(mean).collect()
    )
    return [mean.tolist() for _, mean in sorted(clusters)]


def _assign_clusters(curves: DataFrame, centres: list[Curve]) -> DataFrame:
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    with_distances = curves.withColumn("distances", _distances(centres))
    return with_distances.withColumn("cluster_no", nearest.cast("int")).drop(
        "distances"
    )


def _distances(centres: list[Curve]) -> Column:
    def euclidean_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with("curve", centre, lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(F.lit(centres).cast("array<array<double>>"), euclidean_distance)
