"""Geographic analyses based on the administrative hierarchy and area adjacency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.measures import rate_per_100k, meets_rate_threshold, total
from epitally.functions.statistics import has_multiple_values
from epitally.operators.components import connected_components
from epitally.operators.hierarchy import subtree_totals
from epitally.operators.skew import join_salted, with_group_aggregates
from epitally.plans import series
from epitally.schemas import COUNT_COLUMNS
from epitally.storage.scratch import materialize


def roll_up_area_hierarchy(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each area's own cases and the area, case and death totals of its whole subtree."""
    area_totals = reports.groupBy("area_id").agg(
        *(total(name).alias(name) for name in COUNT_COLUMNS)
    )
    nodes = (
        areas.select("area_id", "parent_area_id", F.lit(1).alias("areas"))
        .join(area_totals, "area_id", "left")
        .fillna(0, list(COUNT_COLUMNS))
    )
    return subtree_totals(
        nodes, "area_id", "parent_area_id", ["areas", *COUNT_COLUMNS]
    ).select(
        "area_id",
        F.col("family_areas").alias("n_areas"),
        F.col("cases").alias("own_cases"),
        F.col("family_cases").alias("total_cases"),
        F.col("family_deaths").alias("total_deaths"),
    )


def detect_outbreak_clusters(
    reports: DataFrame,
    areas: DataFrame,
    borders: DataFrame,
    min_rate_per_100k: int = 500,
) -> DataFrame:
    """Cluster adjacent areas whose monthly case rate is at least `min_rate_per_100k`.

    A cluster's id is its smallest area id. Borders are treated as undirected edges.
    """
    hotspots = (
        series.aggregate_monthly(reports, "area_id")
        .join(series.get_populated_areas(areas), "area_id")
        .filter(meets_rate_threshold("cases", "population", min_rate_per_100k))
        .select(
            F.col("month_start").alias("graph"), F.col("area_id").alias("node"), "cases"
        )
    )
    hotspots = materialize(hotspots, "hot-areas")
    edges = (
        join_salted(_explode_border_endpoints(borders, "node"), hotspots, ["node"])
        .groupBy("graph", "a", "b")
        .agg(has_multiple_values("node").alias("both_hot"))
        .filter("both_hot")
    )
    members = hotspots.join(
        connected_components(edges), ["graph", "node"], "left"
    ).withColumn("component", F.coalesce("component", "node"))
    members = materialize(members, "outbreak-members")
    aggregations = {
        "cluster_id": (F.min, "node"),
        "n_areas": (F.sum, F.lit(1)),
        "cluster_cases": (F.sum, "cases"),
    }
    return with_group_aggregates(
        members, ["graph", "component"], "node", aggregations
    ).select(
        F.col("graph").alias("month_start"),
        F.col("node").alias("area_id"),
        *aggregations
    )


def compute_neighborhood_rates(
    reports: DataFrame, areas: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute each populated area's monthly case rate and the combined rate of its neighbors.

    Only populated neighbors with reports that month are included. A rate far above the neighbors'
    indicates a local outbreak or a reporting error; an area far below them may be affected next.
    """
    monthly_totals = series.aggregate_monthly(reports, "area_id").join(
        series.get_populated_areas(areas), "area_id"
    )
    neighbor_id = F.when(F.col("area_id") == F.col("a"), F.col("b")).otherwise(
        F.col("a")
    )
    edges = _explode_border_endpoints(borders, "area_id").select(
        "area_id", neighbor_id.alias("centre")
    )
    self_loops = areas.select("area_id", F.col("area_id").alias("centre"))
    members = edges.distinct().unionByName(self_loops)
    counts = edges.groupBy("area_id").count()

    def compute_rate_where(condition: Column) -> Column:
        return rate_per_100k(
            *(F.sum(F.when(condition, F.col(c))) for c in ("cases", "population"))
        )

    is_centre = F.col("area_id") == F.col("centre")
    return (
        join_salted(members, monthly_totals, ["area_id"], counts=counts)
        .groupBy("centre", "month_start")
        .agg(
            compute_rate_where(is_centre).alias("own_rate"),
            F.count_if(~is_centre).alias("n_neighbors"),
            compute_rate_where(~is_centre).alias("neighbor_rate"),
        )
        .filter(F.col("own_rate").isNotNull())
        .withColumnRenamed("centre", "area_id")
    )


def _explode_border_endpoints(borders: DataFrame, endpoint_col: str) -> DataFrame:
    """Normalize each border to `a` < `b` and emit one row per endpoint, held in `endpoint_col`."""
    id_cols = ("area_id", "neighbor_area_id")
    return borders.filter(F.col("area_id") != F.col("neighbor_area_id")).select(
        F.least(*id_cols).alias("a"),
        F.greatest(*id_cols).alias("b"),
        F.explode(F.array(*id_cols)).alias(endpoint_col),
    )
