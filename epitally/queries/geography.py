"""Queries over the area hierarchy and the area adjacency graph."""

from pyspark.sql import DataFrame, SparkSession

from epitally.plans import geography
from epitally.queries.common import case_reports, reporting_areas, series_sql
from epitally.sources.tables import read_table

AREA_HIERARCHY_TOTALS_SQL = """
WITH RECURSIVE family(head, member) AS (
    SELECT area_id, area_id FROM reporting_areas
    UNION
    SELECT head, area_id FROM family JOIN reporting_areas ON parent_area_id = member),
own AS (SELECT area_id AS member, sum(cases) AS cases, sum(deaths) AS deaths
    FROM case_reports GROUP BY ALL)
SELECT head AS area_id, count(*) AS n_areas,
    coalesce(sum(cases) FILTER (member = head), 0)::BIGINT AS own_cases,
    coalesce(sum(cases), 0)::BIGINT AS total_cases, coalesce(sum(deaths), 0)::BIGINT AS total_deaths
FROM family LEFT JOIN own USING (member) GROUP BY head"""


def area_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cases and deaths through an area hierarchy of arbitrary depth."""
    areas = reporting_areas(spark, data_dir)
    return geography.roll_up_area_hierarchy(case_reports(spark, data_dir), areas)


OUTBREAKS_SQL = f"""
WITH RECURSIVE hot AS (
    SELECT period, area_id, cases
    FROM ({series_sql("area_id", "month")}) JOIN reporting_areas USING (area_id)
    WHERE population > 0 AND cases::HUGEINT * 100000 >= population::HUGEINT * 500),
links AS (
    SELECT here.period, a, b
    FROM (SELECT area_id AS a, neighbor_area_id AS b FROM area_borders
        UNION SELECT neighbor_area_id, area_id FROM area_borders)
    JOIN hot here ON here.area_id = a
    SEMI JOIN hot there ON there.area_id = b AND there.period = here.period),
reach(period, origin, area_id) AS (
    SELECT period, area_id, area_id FROM hot
    UNION
    SELECT reach.period, origin, b
    FROM reach JOIN links ON links.period = reach.period AND a = area_id WHERE b > origin)
SELECT period AS month_start, area_id, cluster_id, count(*) OVER outbreak AS n_areas,
    (sum(cases) OVER outbreak)::BIGINT AS cluster_cases
FROM hot JOIN (SELECT period, area_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
    USING (period, area_id)
WINDOW outbreak AS (PARTITION BY period, cluster_id)"""


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly outbreaks as connected components of neighboring high-incidence areas."""
    return geography.detect_outbreak_clusters(
        case_reports(spark, data_dir),
        reporting_areas(spark, data_dir),
        read_table(spark, data_dir, "area_borders"),
    )


NEIGHBORHOOD_RATES_SQL = f"""
WITH months AS (
    SELECT area_id, period, cases, population
    FROM ({series_sql("area_id", "month")}) JOIN reporting_areas USING (area_id)
    WHERE population > 0),
around AS (
    SELECT a AS area_id, period, count(*) AS n, sum(cases) * 100000 / sum(population) AS rate
    FROM (SELECT area_id AS a, neighbor_area_id AS b FROM area_borders
        UNION SELECT neighbor_area_id, area_id FROM area_borders)
    JOIN months ON area_id = b WHERE a <> b GROUP BY a, period)
SELECT area_id, period AS month_start, cases::DOUBLE * 100000 / population AS own_rate,
    coalesce(n, 0) AS n_neighbors, rate AS neighbor_rate
FROM months LEFT JOIN around USING (area_id, period)"""


def area_neighborhood_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's monthly cases per 100,000 people and its neighbors' combined rate."""
    return geography.compute_neighborhood_rates(
        case_reports(spark, data_dir),
        reporting_areas(spark, data_dir),
        read_table(spark, data_dir, "area_borders"),
    )
