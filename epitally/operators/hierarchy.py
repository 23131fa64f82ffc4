"""Subtree aggregation over a parent-child table, supporting arbitrary depth and cycles."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from epitally.operators.skew import join_salted, with_group_aggregates
from epitally.storage.scratch import materialize, materialize_counted


def subtree_totals(
    nodes: DataFrame, node_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return each node with its `measures` and their subtree totals as `family_<measure>`.

    A subtree is a node and all its descendants. A null or unknown parent marks a root, and all
    nodes in a cycle share the same totals. Nodes must be unique and measures non-null.

    Uses pointer doubling. After k iterations a node holds its ancestor 2^k levels up and the sums
    over its descendants fewer than 2^k levels down. A tree of depth d takes about log2(d)
    iterations, each processing one row per unfinished node.
    """
    total_cols = {name: f"family_{name}" for name in measures}
    state = nodes.select(
        F.col(node_col).alias("node"),
        F.col(parent_col).alias("ancestor"),
        F.col(node_col).alias("least"),
        *measures,
        # Sums keep growing around a cycle until it is detected; a wide decimal avoids overflow.
        *(
            F.col(name).cast("decimal(38,0)").alias(total_col)
            for name, total_col in total_cols.items()
        ),
    )
    state, n_nodes = materialize_counted(state, "hierarchy")

    finished, prev_n_reached = [], None
    while True:
        observation = Observation()
        next_state = _pointer_jump(state, total_cols, n_nodes).observe(
            observation,
            F.count_if("reached").alias("n_reached"),
            F.count_if("unsettled").alias("n_unsettled"),
            F.count("ancestor").alias("n_climbing"),
        )
        state = materialize(next_state, "hierarchy")
        metrics = observation.get
        # Once the set of reached nodes stops shrinking, it contains exactly the nodes in cycles.
        only_cycles_left = (
            metrics["n_reached"] == prev_n_reached and metrics["n_unsettled"] == 0
        )
        if only_cycles_left or metrics["n_climbing"] == 0:
            break
        prev_n_reached = metrics["n_reached"]
        # A node's totals are final once it neither sends nor receives partial sums.
        is_active = F.col("ancestor").isNotNull() | F.col("reached")
        finished.append(state.filter(~is_active))
        state = state.filter(is_active)

    if metrics["n_climbing"]:
        state = _propagate_cycle_totals(state, total_cols)
    return reduce(DataFrame.unionByName, finished, state).select(
        F.col("node").alias(node_col),
        *measures,
        *(
            F.col(total_col).cast("bigint").alias(total_col)
            for total_col in total_cols.values()
        ),
    )


def _pointer_jump(
    state: DataFrame, total_cols: dict[str, str], n_nodes: int
) -> DataFrame:
    """Add each node's sums to its ancestor, then advance its pointer to that ancestor's ancestor.

    `least` tracks the smallest node id on the path so far, which eventually identifies each cycle.
    """
    ancestors = state.select(
        F.col("node").alias("target"),
        F.col("ancestor").alias("ancestor_above"),
        F.col("least").alias("least_above"),
    )
    # Nodes with no remaining ancestor join to themselves to avoid skew on a null join key.
    keyed = state.withColumns(
        {"target": F.coalesce("ancestor", "node"), "handed": F.lit(False)}
    )
    joined = join_salted(keyed, ancestors, ["target"], "left", n_rows=n_nodes)
    contributions = state.filter(F.col("ancestor").isNotNull()).select(
        F.col("ancestor").alias("node"),
        *total_cols.values(),
        F.lit(True).alias("handed"),
    )
    # `max` selects the value from a node's single state row; an unknown parent has no such row.
    get_node_value = F.max
    return (
        joined.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            get_node_value("ancestor_above").alias("ancestor"),
            F.least(get_node_value("least"), get_node_value("least_above")).alias(
                "least"
            ),
            get_node_value("least_above").alias("loop"),
            F.bool_or("handed").alias("reached"),
            (
                F.bool_or("handed")
                & (get_node_value("least") != get_node_value("least_above"))
            ).alias("unsettled"),
            *(get_node_value(name).alias(name) for name in total_cols),
            *(F.sum(total_col).alias(total_col) for total_col in total_cols.values()),
        )
        .filter(F.col("least").isNotNull())
    )


def _propagate_cycle_totals(state: DataFrame, total_cols: dict[str, str]) -> DataFrame:
    """Assign each node in a cycle the totals over that cycle and all its descendants."""
    reaches_cycle = F.col("ancestor").isNotNull()
    cycle_aggs = {f"whole_{name}": (F.sum, name) for name in total_cols}
    with_totals = with_group_aggregates(
        state.filter(reaches_cycle), ["loop"], "node", cycle_aggs
    ).withColumns(
        {
            total_col: F.when(F.col("reached"), F.col(f"whole_{name}")).otherwise(
                F.col(total_col)
            )
            for name, total_col in total_cols.items()
        }
    )
    return state.filter(~reaches_cycle).unionByName(with_totals.drop(*cycle_aggs))
