"""Connected components of many graphs at once.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
lowest-ranked node in its neighbourhood, with new random ranks in each iteration. An iteration is
expected to remove at least a quarter of the nodes, so the iteration count is logarithmic and the
cost decreases geometrically, regardless of path length. Here a neighbourhood includes all nodes
reachable within a task's chunk of edges, which resolves most components in the first iteration.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from epitally.operators.skew import join_salted
from epitally.session import Batches, map_batches
from epitally.storage.scratch import materialize, materialize_counted

# Maximum number of edges that a task holds in memory at a time.
CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Label the nodes of `edges(graph, a, b)`, returning `(graph, node, component)`.

    Edges are undirected, with 64-bit ids as endpoints. Each `graph` value identifies a separate
    graph. All columns must be non-null. A component is labelled with one of its node ids, and nodes
    with no edge to another node are omitted.
    """
    edges, n_edges = materialize_counted(_normalize_edges(edges), "edges")
    max_nodes, merges = 2 * n_edges, []
    for seed in count():
        merges.append(materialize(_merge_targets(edges, seed, chunk_size), "merges"))
        contracted = _normalize_edges(_contract_edges(edges, merges[-1], n_edges))
        edges, n_edges = materialize_counted(contracted, "edges")
        if not n_edges:
            break

    labels = merges.pop()
    while merges:
        labels = _compose_merges(merges.pop(), labels, max_nodes)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select("graph", *endpoints).distinct()


def _merge_targets(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Map each node to the lowest-ranked node reachable within any single chunk."""

    def hash_rank(node_col: str) -> Column:
        # With the seed fixed, this hash is a bijection on 64-bit ids, so ranks never tie.
        return F.xxhash64(F.lit(seed), node_col)

    def label_chunks(batches: Batches) -> Batches:
        for chunk in _iter_chunks(batches, chunk_size):
            yield _label_chunk(chunk)

    # Range partitioning co-locates a graph's nearby ids but still splits a high-degree node's edges.
    ranked = edges.repartitionByRange("graph", "a", "b").sortWithinPartitions(
        "graph", "a"
    )
    ranked = ranked.withColumns({"rank_a": hash_rank("a"), "rank_b": hash_rank("b")})
    schema = StructType(
        [
            edges.schema["graph"],
            StructField("node", LongType()),
            StructField("root", LongType()),
        ]
    )
    roots = map_batches(ranked, label_chunks, schema)
    return roots.groupBy("graph", "node").agg(
        F.min_by("root", hash_rank("root")).alias("component")
    )


def _contract_edges(
    edges: DataFrame, merge_targets: DataFrame, n_edges: int
) -> DataFrame:
    """Replace each edge endpoint with its merge target."""
    contracted = edges
    for endpoint in ("a", "b"):
        targets = merge_targets.withColumnRenamed("node", endpoint)
        counts = edges.groupBy("graph", endpoint).count()
        contracted = join_salted(
            contracted, targets, ["graph", endpoint], counts=counts, n_rows=n_edges
        )
        contracted = contracted.drop(endpoint).withColumnRenamed("component", endpoint)
    return contracted


def _compose_merges(earlier: DataFrame, later: DataFrame, max_nodes: int) -> DataFrame:
    """Compose one iteration's node-to-component mapping with that of the later iterations."""
    later = later.withColumnRenamed("component", "next").withColumnRenamed(
        "node", "component"
    )
    joined = join_salted(
        earlier, later, ["graph", "component"], "left", n_rows=max_nodes
    )
    return joined.select(
        "graph", "node", F.coalesce("next", "component").alias("component")
    )


def _iter_chunks(batches: Batches, chunk_size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node in a chunk with the lowest-ranked node reachable within that chunk."""
    graphs = edges["graph"].combine_chunks().dictionary_encode()
    graph_indices = np.tile(graphs.indices.to_numpy().astype(np.int64), 2)
    ids = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])

    # Assign zero-based node indices, ordered by graph and rank.
    dense_ranks = np.unique(ranks, return_inverse=True)[1]
    _, first_indices, endpoints = np.unique(
        graph_indices * len(ids) + dense_ranks, return_index=True, return_inverse=True
    )
    roots = _union_find(*np.split(endpoints, 2), n_nodes=len(first_indices))
    nodes = ids[first_indices]
    return pa.record_batch(
        {
            "graph": graphs.dictionary.take(graph_indices[first_indices]),
            "node": nodes,
            "root": nodes[roots],
        }
    )


def _union_find(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Run vectorised union-find: repeatedly link roots to lower roots and compress paths."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a][unmerged], parent[b][unmerged]
    return parent
