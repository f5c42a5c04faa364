"""Connected components for graphs of any size and topology.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which needs only a logarithmic number of iterations even for long chains. Adjacency lists
are never collected: each node's minimum neighbour is computed by aggregation and joined back.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.operators.joins import salted_join
from tidytill.sources.tables import stage

_BATCHES_IN_MEMORY = 100


def link_by_shared_key(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Build edges (node, root) from each node to the smallest node with the same key, avoiding a quadratic self-join.

    Other columns of `df` are preserved. It is scanned several times, so it should be materialised.
    """
    roots = (
        df.groupBy(key)
        .agg(F.min(node_col).alias("root"), F.max(node_col).alias("_last"))
        .filter("root != _last")
    )
    linked = salted_join(df, roots.drop("_last"), [key], "inner")
    return linked.withColumnRenamed(node_col, "node").filter("node != root")


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract each chunk of a partition's edges into stars, preserving connectivity while shortening paths."""
    batches_in_memory = _BATCHES_IN_MEMORY

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_in_memory)):
            table = pa.Table.from_batches(chunk)
            node_ids = pc.unique(
                pa.chunked_array(table["node"].chunks + table["root"].chunks)
            ).sort()
            src, dst = (
                pc.index_in(table[column], node_ids).to_numpy()
                for column in ("node", "root")
            )
            roots = np.arange(len(node_ids))
            while (roots[src] != roots[dst]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[src], roots[dst]),
                    np.minimum(roots[src], roots[dst]),
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
            yield pa.record_batch(
                {"node": node_ids.take(leaves), "root": node_ids.take(roots[leaves])}
            )

    return edges.mapInArrow(contract, edges.schema.toNullable())


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("max(is_leaf) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if that is smaller than the root."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.expr("min(root) AS smallest")
    )
    return (
        salted_join(edges, min_neighbours, ["root"])
        .selectExpr("node", "coalesce(smallest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS smallest"))
    joined = salted_join(edges, min_neighbours, ["node"], "inner")
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root, size) for every node in `edges`, where `root` is the smallest node in its component.

    Each edge (node, root) must point from the larger node to the smaller.
    """
    edges = stage(_contract_locally(edges.select("node", "root").distinct()))
    while not _is_forest_of_stars(edges):
        edges = stage(_contract_locally(_small_star(stage(_large_star(edges)))))
    sizes = edges.groupBy("root").agg(F.expr("count(*) + 1 AS size"))
    return salted_join(edges, sizes, ["root"], "inner").unionByName(
        sizes.selectExpr("root AS node", "*")
    )
