"""Union-find over NumPy arrays and DataFrames of links."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidytill.operators.components import connected_components
from tidytill.sources.shipping import Batches, map_batches
from tidytill.sources.tables import stage

LINKS_SCHEMA = "node long, root long"


def union(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (left, right) pair. The root of a set is its smallest element."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def star_links(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return (node, root) for each non-root node. `ids` must be sorted in ascending order."""
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"node": ids[leaves], "root": ids[roots[leaves]]})


def _contract_links(batches: Batches) -> Batches:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        ids, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield from star_links(
            ids, union(np.arange(len(ids)), *node_indices.reshape(2, -1))
        ).to_batches()


def find_roots(links: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Return (node, root) for each non-root node, where `root` is the smallest node in its connected component.

    Each task runs union-find on a bounded partition of `links`, which should already be materialized.
    Components that span partitions are then merged using joins.
    """
    n_tasks = max(math.ceil(links.count() / links_per_task), 1)
    stars = stage(
        map_batches(
            links.select("node", "root").repartition(n_tasks),
            _contract_links,
            LINKS_SCHEMA,
        )
    )
    return (
        stars
        if n_tasks == 1
        else stage(
            connected_components(stars).filter("node != root").select("node", "root")
        )
    )
