"""Distributed connected components for graphs too large for a single task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.documents import compute_group_count, hash_group
from tillscope.skew import Transform, skew_join

EDGES_SCHEMA = "node BIGINT, parent BIGINT"


class UnionFind:
    """Disjoint sets of integer IDs with vectorized unions. The root of each set is its smallest ID."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._slot = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets of each pair of IDs, given as indexes into the constructor's ``ids`` array."""
        left = self._root[self._slot[left]]
        right = self._root[self._slot[right]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def links(self) -> pa.Table:
        """Return each non-root ID as ``node`` with its root as ``parent``, sorted by node."""
        is_child = self._root != np.arange(len(self._ids))
        return pa.table(
            {"node": self._ids[is_child], "parent": self._ids[self._root[is_child]]}
        )


def connected_components(
    links: DataFrame, stage: Transform, edges_per_task: int = 1 << 20
) -> DataFrame:
    """Map every non-root node to its root, the smallest node in its connected component.

    ``links`` and the result are edge lists with a ``node`` and a smaller ``parent``. Each iteration
    repoints every edge to its grandparent (pointer jumping), then each task contracts its edges into
    star graphs. Edges are partitioned by their larger endpoint, so a large component is never gathered
    in one task. Each iteration is materialized by ``stage``, and the loop runs until no edge changes.
    """
    links = stage(links)
    num_groups = compute_group_count(links, links.count(), edges_per_task)
    while True:
        grandparents_df = (
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        )
        repointed_df = skew_join(links, grandparents_df, ["parent"]).select(
            "node",
            "parent",
            F.coalesce("above", "parent").alias("above"),
            hash_group(num_groups, "node").alias("group"),
        )
        stars_df = stage(
            repointed_df.groupBy("group").applyInArrow(
                _to_stars, f"{EDGES_SCHEMA}, changed BOOLEAN"
            )
        )
        links = stars_df.drop("changed")
        if stars_df.filter("changed").isEmpty():
            return links


def _to_stars(links: pa.Table) -> pa.Table:
    links = links.sort_by("node")
    union_find = UnionFind(
        np.concatenate([links["node"].to_numpy(), links["above"].to_numpy()])
    )
    rows = np.arange(links.num_rows)
    union_find.merge(rows, rows + links.num_rows)
    stars = union_find.links()
    changed = not all(stars[name].equals(links[name]) for name in stars.column_names)
    return stars.append_column("changed", pa.repeat(changed, stars.num_rows))
