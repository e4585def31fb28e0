"""A hierarchical index for Hamming-distance joins of 64-bit codes (based on Tang et al., EDBT 2015).

Codes that are adjacent in Gray order share many bits. Each node covers a run of adjacent codes and
stores their common bits as a mask and a pattern. If two nodes' patterns already differ in too many
masked bits, no pair of their codes can be within the distance threshold, so the node pair is pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillscope.llm.arrays import concat_ranges, run_start_mask

_PAIRS_PER_STEP = 1 << 16


class _Level(NamedTuple):
    """The nodes of one level. The children of node ``i`` are ``children[i]`` up to ``children[i + 1]``."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray | None


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """One binary tree over the codes of each cell. All trees are built and searched together."""

    def __init__(self, codes: np.ndarray, cell_ids: np.ndarray) -> None:
        self._order = np.lexsort((gray_rank(codes), cell_ids))
        and_bits = or_bits = codes[self._order]
        sizes = np.diff(
            np.flatnonzero(run_start_mask(cell_ids[self._order])), append=len(codes)
        )
        self._levels = [_Level(~np.zeros_like(and_bits), and_bits, None)]
        while sizes.max(initial=0) > 1:
            starts = np.flatnonzero(concat_ranges(0, sizes) % 2 == 0)
            child_offsets = np.append(starts, len(and_bits))
            and_bits = np.bitwise_and.reduceat(and_bits, starts)
            or_bits = np.bitwise_or.reduceat(or_bits, starts)
            self._levels.append(_Level(~(and_bits ^ or_bits), and_bits, child_offsets))
            sizes = (sizes + 1) // 2

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all same-cell pairs within ``max_distance`` bits, in batches of bounded size."""
        root_level = len(self._levels) - 1
        roots = np.arange(len(self._levels[root_level].mask))
        stack = [(root_level, roots, roots, np.zeros(len(roots), np.uint8))]
        while stack:
            level, left, right, distance = stack.pop()
            if level == 0:
                is_distinct = left != right
                yield self._order[left[is_distinct]], self._order[right[is_distinct]]
                continue
            child_pairs = self._descend(level, left, right, distance, max_distance)
            for start in range(0, len(child_pairs[0]), _PAIRS_PER_STEP):
                stack.append(
                    (
                        level - 1,
                        *(
                            column[start : start + _PAIRS_PER_STEP]
                            for column in child_pairs
                        ),
                    )
                )

    def _descend(
        self,
        level: int,
        left: np.ndarray,
        right: np.ndarray,
        distance: np.ndarray,
        max_distance: int,
    ) -> list[np.ndarray]:
        """Return the child pairs still within ``max_distance`` after comparing their newly resolved bits."""
        parents = self._levels[level]
        children = self._levels[level - 1]
        unresolved_bits = ~(parents.mask[left] & parents.mask[right])
        matches = []
        for left_child, has_left in _get_children(parents, left):
            for right_child, has_right in _get_children(parents, right):
                resolved_bits = (
                    children.mask[left_child]
                    & children.mask[right_child]
                    & unresolved_bits
                )
                child_distance = distance + np.bitwise_count(
                    (children.pattern[left_child] ^ children.pattern[right_child])
                    & resolved_bits
                )
                is_close = (
                    has_left
                    & has_right
                    & (left_child <= right_child)
                    & (child_distance <= max_distance)
                )
                matches.append(
                    (
                        left_child[is_close],
                        right_child[is_close],
                        child_distance[is_close],
                    )
                )
        return [np.concatenate(column) for column in zip(*matches)]


def _get_children(
    level: _Level, nodes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray | bool]]:
    """Return the first and second child of each node, each paired with a flag for whether it exists."""
    first = level.children[nodes]
    last = level.children[nodes + 1] - 1
    return [(first, True), (last, last != first)]
