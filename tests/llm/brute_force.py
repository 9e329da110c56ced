"""Brute-force reference implementations for the corpus operator tests."""

from collections import defaultdict
from collections.abc import Iterable


def find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node id to the smallest id in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots
