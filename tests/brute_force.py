"""Brute-force reference implementations of the graph and string operators."""

from collections import defaultdict


def edit_distance(left, right):
    previous_row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def connected_components(edges):
    """Map each node to the minimum node in its connected component, omitting nodes that have only self-loops."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return component_ids
