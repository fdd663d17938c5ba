"""Brute-force reference implementations of the search algorithms."""

from itertools import combinations


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def near_pairs(rows) -> list[tuple]:
    """Return (id, id, distance) for (id, text, block) rows in the same block within two edits."""
    distances = {}
    for (a, text, block), (b, other_text, other_block) in combinations(
        sorted(set(rows)), 2
    ):
        if a != b and block == other_block and abs(len(text) - len(other_text)) <= 2:
            distances[a, b] = min(
                edit_distance(text, other_text), distances.get((a, b), 3)
            )
    return sorted(
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    )


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
