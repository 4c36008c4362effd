"""Brute-force reference implementations for testing the distributed graph and text algorithms."""

from collections import defaultdict
from os.path import commonprefix


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def groups(nodes, edges):
    """Return the connected components over ``nodes`` and all edge endpoints."""
    adjacency = build_adjacency(edges)
    unvisited = {*nodes, *adjacency}
    components = set()
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        components.add(frozenset(component))
    return components


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def page_rank(edges, sources, steps):
    adjacency = build_adjacency(edges)
    scores = personalization = {
        node: 1 / len(sources) if node in sources else 0.0 for node in adjacency
    }
    for _ in range(steps):
        scores = {
            node: 0.15 * personalization[node]
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    return scores
