"""Brute-force reference implementation of connected components over transactions."""

from collections import defaultdict


def brute_force_components(edges):
    """Return (transaction, hour, component's minimum transaction, component size) from (transaction, hour, key) edges."""
    nodes_by_hour_and_key = defaultdict(set)
    for transaction, hour, key in edges:
        nodes_by_hour_and_key[hour, key].add((transaction, hour))
    component_by_node = {}
    for nodes in nodes_by_hour_and_key.values():
        merged = nodes.union(*(component_by_node.get(node, ()) for node in nodes))
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (*node, min(component)[0], len(component))
        for node, component in component_by_node.items()
    ]
