"""Reference implementations of graph metrics, computed directly from their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from tests.support import read_table_rows


def filter_induced_edges(vertices, edges):
    return [edge for edge in edges if edge[0] in vertices and edge[1] in vertices]


def authors(data):
    """Return a mapping of author id to (name, job title), and the weighted edges between those authors."""
    vertices = {row[0]: row[1:] for row in read_table_rows(data, "author_nodes")}
    edges = [
        (src, dst, None if None in (papers, citations) else papers + citations / 2)
        for src, dst, papers, citations in read_table_rows(data, "collaborations")
    ]
    return vertices, filter_induced_edges(vertices, edges)


def scopes(vertices, edges):
    internal = {
        vertex: attributes
        for vertex, attributes in vertices.items()
        if attributes[1] != "Unkown"
    }
    return {
        "full": (vertices, edges),
        "internal": (internal, filter_induced_edges(internal, edges)),
    }


def neighbors(vertices, edges):
    adjacency = {vertex: set() for vertex in vertices}
    for src, dst, *_ in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def build_adjacency(edges, weighted):
    """Build a symmetric adjacency map without self-loops. Sum positive weights if ``weighted``, otherwise use 1."""
    weights = defaultdict(Counter)
    for src, dst, *rest in edges:
        if src != dst and (not weighted or (rest[0] or 0) > 0):
            weights[src][dst] = weights[dst][src] = (
                weights[src][dst] + rest[0] if weighted else 1
            )
    return dict(weights)


def bfs_distances(adjacency, source, max_hops=None):
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        if distances[vertex] != max_hops:
            for neighbor in adjacency[vertex]:
                if neighbor not in distances:
                    distances[neighbor] = distances[vertex] + 1
                    queue.append(neighbor)
    return distances


def find_connected_components(adjacency):
    components = {}
    for vertex in adjacency:
        if vertex not in components:
            members = bfs_distances(adjacency, vertex)
            components.update(dict.fromkeys(members, (min(members), len(members))))
    return components


def measure_vertex_removal(adjacency, vertex):
    """Count the subcomponents left by removing ``vertex``, the vertices outside the largest, and its bridges."""
    remaining = {**adjacency, vertex: set()}
    components, unvisited = [], set(adjacency[vertex])
    while unvisited:
        components.append(bfs_distances(remaining, unvisited.pop()).keys() - {vertex})
        unvisited -= components[-1]
    sizes = sorted(map(len, components))
    return (
        len(components),
        sum(sizes[:-1]),
        sum(len(component & adjacency[vertex]) == 1 for component in components),
    )


def nearest(adjacency, seeds):
    nearest_seed = {seed: (0, seed) for seed in seeds}
    queue = sorted(seeds)
    for vertex in queue:
        for neighbor in adjacency[vertex] - nearest_seed.keys():
            nearest_seed[neighbor] = (
                nearest_seed[vertex][0] + 1,
                nearest_seed[vertex][1],
            )
            queue.append(neighbor)
    return {vertex: nearest_seed.get(vertex, (None, None)) for vertex in adjacency}


def triangles(adjacency):
    return {
        vertex: sum(b in adjacency[a] for a, b in combinations(adjacent, 2))
        for vertex, adjacent in adjacency.items()
    }


def shortest_paths_from(adjacency, source, max_hops=None):
    """Map each reachable vertex to its hops, shortest path count, smallest predecessor and Brandes dependency."""
    hops = bfs_distances(adjacency, source, max_hops)
    parents = {v: [u for u in adjacency[v] if hops.get(u) == hops[v] - 1] for v in hops}
    path_counts, dependency = {}, defaultdict(float)
    for vertex in hops:
        path_counts[vertex] = (
            sum(path_counts[parent] for parent in parents[vertex]) or 1.0
        )
    for vertex in reversed(hops):
        for parent in parents[vertex]:
            dependency[parent] += (
                path_counts[parent] / path_counts[vertex] * (1 + dependency[vertex])
            )
    return {
        v: (
            hops[v],
            path_counts[v],
            min(parents[v], default=None),
            dependency[v] * (v != source),
        )
        for v in hops
    }


def compute_betweenness(adjacency, max_hops=None):
    scores = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        for vertex, (*_, dependency) in shortest_paths_from(
            adjacency, source, max_hops
        ).items():
            scores[vertex] += dependency
    return scores


def pagerank(vertices, weights):
    strength = {vertex: sum(row.values()) for vertex, row in weights.items()}
    ranks = dict.fromkeys(vertices, 1.0)
    for _ in range(150):
        ranks = {
            vertex: 0.15
            + 0.85
            * sum(
                ranks[u] * weight / strength[u]
                for u, weight in weights.get(vertex, {}).items()
            )
            for vertex in vertices
        }
    return ranks


def labels(vertices, edges, iterations=10):
    """Run label propagation over (src, dst, weight) edges, using each weight as the vote count."""
    label = {vertex: vertex for vertex in vertices}
    for _ in range(iterations):
        votes = defaultdict(Counter)
        for src, dst, weight in edges:
            votes[src][label[dst]] += weight
            votes[dst][label[src]] += weight
        label |= {
            vertex: min((-count, candidate) for candidate, count in row.items())[1]
            for vertex, row in votes.items()
        }
    return label


def modularity(weights, community):
    total_weight, internal_weight, volume = 0, 0, Counter()
    for vertex, row in weights.items():
        for neighbor, weight in row.items():
            total_weight += weight
            volume[community[vertex]] += weight
            internal_weight += weight * (community[vertex] == community[neighbor])
    return internal_weight / total_weight - sum(
        (vol / total_weight) ** 2 for vol in volume.values()
    )


def sequential_louvain(weights):
    strength = {vertex: sum(row.values()) for vertex, row in weights.items()}
    total_weight = sum(strength.values())
    volume = dict(strength)
    community = {vertex: vertex for vertex in weights}
    previous = None
    while previous != community:
        previous = dict(community)
        for vertex in sorted(weights):
            volume[community[vertex]] -= strength[vertex]
            weight_to_community = Counter({community[vertex]: 1e-9})
            for neighbor, weight in weights[vertex].items():
                weight_to_community[community[neighbor]] += weight * (
                    neighbor != vertex
                )
            community[vertex] = max(
                (w - strength[vertex] * volume[c] / total_weight, c)
                for c, w in weight_to_community.items()
            )[1]
            volume[community[vertex]] += strength[vertex]
    if len(set(community.values())) == len(community):
        return community
    coarse_weights = defaultdict(Counter)
    for vertex, row in weights.items():
        for neighbor, weight in row.items():
            coarse_weights[community[vertex]][community[neighbor]] += weight
    coarse_community = sequential_louvain(coarse_weights)
    return {vertex: coarse_community[label] for vertex, label in community.items()}
