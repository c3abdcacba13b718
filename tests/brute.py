"""Plain-Python answers for small graphs, used to check the Spark operators."""

from __future__ import annotations

from collections import defaultdict


def adjacency(edges):
    """``{u: {v: least cost}}`` from ``(u, v, cost)`` triples (directed)."""
    adj = defaultdict(dict)
    for u, v, c in edges:
        if v not in adj[u] or c < adj[u][v]:
            adj[u][v] = c
    return adj


def simple_paths(adj, source, max_hops):
    """Every simple path from ``source`` with at most ``max_hops`` edges."""
    out = [[source]]
    stack = [[source]]
    while stack:
        p = stack.pop()
        if len(p) - 1 == max_hops:
            continue
        for v in adj.get(p[-1], {}):
            if v not in p:
                q = p + [v]
                out.append(q)
                stack.append(q)
    return out


def path_cost(adj, p):
    return float(sum(adj[a][b] for a, b in zip(p, p[1:])))


def best_hop_paths(adj, source, max_hops):
    """``{target: (hops, path)}``: fewest hops, then smallest path."""
    best = {}
    for p in simple_paths(adj, source, max_hops):
        key = (len(p) - 1, p)
        if p[-1] not in best or key < best[p[-1]]:
            best[p[-1]] = key
    return best


def best_cost_paths(adj, source, max_hops):
    """``{target: (cost, hops, path)}``: least cost, fewest hops, smallest path."""
    best = {}
    for p in simple_paths(adj, source, max_hops):
        key = (path_cost(adj, p), len(p) - 1, p)
        if p[-1] not in best or key < best[p[-1]]:
            best[p[-1]] = key
    return best


def components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def triangles(vertices, edges):
    nb = defaultdict(set)
    for u, v in edges:
        if u != v:
            nb[u].add(v)
            nb[v].add(u)
    count = {v: 0 for v in vertices}
    vs = sorted(nb)
    for i, a in enumerate(vs):
        for b in nb[a]:
            if b <= a:
                continue
            for c in nb[a] & nb[b]:
                if c > b:
                    for x in (a, b, c):
                        count[x] += 1
    return count


def pagerank(vertices, edges, reset=0.15, iterations=15):
    out = defaultdict(list)
    for u, v in edges:
        out[u].append(v)
    rank = {v: 1.0 for v in vertices}
    for _ in range(iterations):
        s = defaultdict(float)
        for u, vs in out.items():
            for v in vs:
                s[v] += rank[u] / len(vs)
        rank = {v: reset + (1 - reset) * s[v] for v in vertices}
    total = sum(rank.values())
    return {v: r * len(vertices) / total for v, r in rank.items()}
