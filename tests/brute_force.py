"""Brute-force reference implementations that operate on ``(point_id, x, y)`` tuples."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np

from pointstream.functions.draws import python_uniform


def make_edge_case_points(seed=0):
    """Generate a few hundred points with duplicates, ties, exact distances, and extreme values and ids."""
    rng = np.random.default_rng(seed)
    coords = [
        *rng.normal(0, 1.5, (150, 2)),
        *rng.normal((11.2, -11.2), 0.05, (80, 2)),
        *rng.uniform(-16, 16, (160, 2)),
        *[(30.0 + i, 30.0 + j) for i in range(5) for j in range(5)],
        *[(0.0, -0.0), (-0.0, 0.0), (0.0, 0.0)],
        *[(-20.5, 7.25)] * 40,
        *[(-21.5, 7.25), (-22.5, 7.25), (-22.5, 7.25), (500.0, 500.0), (500.0, 500.0)],
        *[(1e9, -1e9), (1e9 - 1, -1e9), (-1e9, 1e9), (1e-300, -1e-300)],
    ]
    ids = [2**62 + 1, 2**62 + 2, *range(-90, 3 * len(coords), 3)][: len(coords)]
    order = rng.permutation(len(coords))
    return [(ids[i], float(x), float(y)) for i, (x, y) in zip(order, coords)]


def squared_distances(points, others=None):
    a = np.array([point[-2:] for point in points], dtype=float).reshape(-1, 2)
    b = (
        a
        if others is None
        else np.array([p[-2:] for p in others], dtype=float).reshape(-1, 2)
    )
    dx = a[:, None, 0] - b[:, 0]
    dy = a[:, None, 1] - b[:, 1]
    return dx * dx + dy * dy


def neighbor_counts(points, d):
    counts = (squared_distances(points) <= d * d).sum(axis=1)
    return {point[0]: int(count) for point, count in zip(points, counts)}


def outliers(points, d, m):
    return {
        point_id: count
        for point_id, count in neighbor_counts(points, d).items()
        if count <= m
    }


def cell(x, y, d):
    return tuple(
        math.floor(Fraction(value * math.sqrt(8)) / Fraction(d)) for value in (x, y)
    )


def grid(points, d, m):
    """Return sorted ``cell_i, cell_j, size, n3, n7, cell_class`` rows."""
    sizes = Counter(cell(x, y, d) for _, x, y in points)
    rows = []
    for (i, j), size in sizes.items():
        n3, n7 = (
            sum(
                sizes[i + di, j + dj]
                for di in range(-r, r + 1)
                for dj in range(-r, r + 1)
            )
            for r in (1, 3)
        )
        rows.append(
            (
                i,
                j,
                size,
                n3,
                n7,
                "sure" if n7 <= m else "uncertain" if n3 <= m else "inlier",
            )
        )
    return sorted(rows)


def peel_outliers(points, d, m):
    removed, step = [], 0
    while step_outliers := outliers(points, d, m):
        step += 1
        removed += [
            (point_id, step, count) for point_id, count in step_outliers.items()
        ]
        points = [point for point in points if point[0] not in step_outliers]
    return sorted(removed)


def connected_components(nodes, edges):
    """Return the connected components as sorted lists of nodes."""
    component_of = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_of[a] | component_of[b]
        component_of.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(group) for node, group in component_of.items() if node == min(group)
    )


def farthest_first(points, k, existing=(), first=None):
    """Run farthest-first traversal, returning ``center_rank, point_id, x, y, radius`` rows."""
    points, centers, rows = sorted(points), list(existing), []

    def nearest_dist_sq():
        return squared_distances(points, centers).min(axis=1, initial=np.inf)

    while points and len(rows) < k and nearest_dist_sq().max() > 0:
        centers.append(
            first if first and not rows else points[nearest_dist_sq().argmax()]
        )
        rows.append((len(rows) + 1, *centers[-1], math.sqrt(nearest_dist_sq().max())))
    return rows


def two_round_centers(points, k, n_groups):
    """Select centers from per-group coresets, returning ``center_rank, point_id, x, y`` rows."""
    groups = (
        [p for p in points if p[0] % n_groups == group] for group in range(n_groups)
    )
    coreset = [row[1:4] for members in groups for row in farthest_first(members, k)]
    return [row[:4] for row in farthest_first(coreset, k)]


def nearest_centers(points, centers):
    """Return sorted ``point_id, center_id, dist_sq`` rows."""
    centers = sorted(centers)
    distances = squared_distances(points, centers)
    return sorted(
        (p[0], centers[row.argmin()][0], row.min()) for p, row in zip(points, distances)
    )


def radius(points, centers, ignored=0):
    return math.sqrt(
        np.sort(squared_distances(points, centers).min(axis=1))[-1 - ignored]
    )


def min_center_distance(centers):
    distances = squared_distances(centers)
    return math.sqrt(distances[np.triu_indices(len(centers), 1)].min())


def reservoir(occurrences, m, seed):
    """Run sequential reservoir sampling (Algorithm R)."""
    sample = list(occurrences[:m])
    for pos, occurrence in enumerate(occurrences[m:], start=m + 1):
        if (slot := math.floor(python_uniform(seed, "slot", pos) * pos)) < m:
            sample[slot] = occurrence
    return sorted(sample)


def sticky_table(occurrences, p, seed):
    """Return sorted ``item, admitted_seq, est_cnt`` rows for ``(seq, item)`` in arrival order."""
    admitted, counts = {}, Counter()
    for seq, item in occurrences:
        if python_uniform(seed, "sticky", seq) < p:
            admitted.setdefault(item, seq)
        counts[item] += item in admitted
    return sorted((item, seq, counts[item]) for item, seq in admitted.items())
