"""Brute-force reference implementations for testing the graph and ML algorithms."""

from itertools import combinations

import numpy as np

from tests.support import to_sorted_rows, run_sql
from wordprint.plans.definitions import with_shared_ctes


def read_word_sets(data_dir: str, table: str = "word_sets") -> dict[int, set[str]]:
    sql = with_shared_ctes(f"SELECT user_id, list(word) FROM {table} GROUP BY user_id")
    return {user: set(words) for user, words in to_sorted_rows(run_sql(data_dir, sql))}


def edges(word_sets: dict[int, set[str]]) -> list[tuple[int, int, int, float]]:
    """Return sorted ``(src, dst, weight, sim)`` edges for all user pairs that share a word."""
    return [
        (
            a,
            b,
            len(word_sets[a] & word_sets[b]),
            len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b]),
        )
        for a, b in combinations(sorted(word_sets), 2)
        if not word_sets[a].isdisjoint(word_sets[b])
    ]


def build_neighbour_lists(edge_list) -> dict[int, list[tuple[int, int, float]]]:
    """Map each user with an edge to ``(neighbour, weight, sim)`` tuples, most similar first."""
    neighbours = {}
    for a, b, weight, sim in edge_list:
        neighbours.setdefault(a, []).append((b, weight, sim))
        neighbours.setdefault(b, []).append((a, weight, sim))
    return {
        user: sorted(neighbours[user], key=lambda n: (-n[2], n[0]))
        for user in sorted(neighbours)
    }


def components(edge_list) -> dict[int, int]:
    """Map each user with an edge to the smallest user id in its connected component."""
    groups = {}
    for a, b, *_ in edge_list:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {user: min(group) for user, group in groups.items()}


def build_adjacency_matrix(edge_list, affinity: str) -> tuple[list[int], np.ndarray]:
    users = sorted({user for edge in edge_list for user in edge[:2]})
    user_index = {user: index for index, user in enumerate(users)}
    matrix = np.zeros((len(users), len(users)))
    for a, b, weight, sim in edge_list:
        value = {"binary": 1, "weight": weight, "sim": sim, "dis": 1 - sim}[affinity]
        matrix[user_index[a], user_index[b]] = matrix[user_index[b], user_index[a]] = (
            value
        )
    return users, matrix


def normalize_adjacency(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(np.outer(matrix.sum(axis=1), matrix.sum(axis=1)))


def compute_spectral_embedding(
    matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues and the spectral embedding."""
    eigenvalues, eigenvectors = np.linalg.eigh(normalize_adjacency(matrix))
    return (
        eigenvalues[::-1][:k],
        eigenvectors[:, ::-1][:, :k] / np.sqrt(matrix.sum(axis=1))[:, None],
    )


def kmeans_cost(points: np.ndarray, labels) -> float:
    clusters = (points[np.asarray(labels) == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost of Lloyd's algorithm over multiple farthest-first initializations."""
    costs = []
    for start_index in np.random.default_rng(0).choice(len(points), 30):
        centroids = points[[start_index]]
        while len(centroids) < k:
            distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
            centroids = np.vstack([centroids, points[distances.argmax()]])
        for _ in range(25):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(kmeans_cost(points, labels))
    return min(costs)


def contract_graph(matrix: np.ndarray, labels) -> np.ndarray:
    membership = np.eye(max(labels) + 1)[np.asarray(labels)]
    return membership.T @ matrix @ membership


def modularity(matrix: np.ndarray, labels) -> float:
    weight_fractions = contract_graph(matrix, labels) / matrix.sum()
    return np.trace(weight_fractions) - (weight_fractions.sum(axis=1) ** 2).sum()


def sequential_louvain(matrix: np.ndarray) -> np.ndarray:
    """Move one node at a time until modularity stops improving, then contract and recurse."""
    strengths = matrix.sum(axis=1)
    labels = np.arange(len(matrix))
    moved = True
    while moved:
        moved = False
        for node in range(len(matrix)):
            modularity_row = (
                matrix[node] - strengths[node] * strengths / strengths.sum()
            )
            modularity_row[node] = 0
            gains = np.bincount(labels, modularity_row, len(matrix))
            if gains.max() > gains[labels[node]] + 1e-9:
                labels[node], moved = gains.argmax(), True
    labels = np.unique(labels, return_inverse=True)[1]
    if labels.max() + 1 == len(matrix):
        return labels
    return sequential_louvain(contract_graph(matrix, labels))[labels]


def roc_auc(labels, scores) -> float:
    labels, scores = np.asarray(labels) == 1, np.asarray(scores)
    negative_scores = np.sort(scores[~labels])
    ranks = [
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    return np.mean(ranks) / len(negative_scores)


def cross_entropy(labels, scores) -> float:
    scores = np.clip(scores, 1e-7, 1 - 1e-7)
    return -np.log(np.where(np.asarray(labels) == 1, scores, 1 - scores)).mean()
