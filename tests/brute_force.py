"""Brute-force reference implementations used to validate the distributed algorithms."""

import hashlib
import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np


def build_baskets(rows) -> list[set]:
    baskets = defaultdict(set)
    for basket_id, item in rows:
        if basket_id is not None and item:
            baskets[basket_id].add(item)
    return list(baskets.values())


def frequent_sets(
    baskets: list[set], min_support: int, max_size: float = math.inf
) -> dict[tuple, int]:
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)
    frequent_items = {
        item: ids for item, ids in baskets_by_item.items() if len(ids) >= min_support
    }
    support_counts, level = {}, {(item,): ids for item, ids in frequent_items.items()}
    while level:
        support_counts |= {itemset: len(ids) for itemset, ids in level.items()}
        level = {
            (*itemset, item): shared_ids
            for itemset, ids in level.items()
            for item, other_ids in frequent_items.items()
            if len(itemset) < max_size
            and item > itemset[-1]
            and len(shared_ids := ids & other_ids) >= min_support
        }
    return support_counts


def tokenise(text: str | None) -> tuple[str, ...]:
    return tuple(token for token in (text or "").split(" ") if token)


@dataclass
class Clustering:
    labels: np.ndarray
    distances: np.ndarray
    centroids: np.ndarray
    trace: list[tuple[int, float, int]]


class Corpus:
    """Deduplicated documents from (review_id, text) rows, with a reference k-means that uses dense centroids."""

    def __init__(self, reviews, feature: str = "tf"):
        min_id_by_doc = {}
        for review_id, text in sorted(reviews):
            min_id_by_doc.setdefault(tokenise(text), review_id)
        min_id_by_doc.pop((), None)
        self.documents = list(min_id_by_doc)
        self.ids = list(min_id_by_doc.values())
        doc_freq = Counter(term for tokens in self.documents for term in set(tokens))
        self.terms = sorted(doc_freq)
        self.axes = {term: index for index, term in enumerate(self.terms)}
        idf = {
            term: math.log((len(self.documents) + 1) / (count + 1))
            for term, count in doc_freq.items()
        }
        self.vectors = []
        for counts in map(Counter, self.documents):
            values = np.array(
                [
                    n * (1.0 if feature == "tf" else idf[term])
                    for term, n in counts.items()
                ]
            )
            norm = np.linalg.norm(values) if feature == "unit" else 1.0
            self.vectors.append(
                (np.array([self.axes[term] for term in counts]), values / (norm or 1.0))
            )

    def mean(self, members) -> np.ndarray:
        total = np.zeros(len(self.terms))
        for member in members:
            indices, values = self.vectors[member]
            total[indices] += values
        return total / len(members)

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        squared_norms = (centroids**2).sum(axis=1)
        return np.array(
            [
                squared_norms
                + (
                    (centroids[:, indices] - values) ** 2 - centroids[:, indices] ** 2
                ).sum(axis=1)
                for indices, values in self.vectors
            ]
        )

    def cluster(self, k: int, iterations: int = 20) -> Clustering:
        digests = [
            hashlib.sha256(("20181031" + " ".join(tokens)).encode()).digest()
            for tokens in self.documents
        ]
        seed_indices = sorted(range(len(digests)), key=digests.__getitem__)[:k]
        centroids = np.array([self.mean([index]) for index in seed_indices])
        labels, trace = np.full(len(self.ids), -1), []
        for iteration in range(1, iterations + 2):
            distances, previous_labels = self.distances(centroids), labels
            labels = np.array(
                [np.flatnonzero(row <= row.min() + 1e-9)[0] for row in distances]
            )
            min_distances = distances[np.arange(len(labels)), labels]
            if iteration <= iterations:
                trace.append(
                    (
                        iteration,
                        float(min_distances.sum()),
                        int((labels != previous_labels).sum()),
                    )
                )
                for cluster in set(labels):
                    centroids[cluster] = self.mean(np.flatnonzero(labels == cluster))
        return Clustering(
            labels, np.where(min_distances < 1e-6, 0.0, min_distances), centroids, trace
        )

    def report(self, clustering: Clustering) -> list[tuple]:
        rows = []
        for cluster in range(len(clustering.centroids)):
            members = np.flatnonzero(clustering.labels == cluster)
            counts = Counter(
                token for member in members for token in self.documents[member]
            )
            top_terms = sorted(counts, key=lambda term: (-counts[term], term))[:10]
            sse = float(clustering.distances[members].sum())
            rows.append(
                (
                    cluster,
                    len(members),
                    sse,
                    top_terms,
                    float(clustering.distances.sum()),
                )
            )
        return rows


def index_factor_vectors(rows) -> dict[str, dict[str, np.ndarray]]:
    """Index the factor vectors of (kind, id, ratings, factors, ...) rows by kind and ID."""
    vectors = {"user": {}, "business": {}}
    for kind, key, _, factors, *_ in rows:
        vectors[kind][key] = np.array(factors)
    return vectors


def assert_best_fit(
    fitted: dict, fixed: dict, ratings, reg_param: float = 0.22
) -> None:
    """Assert that each ``fitted`` vector minimises its loss subject to non-negativity (zero projected gradient)."""
    grads = defaultdict(list)
    for key, fixed_key, stars in ratings:
        if key in fitted:
            grads[key].append(
                (fitted[key] @ fixed[fixed_key] - stars) * fixed[fixed_key]
                + reg_param * fitted[key]
            )
    for key, vector in fitted.items():
        grad = np.mean(grads[key], axis=0)
        assert vector.min() >= 0
        assert np.abs(np.where(vector > 0, grad, np.minimum(grad, 0))).max() < 1e-3


def optimal_sse_by_k(values, max_k: int) -> dict[int, float]:
    """Compute the optimal 1-D k-means sum of squared errors for k = 1 to ``max_k`` by dynamic programming."""
    points, weights = np.unique(np.asarray(values, dtype=float), return_counts=True)
    cum_n, cum_sum, cum_sq = (
        np.cumsum([0, *(weights * points**power)]) for power in range(3)
    )
    best, sse_by_k = np.array([0.0, *[np.inf] * len(points)]), {}
    for k in range(1, max_k + 1):
        split_costs = (
            best[:end]
            + cum_sq[end]
            - cum_sq[:end]
            - (cum_sum[end] - cum_sum[:end]) ** 2 / (cum_n[end] - cum_n[:end])
            for end in range(1, len(points) + 1)
        )
        best = np.array([0.0, *(costs.min() for costs in split_costs)])
        sse_by_k[k] = best[-1]
    return sse_by_k


def measure_convergence(vectors, labels) -> tuple[float, float]:
    """Return the fraction of vectors assigned to their nearest centroid and the ratio of SSE to single-cluster SSE."""
    vectors, labels = np.asarray(vectors, dtype=float), np.asarray(labels)
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    sq_dists = ((vectors[:, None, :] - centroids) ** 2).sum(axis=2)
    errors = sq_dists[np.arange(len(labels)), labels]
    return (errors <= sq_dists.min(axis=1) + 1e-12).mean(), errors.sum() / (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def gaussian_log_density(vectors: np.ndarray, mean, covariance) -> np.ndarray:
    deviations = vectors - mean
    covariance = np.reshape(covariance, (vectors.shape[1], -1))
    mahalanobis_sq = np.einsum(
        "ni,ij,nj->n", deviations, np.linalg.inv(covariance), deviations
    )
    return -(mahalanobis_sq + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
