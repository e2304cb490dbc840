"""Single-machine reference implementations of algorithms that cannot be expressed in SQL."""

import re
from collections import defaultdict
from fractions import Fraction
from math import prod

import numpy as np

Vectors = dict[int, np.ndarray]


def solve_ridge(
    ratings: list[tuple], fixed_factors: Vectors, regularisation: float = 0.1
) -> Vectors:
    """Solve a ridge regression for each entity in ``(entity_id, other_id, rating)`` rows."""
    samples_by_id = defaultdict(list)
    for entity_id, other_id, rating in ratings:
        samples_by_id[entity_id].append((fixed_factors[other_id], rating))
    factors = {}
    for entity_id, samples in samples_by_id.items():
        x = np.array([vector for vector, _ in samples])
        y = np.array([rating for _, rating in samples])
        factors[entity_id] = np.linalg.solve(
            x.T @ x + regularisation * len(samples) * np.eye(x.shape[1]), x.T @ y
        )
    return factors


def run_als(
    ratings: list[tuple], movies: Vectors, iterations: int
) -> tuple[list[tuple], Vectors, Vectors]:
    """Run ALS and return the per-iteration metrics and the final user and movie vectors."""
    metrics, users = [], {}
    for iteration in range(1, iterations + 1):
        users = solve_ridge(ratings, movies)
        movies = movies | solve_ridge(
            [(movie, user, rating) for user, movie, rating in ratings], users
        )
        squared_error = sum(
            (rating - users[user] @ movies[movie]) ** 2
            for user, movie, rating in ratings
        )
        l2_penalty = sum(
            users[user] @ users[user] + movies[movie] @ movies[movie]
            for user, movie, _ in ratings
        )
        metrics.append(
            (
                iteration,
                len(ratings),
                float(np.sqrt(squared_error / len(ratings))),
                float(squared_error + 0.1 * l2_penalty),
            )
        )
    return metrics, users, movies


def build_centred_matrix(
    ratings: list[tuple],
) -> tuple[list[int], list[int], np.ndarray, np.ndarray]:
    """Return user IDs, movie IDs, per-user means and the mean-centred rating matrix (NaN where unrated)."""
    users = sorted({row[0] for row in ratings})
    movies = sorted({row[1] for row in ratings})
    indices = np.searchsorted(users, [row[0] for row in ratings]), np.searchsorted(
        movies, [row[1] for row in ratings]
    )
    totals, counts = np.zeros((2, len(users), len(movies)))
    np.add.at(totals, indices, [row[2] for row in ratings])
    np.add.at(counts, indices, 1)
    rating_matrix = totals / np.where(counts > 0, counts, np.nan)
    user_means = np.nanmean(rating_matrix, axis=1)
    return users, movies, user_means, rating_matrix - user_means[:, None]


def build_top_k_lists(
    scores: dict[int, dict[int, float]], k: int | None, threshold: float
) -> list[tuple]:
    """Return ``(query_id, pos, movie_id, score)`` rows for each query's top ``k`` scores above ``threshold``."""
    entries = []
    for query_id, movie_scores in scores.items():
        ranked = sorted(
            (-round(score, 9), movie, score)
            for movie, score in movie_scores.items()
            if round(score, 9) > threshold
        )
        entries += [
            (query_id, pos, movie, float(score))
            for pos, (_, movie, score) in enumerate(ranked[:k], 1)
        ]
    return entries


def words(body: str | None, frequencies: dict[str, int]) -> list[str]:
    """Return the maximum-likelihood word segmentation, using exact arithmetic. Ties prefer longer leading words."""
    total_freq = sum(frequencies.values()) or 1
    max_word_length = max(map(len, frequencies), default=1)
    tokens = []
    for span in re.findall("[A-Za-z0-9]+|[\u4e00-\u9fff]+", body or ""):
        if span.isascii():
            tokens.append(span.lower())
            continue
        best = {len(span): (Fraction(1), 0, [])}
        for start in reversed(range(len(span))):
            candidates = {
                span[start : start + length] for length in range(1, max_word_length + 1)
            }
            best[start] = max(
                (
                    Fraction(frequencies.get(word, 1), total_freq) * best_suffix[0],
                    len(word),
                    [word, *best_suffix[2]],
                )
                for word in candidates
                if len(word) == 1 or word in frequencies
                for best_suffix in [best[start + len(word)]]
            )
        tokens += best[0][2]
    return tokens


def segment_exhaustively(span: str, frequencies: dict[str, int]) -> list[str]:
    """Return the maximum-likelihood segmentation of a short span by enumerating all segmentations."""

    def list_segmentations(text: str) -> list[list[str]]:
        prefixes = [
            text[:length]
            for length in range(1, len(text) + 1)
            if length == 1 or text[:length] in frequencies
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in list_segmentations(text[len(prefix) :])
            ]
            if text
            else [[]]
        )

    total_freq = sum(frequencies.values())
    return max(
        list_segmentations(span),
        key=lambda tokens: (
            prod(Fraction(frequencies.get(w, 1), total_freq) for w in tokens),
            [*map(len, tokens)],
        ),
    )
