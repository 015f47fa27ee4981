"""An in-memory reference implementation of the recommender's math, independent of the library."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from reeltally.plans.shared_sql import EVENTS, IS_VALID, with_ctes
from tests.support import run_sql


@dataclass(frozen=True)
class Vectors:
    """User and movie factor matrices, with one vector per row, indexed by ascending id."""

    users: pd.DataFrame
    movies: pd.DataFrame

    @classmethod
    def of(cls, factors: pa.Table) -> "Vectors":
        """Build the matrices from a table with ``side``, ``subject_id`` and ``features``."""
        df = factors.to_pandas().sort_values("subject_id")
        sides = (df[df.side == side] for side in ("user", "movie"))
        return cls(
            *(
                pd.DataFrame(np.stack(side.features), side.subject_id, dtype=float)
                for side in sides
            )
        )

    def scored(self, df: pd.DataFrame) -> pd.DataFrame:
        """Return the rows whose user and movie have factors, with a ``prediction`` column."""
        known = df[
            df.user_id.isin(self.users.index) & df.movie_id.isin(self.movies.index)
        ]
        products = (
            self.users.loc[known.user_id].values
            * self.movies.loc[known.movie_id].values
        )
        return known.assign(prediction=products.sum(axis=1))

    def rmse(self, ratings: pd.DataFrame) -> float:
        """Return the RMSE over the ratings that can be scored."""
        scored = self.scored(ratings)
        return root_mean_square(scored.rating - scored.prediction)

    def scores(self) -> pd.DataFrame:
        """Return the full user-by-movie score matrix."""
        return self.users @ self.movies.T


def bucket(user_id: int, movie_id: int, seed: int = 42) -> int:
    """Compute a user-movie pair's split bucket using arbitrary-precision integers."""
    x = (1103515245 * user_id + 214013007 * movie_id + seed) % 2147483647
    return x * x % 2147483647 % 10000


def read_valid_history(data_dir: str) -> pd.DataFrame:
    """Read the valid historical ratings, with a ``bucket`` column."""
    return _query_with_bucket(
        data_dir, f"SELECT user_id, movie_id, rating FROM ratings WHERE {IS_VALID}"
    )


def read_valid_events(data_dir: str) -> pd.DataFrame:
    """Read the topic's valid events, with a ``bucket`` column."""
    columns = "message_id, user_id, movie_id, rating"
    return _query_with_bucket(
        data_dir, f"{with_ctes(EVENTS)} SELECT {columns} FROM decoded WHERE {IS_VALID}"
    )


def solve_ridge_factors(
    ratings: pd.DataFrame, id_column: str, fixed_factors: pd.DataFrame, reg: float = 0.1
):
    """Solve each id's factors by ridge regression on the other side's `fixed_factors`."""
    ratings = ratings.sort_values(id_column)
    ids, starts = np.unique(ratings[id_column], return_index=True)
    features = fixed_factors.loc[
        ratings["movie_id" if id_column == "user_id" else "user_id"]
    ].values
    groups = list(
        zip(np.split(features, starts[1:]), np.split(ratings.rating.values, starts[1:]))
    )
    penalty = reg * np.eye(fixed_factors.shape[1])
    lhs = np.array([x.T @ x + len(y) * penalty for x, y in groups])
    rhs = np.array([x.T @ y for x, y in groups])
    return pd.DataFrame(np.linalg.solve(lhs, rhs[..., None])[..., 0], ids)


def fit(
    ratings: pd.DataFrame, rank: int = 12, iterations: int = 10, reg: float = 0.1
) -> Vectors:
    """Fit a model by alternating least squares from an independent random initialization."""
    ids = np.unique(ratings.user_id)
    user_factors = pd.DataFrame(
        np.random.default_rng(1).normal(size=(len(ids), rank)) / rank**0.5, ids
    )
    for _ in range(iterations):
        movie_factors = solve_ridge_factors(ratings, "movie_id", user_factors, reg)
        user_factors = solve_ridge_factors(ratings, "user_id", movie_factors, reg)
    return Vectors(user_factors, movie_factors)


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt(np.mean(np.square(errors.astype(float)))))


def mask_pairs(scores: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """Return a copy of `scores` with the given user-movie pairs set to negative infinity."""
    pairs = pairs[
        pairs.user_id.isin(scores.index) & pairs.movie_id.isin(scores.columns)
    ]
    values = scores.values.copy()
    row_idx = scores.index.get_indexer(pairs.user_id)
    values[row_idx, scores.columns.get_indexer(pairs.movie_id)] = -np.inf
    return pd.DataFrame(values, scores.index, scores.columns)


def lookup_true_scores(rankings: pd.DataFrame, scores: pd.DataFrame) -> np.ndarray:
    """Look up the reference score for each (subject, rank, item, score) row of `rankings`."""
    subject_ids, _, item_ids, _ = (rankings[name] for name in rankings)
    row_idx = scores.index.get_indexer(subject_ids)
    col_idx = scores.columns.get_indexer(item_ids)
    assert min(row_idx.min(), col_idx.min()) >= 0
    return scores.values[row_idx, col_idx]


def assert_top_k(rankings: pd.DataFrame, scores: pd.DataFrame, k: int) -> None:
    """Assert that `rankings` lists each row's top `k` finite `scores` in order, exactly once."""
    subject_col, rank_col, item_col, score_col = rankings.columns
    rankings = rankings.sort_values([subject_col, rank_col])
    top_scores = -np.sort(-scores.values, axis=1)[:, :k]
    row_idx, rank_idx = np.nonzero(np.isfinite(top_scores))
    assert rankings[subject_col].tolist() == scores.index[row_idx].tolist()
    assert rankings[rank_col].tolist() == (rank_idx + 1).tolist()
    assert not rankings.duplicated([subject_col, item_col]).any()
    np.testing.assert_allclose(
        rankings[score_col], top_scores[row_idx, rank_idx], atol=1e-4
    )
    np.testing.assert_allclose(
        rankings[score_col], lookup_true_scores(rankings, scores), atol=1e-4
    )


def _query_with_bucket(data_dir: str, sql: str) -> pd.DataFrame:
    df = run_sql(data_dir, sql).to_pandas().astype({"rating": float})
    return df.assign(
        bucket=list(map(bucket, df.user_id.tolist(), df.movie_id.tolist()))
    )
