"""Validate ALS queries, which have no SQL equivalent, against brute force and a separate fit."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pytest

from reeltally.plans import inputs, recommending
from reeltally.recommender.training import train_als
from tests import brute_force
from tests.brute_force import Vectors
from tests.support import run_sql

# Held-out errors from different random initializations agree within this factor.
QUALITY_TOLERANCE_FACTOR = 1.1


def factors_of_whole_history(spark, data_dir):
    return train_als(inputs.load_clean_history(spark, data_dir)).factors()


@dataclass
class DatasetResults:
    """A dataset and its query results. Training is seeded, so all queries share two models."""

    data_dir: str
    outcomes: dict

    def result(self, query) -> pd.DataFrame:
        return self.outcomes[query].result().to_pandas()

    def only_row(self, query):
        (row,) = self.result(query).itertuples()
        return row

    def table(self, sql: str) -> pd.DataFrame:
        return run_sql(self.data_dir, sql).to_pandas()

    @cached_property
    def history(self) -> pd.DataFrame:
        return brute_force.read_valid_history(self.data_dir)

    @cached_property
    def events(self) -> pd.DataFrame:
        return brute_force.read_valid_events(self.data_dir)

    @cached_property
    def train(self) -> pd.DataFrame:
        return self.history.query("bucket < 8000")

    @cached_property
    def test(self) -> pd.DataFrame:
        return self.history.query("bucket >= 8000")

    @cached_property
    def askers(self) -> pd.Series:
        sql = "SELECT DISTINCT user_id FROM recommendation_requests WHERE user_id IS NOT NULL"
        return self.table(sql).user_id

    @cached_property
    def model(self) -> Vectors:
        return Vectors.of(self.outcomes[recommending.als_factors].result())

    @cached_property
    def whole_model(self) -> Vectors:
        return Vectors.of(self.outcomes[factors_of_whole_history].result())

    @cached_property
    def newcomer_events(self) -> pd.DataFrame:
        events, model = self.events, self.whole_model
        is_new_user = ~events.user_id.isin(model.users.index)
        return events[is_new_user & events.movie_id.isin(model.movies.index)]


def get_rating_counts(factors: pd.DataFrame, side: str) -> dict:
    return factors[factors.side == side].set_index("subject_id").n_ratings.to_dict()
