"""Tests for nearest-neighbour models, latent factors, the neural network and recommendations."""

import numpy as np
import pandas as pd
import pytest
from halfstar.models import network
from halfstar.sources.tables import read_catalogue, read_ratings
from tests.made_up import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, setting, collect_sorted_rows

PAIR_KEYS = ["user_id", "movie_id"]


def additive_baseline(train: pd.DataFrame, pairs: pd.DataFrame) -> pd.Series:
    residual = train.rating - train.rating.mean()
    baseline = train.rating.mean()
    for key in ("movie_id", "user_id"):
        effects = residual.groupby(train[key]).sum() / (train.groupby(key).size() + 14)
        residual = residual - train[key].map(effects)
        baseline = baseline + pairs[key].map(effects).fillna(0)
    return baseline.clip(0.5, 5)


def test_network_predictions_are_independent_of_partitioning_and_file_splits(
    spark, small_dir
):
    def fit_and_predict(n_partitions: int, split_size: str):
        with (
            setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)),
            setting(spark, "spark.sql.files.maxPartitionBytes", split_size),
        ):
            ratings = read_ratings(spark, small_dir).repartition(n_partitions)
            settings = network.NetworkSettings(shard_rows=1000, batch_size=32)
            model = network.fit_network(
                ratings, read_catalogue(spark, small_dir), settings
            )
            return model.predict(ratings.select(PAIR_KEYS).distinct()).toArrow()

    assert_same_rows(fit_and_predict(2, "16k"), fit_and_predict(5, "128m"))


def test_network_learns_non_additive_genre_interaction(spark):
    """Ratings are high when exactly one of two genres is present (XOR); the scored movies are unseen in training."""
    genres_expr = "array('', 'War', 'Comedy', 'War|Comedy')[int(id % 4)] AS genres"
    catalogue = spark.range(20_004).selectExpr(
        "id AS movie_id", "2000 AS release_year", genres_expr
    )
    ratings = spark.range(20_000).selectExpr(
        "id % 101 AS user_id", "id AS movie_id", "if(id % 4 IN (1, 2), 4D, 2D) rating"
    )
    model = network.fit_network(
        ratings, catalogue, network.NetworkSettings(batch_size=32, shard_rows=15_000)
    )
    unrated_pairs = spark.range(20_000, 20_004).selectExpr(
        "1L AS user_id", "id AS movie_id"
    )
    assert [
        row[-1] for row in collect_sorted_rows(model.predict(unrated_pairs))
    ] == pytest.approx([2, 4, 4, 2], abs=0.2)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=network.N_INPUTS + (network.N_INPUTS + 1) * 3)
    inputs = rng.normal(size=(9, network.N_INPUTS))
    targets = rng.normal(size=9)

    def loss(params: np.ndarray) -> float:
        return np.mean((network.forward(params, inputs)[0] - targets) ** 2) / 2

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        network.gradient(weights, inputs, targets), numerical_gradient, atol=1e-5
    )
