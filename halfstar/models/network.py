"""A small neural network over user, movie, release-year and genre features.

Users and movies are encoded by their effect and rating count rather than by embeddings, so the network
size is independent of the data size. In each epoch, every shard trains a model replica on its own rows,
and Spark averages the replicas (Zinkevich et al., 2010). Shards have a fixed size, and a seeded hash
determines each row's shard and its order within it, so the model depends only on the data and settings.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    rint,
    tanh,
    xxhash64,
)

from halfstar.functions.arrow import lists_to_matrix
from halfstar.functions.hashing import hash_bucket
from halfstar.functions.scale import MIDDLE_RATING, clamp_to_scale
from halfstar.functions.text import genre_names
from halfstar.models.movie_user import MovieUserModel, fit_movie_user
from halfstar.models.residuals import bucket_by_user
from halfstar.operators.lookup import join_movies_and_users
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.operators.partitioning import get_task_count
from halfstar.operators.profile import compute_pair_means
from halfstar.sources.scratch import spill

# Genres are feature-hashed into a bigint bitmask, so new genres need no vocabulary.
N_GENRE_BITS = 64
N_NUMERIC_FEATURES = 6
N_INPUTS = N_NUMERIC_FEATURES + N_GENRE_BITS + 1
# Release years are centred and scaled to roughly unit magnitude.
MIDDLE_YEAR, YEAR_SCALE = 1990, 30
# Training amplifies floating-point errors, which depend on summation order. For reproducibility, examples are
# quantized to EXAMPLE_UNIT, and the replicas' weight updates are summed as integer multiples of WEIGHT_UNIT.
EXAMPLE_UNIT, WEIGHT_UNIT = 2.0**-16, 2.0**-48


class NetworkSettings(NamedTuple):
    """Network size and training hyperparameters."""

    n_hidden: int = 16
    n_epochs: int = 3
    batch_size: int = 256
    learning_rate: float = 0.002
    effect_penalty: float = 3.0
    shard_rows: int = 50_000
    seed: int = 1


DEFAULT_SETTINGS = NetworkSettings()


def _build_inputs(numeric_features: pa.Array, genre_bits: pa.Array) -> np.ndarray:
    bits = np.unpackbits(genre_bits.to_numpy().view(np.uint8)).reshape(-1, N_GENRE_BITS)
    return np.hstack([lists_to_matrix(numeric_features), bits, np.ones((len(bits), 1))])


def _unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the flat weights: input-to-output (skip connection), input-to-hidden and hidden-to-output."""
    layer_weights = weights[N_INPUTS:].reshape(N_INPUTS + 1, -1)
    return weights[:N_INPUTS], layer_weights[:-1], layer_weights[-1]


def forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a forward pass and return the outputs and the hidden-layer activations."""
    skip_weights, hidden_weights, output_weights = _unpack_weights(weights)
    hidden = np.maximum(inputs @ hidden_weights, 0)
    return inputs @ skip_weights + hidden @ output_weights, hidden


def gradient(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of half the mean squared error with respect to the weights."""
    outputs, hidden = forward(weights, inputs)
    output_grad = (outputs - targets) / len(targets)
    hidden_grad = np.outer(output_grad, _unpack_weights(weights)[2]) * (hidden > 0)
    return np.concatenate(
        [output_grad @ inputs, (inputs.T @ hidden_grad).ravel(), output_grad @ hidden]
    )


def _init_weights(settings: NetworkSettings) -> np.ndarray:
    """Initialize a random hidden layer with zero output weights, so the network starts as the additive model."""
    weights = np.zeros(N_INPUTS + (N_INPUTS + 1) * settings.n_hidden)
    skip_weights, hidden_weights, _ = _unpack_weights(weights)
    skip_weights[:2] = 1.0
    hidden_weights[:] = np.random.default_rng(settings.seed).normal(
        0, 0.3, hidden_weights.shape
    )
    return weights


def _run_epoch(
    shards: GroupedData,
    n_rows: int,
    initial_weights: np.ndarray,
    batch_size: int,
    learning_rate: float,
) -> np.ndarray:
    """Run one epoch of RMSProp on each shard and return the replicas' average weights, weighted by row count."""

    def train_replica(shard: pa.Table) -> pa.Table:
        weights = initial_weights.copy()
        mean_sq_grad = np.zeros_like(initial_weights)
        sorted_shard = shard.sort_by("turn").combine_chunks()
        for n_steps, batch in enumerate(sorted_shard.to_batches(batch_size), start=1):
            grad = gradient(
                weights,
                _build_inputs(batch["numbers"], batch["genre_bits"]),
                batch["target"].to_numpy(),
            )
            mean_sq_grad += (grad**2 - mean_sq_grad) / min(n_steps, 100)
            weights -= learning_rate * grad / (np.sqrt(mean_sq_grad) + 1e-8)
        delta = np.rint(
            (weights - initial_weights) * len(shard) / n_rows / WEIGHT_UNIT
        ).astype(np.int64)
        return pa.table({"position": np.arange(len(weights)), "change": delta})

    deltas = shards.applyInArrow(train_replica, "position bigint, change bigint")
    weights = initial_weights.copy()
    for position, delta in deltas.groupBy("position").sum("change").collect():
        weights[position] += delta * WEIGHT_UNIT
    return weights


@dataclass(frozen=True)
class Encoder:
    """Encodes user-movie pairs as input features for the network."""

    mu: float
    penalty: float
    movies: Measured
    users: Measured

    def encode(
        self,
        pairs: DataFrame,
        target: Column | None = None,
        joined: DataFrame | None = None,
    ) -> DataFrame:
        """Add the ``numbers`` and ``genre_bits`` feature columns. Unseen IDs get an effect and rating count of 0.

        For a training pair, ``target`` is its rating minus the global mean. Its contribution is removed
        from both effects (leave-one-out) to prevent target leakage. If a cheaper join is available, pass
        ``joined``: the pairs already joined with ``movies`` and ``users``.
        """
        df = (
            join_movies_and_users(pairs, self.movies, self.users, "left")
            if joined is None
            else joined
        )
        df = df.fillna(0, ["n_i", "b_i", "n_u", "b_u", "genre_bits"])
        n_i, b_i, n_u, b_u = map(col, ("n_i", "b_i", "n_u", "b_u"))
        if target is not None:
            b_u = (b_u * (n_u + self.penalty) - (target - b_i)) / (
                n_u - 1 + self.penalty
            )
            b_i = (b_i * (n_i + self.penalty) - target) / (n_i - 1 + self.penalty)
            n_i, n_u = n_i - 1, n_u - 1
        scaled_year = coalesce(
            tanh((col("release_year") - MIDDLE_YEAR) / YEAR_SCALE), lit(0.0)
        )
        shrinkage_factors = [self.penalty / (n + self.penalty) for n in (n_i, n_u)]
        numeric_features = array(
            b_i,
            b_u,
            *shrinkage_factors,
            scaled_year,
            isnull("release_year").cast("double"),
        )
        return df.select(
            *pairs.columns, numeric_features.alias("numbers"), "genre_bits"
        )


@dataclass(frozen=True)
class NetworkModel:
    """The encoder and the trained weights."""

    encoder: Encoder
    weights: np.ndarray

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` clamped to the rating scale, including for unseen users and movies."""
        weights = self.weights

        @arrow_udf("double")
        def predict_batch(numeric_features: pa.Array, genre_bits: pa.Array) -> pa.Array:
            return pa.array(
                forward(weights, _build_inputs(numeric_features, genre_bits))[0]
            )

        scored = self.encoder.encode(pairs).withColumn(
            "estimate", self.encoder.mu + predict_batch("numbers", "genre_bits")
        )
        return scored.select(
            *pairs.columns, clamp_to_scale(col("estimate")).alias("prediction")
        )


def _with_genre_bit(bits: Column, name: Column) -> Column:
    return bits.bitwiseOR(
        call_function("shiftleft", expr("1L"), hash_bucket(N_GENRE_BITS, name))
    )


def _build_encoder(
    effects: MovieUserModel, catalogue: DataFrame, penalty: float
) -> Encoder:
    genre_bits = aggregate(genre_names(), expr("0L"), _with_genre_bit)
    movie_features = catalogue.select(
        "movie_id", "release_year", genre_bits.alias("genre_bits")
    )
    movies = checkpoint_and_measure(
        effects.movies.rows.join(movie_features, "movie_id", "full")
    )
    return Encoder(
        MIDDLE_RATING if effects.mu is None else effects.mu,
        penalty,
        movies,
        effects.users,
    )


def _quantize(value: Column) -> Column:
    return rint(value / EXAMPLE_UNIT) * EXAMPLE_UNIT


def fit_network(
    ratings: DataFrame,
    catalogue: DataFrame,
    settings: NetworkSettings = DEFAULT_SETTINGS,
) -> NetworkModel:
    """Train on each pair's mean rating, in a seeded random order. The examples are shuffled once for all epochs."""
    pairs = spill(compute_pair_means(ratings))
    n_pairs = pairs.count()
    sort_key = xxhash64(lit(settings.seed), "movie_id", "user_id").alias("turn")
    n_shards = max(1, math.ceil(n_pairs / settings.shard_rows))
    with bucket_by_user(pairs, n_pairs) as buckets:
        effects = fit_movie_user(pairs, settings.effect_penalty, buckets)
        encoder = _build_encoder(effects, catalogue, settings.effect_penalty)
        target = col("rating") - encoder.mu
        encoded = encoder.encode(
            pairs, target, buckets.attach(encoder.movies.rows, encoder.users.rows)
        )
        numeric_features = array(
            *(_quantize(col("numbers")[i]) for i in range(N_NUMERIC_FEATURES))
        ).alias("numbers")
        examples = (
            encoded.select(
                numeric_features,
                "genre_bits",
                _quantize(target).alias("target"),
                sort_key,
            )
            .withColumn("shard", hash_bucket(n_shards, "turn"))
            .repartitionById(
                min(n_shards, get_task_count(ratings.sparkSession, n_pairs)), "shard"
            )
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            # Materialize the cache first; until then, the planner doesn't know its partitioning.
            examples.count()
            shards, weights = examples.groupBy("shard"), _init_weights(settings)
            for epoch in range(1, settings.n_epochs + 1):
                weights = _run_epoch(
                    shards,
                    n_pairs,
                    weights,
                    settings.batch_size,
                    settings.learning_rate / epoch,
                )
        finally:
            examples.unpersist()
    return NetworkModel(encoder, weights)
