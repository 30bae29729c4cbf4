"""Predict the probability of each of the ten star values with a multinomial logit on top of the additive effects.

The location of the distribution depends on the movie and user effects, its spread on how many ratings support them,
and the probability of a half star on the user's half-star history. The weights are learned on a 10% holdout of the
user-movie pairs, using features fitted on the remainder, so they account for the features' error on unseen pairs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, inline

from halfstar.functions.arrow import lists_to_matrix
from halfstar.functions.numeric import sql_array, sql_number
from halfstar.functions.scale import MIDDLE_RATING, RATING_VALUES, is_valid_rating
from halfstar.models.movie_user import fit_movie_user
from halfstar.operators.lookup import join_movies_and_users
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.operators.split import flag_stable_candidates
from halfstar.session import run_concurrently
from halfstar.sources.scratch import spill

EFFECT_PENALTY = 3.0
WEIGHT_PENALTY = 1.0
MAX_NEWTON_ITERATIONS = 100
# Probability floor for each star value, as a fraction of the highest probability.
EPSILON = 1e-9

# Features of a user-movie pair. Each has at most a few hundred values, so ratings aggregate to a table of bounded size.
FEATURES = {
    "lean": "round(20 * (b_i + b_u)) / 20",
    "doubt": f"round(4 / (1 + n_i / {EFFECT_PENALTY}D) + 4 / (1 + n_u / {EFFECT_PENALTY}D)) / 4",
    "gives_halves": "double(n_halves > 0)",
    "whole_streak": "double(if(n_halves > 0, 0, least(n_u, 8)))",
}
_HEIGHT = np.array(RATING_VALUES) - MIDDLE_RATING
_IS_HALF = 2 * np.array(RATING_VALUES) % 2
# Each term has one weight and multiplies a feature (1 for an intercept) by a basis vector over the ten star values.
TERMS = (
    *(("1", one_hot) for one_hot in np.eye(len(RATING_VALUES))),
    ("lean", _HEIGHT),
    ("lean", _HEIGHT**2),
    ("doubt", _HEIGHT),
    ("doubt", _HEIGHT**2),
    ("gives_halves", _IS_HALF),
    ("whole_streak", _IS_HALF),
)


@dataclass(frozen=True)
class Traits:
    """Feature lookup tables ``movie_id, n_i, b_i`` and ``user_id, n_u, b_u, n_halves``. Each rated pair counts once."""

    movies: Measured
    users: Measured

    @classmethod
    def of(cls, pairs: DataFrame) -> "Traits":
        """Fit on ``user_id, movie_id, rating, is_half``."""
        model = fit_movie_user(pairs, EFFECT_PENALTY)
        half_star_counts = pairs.groupBy("user_id").agg(
            count_if("is_half").alias("n_halves")
        )
        return cls(
            model.movies,
            checkpoint_and_measure(
                half_star_counts.join(model.users.join_side, "user_id")
            ),
        )

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` columns. Counts and effects default to zero for unseen users and movies."""
        joined = join_movies_and_users(pairs, self.movies, self.users, "left").fillna(
            0, ["n_i", "b_i", "n_u", "b_u", "n_halves"]
        )
        return joined.selectExpr(
            *pairs.columns, *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        )


@dataclass(frozen=True)
class StarModel:
    """A fitted multinomial logit: the user and movie feature tables, and one weight per entry in ``TERMS``."""

    traits: Traits
    weights: np.ndarray

    def probabilities(self, pairs: DataFrame) -> DataFrame:
        """Return ten ``stars, probability`` rows for each ``user_id, movie_id`` row."""
        indices = range(len(RATING_VALUES))

        def build_logit_sql(i: int) -> str:
            terms = zip(self.weights, TERMS, strict=True)
            return " + ".join(
                f"{sql_number(weight * basis[i])} * {feature}"
                for weight, (feature, basis) in terms
                if basis[i]
            )

        df = self.traits.describe(pairs).withColumn(
            "logits", sql_array(map(build_logit_sql, indices))
        )
        df = df.withColumn(
            "odds",
            F.expr(f"transform(logits, it -> exp(it - array_max(logits)) + {EPSILON})"),
        )
        df = df.withColumn("total", F.expr(" + ".join(f"odds[{i}]" for i in indices)))
        structs = (
            f"({stars}D AS stars, odds[{i}] / total AS probability)"
            for i, stars in enumerate(RATING_VALUES)
        )
        return df.select(*pairs.columns, inline(sql_array(structs)))


def fit_logit_weights(inputs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised multinomial logit using Newton's method.

    ``inputs`` has shape (cells, star values, terms) and ``counts`` has shape (cells, star values).
    """

    def compute_log_probs(weights: np.ndarray) -> np.ndarray:
        logits = inputs @ weights
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            WEIGHT_PENALTY * (weights @ weights) / 2
            - (counts * compute_log_probs(weights)).sum()
        )

    weights = np.zeros(inputs.shape[2])
    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = np.exp(compute_log_probs(weights))
        centred = (
            inputs - (probs[:, :, None] * inputs).sum(axis=1, keepdims=True)
        ).reshape(-1, len(weights))
        expected = (counts.sum(axis=1, keepdims=True) * probs).ravel()
        hessian = centred.T * expected @ centred + WEIGHT_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, counts.ravel() @ centred - WEIGHT_PENALTY * weights
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_star_model(ratings: DataFrame, seed: int = 1) -> StarModel:
    """Fit the model on the valid ratings. If there are none, it predicts a uniform distribution."""
    valid_ratings = spill(
        ratings.where(is_valid_rating(col("rating")))
        .select("user_id", "movie_id", "rating")
        .distinct()
    )
    agg_exprs = avg("rating").alias("rating"), F.expr(
        "bool_or(rating % 1 != 0) AS is_half"
    )
    pairs = spill(valid_ratings.groupBy("user_id", "movie_id").agg(*agg_exprs))

    def fit_weights() -> np.ndarray:
        train_features = Traits.of(
            flag_stable_candidates(pairs, seed=seed).where("NOT is_candidate")
        )
        holdout = train_features.describe(
            flag_stable_candidates(valid_ratings, seed=seed).where("is_candidate")
        )
        counts = sql_array(
            f"count_if(rating = {value})" for value in RATING_VALUES
        ).alias("counts")
        features = sql_array(f"double({feature})" for feature, _ in TERMS).alias(
            "traits"
        )
        cells = (
            holdout.groupBy(*FEATURES).agg(counts).select(features, "counts").toArrow()
        )
        inputs = lists_to_matrix(cells["traits"], len(TERMS))[
            :, None
        ] * np.column_stack([basis for _, basis in TERMS])
        return fit_logit_weights(
            inputs, lists_to_matrix(cells["counts"], len(RATING_VALUES))
        )

    return StarModel(
        *run_concurrently(ratings.sparkSession, lambda: Traits.of(pairs), fit_weights)
    )
