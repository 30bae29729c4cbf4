"""A linear blend of the additive baseline and the factor model, with weights fitted on held-out ratings."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from halfstar.functions.scale import clamp_to_scale
from halfstar.models.factors import (
    DEFAULT_SETTINGS,
    FactorModel,
    FactorSettings,
    fit_factors,
)
from halfstar.models.movie_user import MovieUserModel, fit_movie_user
from halfstar.operators.split import flag_stable_candidates
from halfstar.session import run_concurrently

COMPONENTS = ("baseline", "taste")
# Strength of the equal-weights prior, which matters only for a very small holdout set.
PRIOR_STRENGTH = 5.0
# The refit on the full data warm-starts from the initial fit's factors, so it needs few iterations.
N_REFIT_ITERATIONS = 1


@dataclass(frozen=True)
class BlendedModel:
    """The additive and factor models, with blend weights for their deviations from the mean rating."""

    additive: MovieUserModel
    factors: FactorModel
    weights: tuple[float, ...] = (0.5, 0.5)

    def _with_components(self, pairs: DataFrame) -> DataFrame:
        df = self.additive.with_baseline(self.factors.with_estimate(pairs, "taste"))
        return df.withColumns(
            {
                name: clamp_to_scale(coalesce(name, lit(self.factors.mu)))
                for name in COMPONENTS
            }
        )

    def best_weights(self, held_out: DataFrame) -> tuple[float, ...]:
        """Fit least-squares blend weights on held-out ratings, regularised towards the current weights."""
        deviations = [col(name) - self.factors.mu for name in (*COMPONENTS, "rating")]
        products = (
            F.sum(left * right) for left in deviations[:-1] for right in deviations
        )
        sums = np.array(
            [
                total or 0.0
                for total in self._with_components(held_out).agg(*products).first()
            ]
        )
        equations = sums.reshape(len(COMPONENTS), -1)
        lhs = equations[:, :-1] + PRIOR_STRENGTH * np.eye(len(COMPONENTS))
        return tuple(
            np.linalg.solve(
                lhs, equations[:, -1] + PRIOR_STRENGTH * np.array(self.weights)
            ).tolist()
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the additive ``baseline`` and the blended ``prediction``, both clamped to the rating scale."""
        mu = self.factors.mu
        blend = mu + sum(
            weight * (col(name) - mu)
            for name, weight in zip(COMPONENTS, self.weights, strict=True)
        )
        prediction = clamp_to_scale(blend).alias("prediction")
        return self._with_components(pairs).select(
            *pairs.columns, "baseline", prediction
        )


def fit_blend(
    ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> BlendedModel:
    """Fit both models on 90% of the pairs and the blend weights on the rest, then refit the models on all ratings."""

    def fit_models(
        train: DataFrame, config: FactorSettings, warm_start: FactorModel | None = None
    ) -> list:
        spark = train.sparkSession
        return run_concurrently(
            spark,
            lambda: fit_movie_user(train),
            lambda: fit_factors(train, config, warm_start),
        )

    flagged = flag_stable_candidates(ratings, seed=settings.seed)
    initial_model = BlendedModel(
        *fit_models(flagged.where("NOT is_candidate"), settings)
    )
    weights = initial_model.best_weights(flagged.where("is_candidate"))
    refit_settings = settings._replace(n_iterations=N_REFIT_ITERATIONS)
    return BlendedModel(
        *fit_models(ratings, refit_settings, initial_model.factors), weights
    )
