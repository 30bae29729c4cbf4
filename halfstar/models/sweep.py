"""Hyperparameter sweeps that fit and evaluate many regularisation penalties at once.

A sweep scans the ratings about as often as a single fit. Per-movie counts and totals are reused for every penalty,
user effects are fitted for all penalties in one shuffle, and year and genre effects are derived from aggregates.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, first, isnotnull, lit, row_number

from halfstar.functions.numeric import (
    COMPARISON_DECIMALS,
    round_for_comparison,
    rmse_from_sse,
    sql_array,
    sql_number,
    sse_from_moments,
)
from halfstar.models.four_effects import DEFAULT_PENALTIES, Penalties, fit_on_cells
from halfstar.models.residuals import (
    CELL_SUMS,
    ERROR_SCHEMA,
    SUM_SCHEMA,
    IdPenalties,
    bucket_by_user,
    sum_fold_errors,
    sum_residuals,
)
from halfstar.operators.buckets import UserBuckets
from halfstar.operators.enrich import explode_by_genre
from halfstar.operators.lookup import attach
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.sources.scratch import checkpoint, create_literal_table

# Penalty grids for the two-effect model (0 to 10 in steps of 0.25) and the four-effect model (0 to 20).
MOVIE_USER_GRID = tuple(i / 4 for i in range(41))
FOUR_EFFECT_GRID = tuple(float(penalty) for penalty in range(21))

# An infinite penalty shrinks an effect to zero.
ABLATION_PENALTY = math.inf
# The search stops when no change would lower the RMSE by more than this.
MIN_IMPROVEMENT = 5e-6


class CurvePoint(NamedTuple):
    """The test error at one penalty."""

    lam: float
    n_scored: int
    rmse: float | None


def build_shared_penalty_grid(
    grid: Sequence[float] = MOVIE_USER_GRID,
) -> list[IdPenalties]:
    """Build settings that use the same penalty for the movie and user effects."""
    return [(lam, lam) for lam in grid]


def build_half_fixed_grid(
    fixed_lam: float, grid: Sequence[float] = FOUR_EFFECT_GRID
) -> list[Penalties]:
    """Build settings that vary a shared movie and user penalty, holding year and genre at ``fixed_lam``."""
    return [Penalties(lam, lam, fixed_lam, fixed_lam) for lam in grid]


def _lookup_by_index(index_col: str, values: Iterable[float | int | None]) -> Column:
    """Return the element of ``values`` at the index given by ``index_col``."""
    return sql_array(map(sql_number, values))[col(index_col)]


def _explode_settings(df: DataFrame, settings: Sequence) -> DataFrame:
    return df.selectExpr("*", f"explode(sequence(0, {len(settings) - 1})) AS setting")


def _union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    columns = ["user_id", "movie_id", "rating"]
    return train.selectExpr(*columns, "false AS is_test").union(
        test.selectExpr(*columns, "true")
    )


def _compute_out_of_fold_movie_stats(ratings: DataFrame, n_folds: int) -> Measured:
    """Compute out-of-fold ``counts`` and ``totals`` per movie, and each fold's global training mean in ``means``."""
    folds = range(n_folds)
    movies = ratings.groupBy("movie_id").agg(
        expr("count(*) AS n_ratings"),
        sql_array(f"count_if(fold != {fold})" for fold in folds).alias("counts"),
        sql_array(f"sum(if(fold != {fold}, rating, 0))" for fold in folds).alias(
            "totals"
        ),
    )
    means = sql_array(
        f"try_divide(sum(totals[{fold}]), sum(counts[{fold}]))" for fold in folds
    )
    return checkpoint_and_measure(
        movies, means=means, n_ratings=expr("coalesce(sum(n_ratings), 0)")
    )


def compute_fold_errors(
    ratings: DataFrame, n_folds: int, settings: Sequence[IdPenalties]
) -> DataFrame:
    """Return ``setting, movie_lam, user_lam, n_scored, rmse`` for the two-effect model, pooled over folds.

    Each ``fold`` from 0 to ``n_folds - 1`` is scored by a model fitted on all other ratings. Ratings
    whose user or movie is missing from that training set are skipped.
    """
    spark = ratings.sparkSession
    movies = _compute_out_of_fold_movie_stats(ratings, n_folds)
    means = movies.totals["means"]
    out_of_fold_stats = movies.rows.drop("n_ratings")
    with bucket_by_user(
        ratings.select("user_id", "movie_id", "rating", "fold"),
        movies.totals["n_ratings"],
    ) as buckets:
        sums = checkpoint(
            buckets.apply(
                out_of_fold_stats,
                lambda bucket: sum_fold_errors(bucket, means, settings),
                ERROR_SCHEMA,
            )
        )

    # Add a zero row per setting so that every setting appears in the result even if nothing can be scored.
    zeros = [(0, setting, 0.0) for setting in range(len(settings))]
    terms = create_literal_table(spark, zeros, ERROR_SCHEMA).union(sums)
    movie_lam, user_lam = (
        _lookup_by_index("setting", map(float, penalties))
        for penalties in zip(*settings, strict=True)
    )
    return terms.groupBy("setting").agg(
        movie_lam.alias("movie_lam"),
        user_lam.alias("user_lam"),
        F.sum("n").alias("n_scored"),
        rmse_from_sse(F.sum("error"), F.sum("n")).alias("rmse"),
    )


def compute_movie_user_errors(
    train: DataFrame, test: DataFrame, settings: Sequence[IdPenalties]
) -> DataFrame:
    """Run ``compute_fold_errors`` on a single train/test split."""
    return compute_fold_errors(
        _union_train_test(train, test).withColumn("fold", expr("if(is_test, 0, 1)")),
        1,
        settings,
    )


def movie_user_curve(
    train: DataFrame, test: DataFrame, grid: Sequence[float] = MOVIE_USER_GRID
) -> DataFrame:
    """Return the two-effect model's ``lam, n_scored, rmse`` for each shared penalty."""
    return compute_movie_user_errors(
        train, test, build_shared_penalty_grid(grid)
    ).selectExpr("movie_lam AS lam", "n_scored", "rmse")


def mark_best(curve: DataFrame, *penalty_cols: str) -> DataFrame:
    """Add ``is_best`` to a table with one row per setting: lowest ``rmse``, with ties broken by smallest penalties."""
    rank = row_number().over(
        Window.orderBy(round_for_comparison("rmse").asc_nulls_last(), *penalty_cols)
    )
    return curve.withColumn("is_best", isnotnull("rmse") & (rank == 1))


def _rmse_sort_key(point: Row) -> float:
    return math.inf if point.rmse is None else round(point.rmse, COMPARISON_DECIMALS)


def get_best_point(curve: Iterable[Row]) -> Row:
    """Return the point of a collected curve that ``mark_best`` would flag, or the smallest penalty's if none is scored."""
    return min(curve, key=lambda point: (_rmse_sort_key(point), point.lam))


@dataclass(frozen=True)
class ResidualSums:
    """Train and test residuals after removing movie and user effects, aggregated from ``sum_residuals``.

    There is one cell per release year and genre for each of ``id_penalties``, so year and genre penalties can be
    evaluated without rescanning the ratings. The ``two_effect_settings`` are evaluated in the same pass.
    """

    rows: DataFrame
    id_penalties: Sequence[IdPenalties]
    two_effect_settings: Sequence[IdPenalties]

    def two_effect_curve(self) -> list[CurvePoint]:
        """Return the two-effect model's error for each of its settings, labelled by the movie penalty."""
        sums = dict(
            self.rows.where("part = 'ratings'").select("setting", "sums").collect()
        )
        stats = (
            (lam, *sums.get(i, (0, None))[:2])
            for i, (lam, _) in enumerate(self.two_effect_settings)
        )
        return [
            CurvePoint(lam, int(n), math.sqrt(sse / n) if n else None)
            for lam, n, sse in stats
        ]

    def errors(self, settings: Sequence[Penalties]) -> DataFrame:
        """Return one row per ``setting``, with its four penalties and its error at two grains.

        ``n_scored`` and ``rmse`` count each test rating once, using the mean prediction over its genres.
        ``n_genre_rows`` and ``genre_row_rmse`` score each exploded genre row separately.
        """
        lams = Penalties(
            *(
                _lookup_by_index("setting", map(float, penalties))
                for penalties in zip(*settings, strict=True)
            )
        )
        id_penalty_idx = _lookup_by_index(
            "setting", (self.id_penalties.index(setting[:2]) for setting in settings)
        )
        sum_exprs = (f"sums[{i}] AS {name}" for i, name in enumerate(CELL_SUMS))
        cells = self.rows.where("part = 'cells'").selectExpr(
            "setting AS slot", "release_year", "genre", *sum_exprs
        )
        cells = _explode_settings(cells.where("n_rows > 0"), settings).where(
            col("slot") == id_penalty_idx
        )
        cells = fit_on_cells(cells, ["setting", "release_year"], "y", lams.year)
        cells = checkpoint(fit_on_cells(cells, ["setting", "genre"], "g", lams.genre))

        # A rating's (residual - b_y - mean b_g)^2 is additive over its cells, except for the (mean b_g)^2 term.
        error = expr(
            "shared_squares - 2 * (b_y + b_g) * shared_sum + shared_n * b_y * (b_y + 2 * b_g)"
        )
        row_error = sse_from_moments(
            *map(col, ("n_test", "test_sum", "test_squares")), expr("b_y + b_g")
        )
        cell_terms = cells.select(
            "setting", lit(0), error, col("n_test").cast("bigint"), row_error
        )
        genre_lists = self.rows.where("part = 'lists' AND sums[0] > 0").selectExpr(
            "genre AS genres", "bigint(sums[0]) AS n"
        )
        genre_effects = checkpoint_and_measure(
            cells.groupBy("setting", "genre").agg(first("b_g").alias("b_g"))
        )
        exploded = attach(
            explode_by_genre(_explode_settings(genre_lists, settings)),
            genre_effects,
            ["setting", "genre"],
            match_nulls=True,
        )
        mean_genre_effects = exploded.groupBy("setting", "genres", "n").agg(
            avg("b_g").alias("b_g")
        )

        zeros = [(setting, 0, 0.0, 0, 0.0) for setting in range(len(settings))]
        schema = (
            "setting int, n_test bigint, error double, n_rows bigint, row_error double"
        )
        terms = create_literal_table(cells.sparkSession, zeros, schema).union(
            cell_terms
        )
        terms = terms.union(
            mean_genre_effects.selectExpr("setting", "n", "n * b_g * b_g", "0", "0D")
        )
        return terms.groupBy("setting").agg(
            *(lam.alias(f"{effect}_lam") for effect, lam in lams._asdict().items()),
            F.sum("n_test").alias("n_scored"),
            rmse_from_sse(expr("greatest(sum(error), 0)"), F.sum("n_test")).alias(
                "rmse"
            ),
            F.sum("n_rows").alias("n_genre_rows"),
            rmse_from_sse(F.sum("row_error"), F.sum("n_rows")).alias("genre_row_rmse"),
        )


class FourEffectSweep:
    """Evaluates the four-effect model on one train/test split for any number of penalty settings."""

    def __init__(self, train: DataFrame, test: DataFrame, catalogue: DataFrame):
        ratings = _union_train_test(train, test)
        movie_aggs = (
            "count(*) AS n_ratings",
            "count_if(NOT is_test) AS n_i",
            "sum(if(is_test, 0, rating)) AS total",
        )
        by_movie = ratings.groupBy("movie_id").agg(*map(expr, movie_aggs))
        enriched = by_movie.join(
            catalogue.select("movie_id", "release_year", "genres"), "movie_id", "left"
        )
        global_aggs = {
            "mu": expr("try_divide(sum(total), sum(n_i))"),
            "n": expr("coalesce(sum(n_ratings), 0)"),
        }
        self._ratings = ratings
        self._movies = checkpoint_and_measure(enriched, **global_aggs)

    def _buckets(self) -> UserBuckets:
        return bucket_by_user(self._ratings, self._movies.totals["n"])

    def _sums(
        self,
        buckets: UserBuckets,
        id_penalties: Sequence[IdPenalties],
        two_effect_settings: Sequence[IdPenalties] = (),
    ) -> ResidualSums:
        mu = self._movies.totals["mu"] or 0.0
        movies = self._movies.rows.drop("n_ratings")
        partial_sums = buckets.apply(
            movies,
            lambda bucket: sum_residuals(bucket, mu, two_effect_settings, id_penalties),
            SUM_SCHEMA,
        )
        totals = sql_array(f"sum(get(sums, {i}))" for i in range(len(CELL_SUMS))).alias(
            "sums"
        )
        aggregated = partial_sums.groupBy(
            "part", "setting", "release_year", "genre"
        ).agg(totals)
        return ResidualSums(
            checkpoint(aggregated), list(id_penalties), two_effect_settings
        )

    def _errors(self, buckets: UserBuckets, settings: Sequence[Penalties]) -> DataFrame:
        return self._sums(
            buckets, list(dict.fromkeys(setting[:2] for setting in settings))
        ).errors(settings)

    def residual_sums(
        self,
        id_penalties: Sequence[IdPenalties],
        two_effect_settings: Sequence[IdPenalties] = (),
    ) -> ResidualSums:
        """Fit movie and user effects for each penalty pair, along with the two-effect model, in one pass."""
        with self._buckets() as buckets:
            return self._sums(buckets, id_penalties, two_effect_settings)

    def errors(self, settings: Sequence[Penalties]) -> DataFrame:
        """See ``ResidualSums.errors``."""
        with self._buckets() as buckets:
            return self._errors(buckets, settings)

    def descend(
        self,
        start: Penalties = DEFAULT_PENALTIES,
        grid: Sequence[float] = FOUR_EFFECT_GRID,
    ) -> Row:
        """Run coordinate descent until no single-penalty change lowers the RMSE by more than ``MIN_IMPROVEMENT``.

        Each sweep scores every single-penalty change. The effects barely interact, so the best values of all
        four are first tried together; if that is no better, the search continues from the best point so far.
        Returns the ``errors`` row for the final penalties.
        """
        scores: dict[Penalties, Row] = {}

        def get_candidates(point: Penalties, effect: str) -> list[Penalties]:
            return [point, *(point._replace(**{effect: lam}) for lam in grid)]

        def select_best(points: Iterable[Penalties]) -> Penalties:
            return min(points, key=lambda point: _rmse_sort_key(scores[point]))

        current = start
        with self._buckets() as buckets:
            while True:
                candidates = {
                    effect: get_candidates(current, effect)
                    for effect in Penalties._fields
                }
                if unscored := sorted(
                    {point for points in candidates.values() for point in points}
                    - set(scores)
                ):
                    scores.update(
                        zip(
                            unscored,
                            sorted(self._errors(buckets, unscored).collect()),
                            strict=True,
                        )
                    )
                if (
                    scores[current].rmse is None
                    or scores[current].rmse - scores[select_best(scores)].rmse
                    <= MIN_IMPROVEMENT
                ):
                    return scores[current]
                combined = Penalties(
                    *(
                        getattr(select_best(points), effect)
                        for effect, points in candidates.items()
                    )
                )
                current = select_best(scores) if combined in scores else combined
