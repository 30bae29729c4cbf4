"""Jobs that tune regularisation penalties and assess the reliability of validation scores."""

import math
from fractions import Fraction
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.functions.hashing import pair_fold
from halfstar.models.four_effects import DEFAULT_PENALTIES, Penalties
from halfstar.models.movie_user import fit_movie_user
from halfstar.models.sweep import (
    FOUR_EFFECT_GRID,
    ABLATION_PENALTY,
    FourEffectSweep,
    get_best_point,
    compute_fold_errors,
    build_half_fixed_grid,
    mark_best,
    movie_user_curve,
    compute_movie_user_errors,
    build_shared_penalty_grid,
)
from halfstar.operators.partitioning import ensure_min_parallelism
from halfstar.operators.quantiles import (
    OrderStatistic,
    order_statistics,
    to_single_series,
)
from halfstar.operators.split import (
    assign_subsets,
    flag_candidates_by_seed,
    get_holdout_rows,
    flag_stratified_candidates,
    get_train_rows,
)
from halfstar.session import run_concurrently
from halfstar.sources.scratch import create_literal_table, spill
from halfstar.sources.tables import read_catalogue, read_ratings, read_validation

SEPARATE_GRID = tuple(float(penalty) for penalty in range(11))
N_FOLDS = 5
STABILITY_SEEDS = (1, 2, 3, 4, 5)
# Each backtest trains up to one of these rating timestamp percentiles and tests up to the next.
BACKTEST_PERCENTS = (60, 70, 80, 90, 100)


def _curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_user_curve(
        read_ratings(spark, data_dir), read_validation(spark, data_dir)
    )


def _build_sweep(spark: SparkSession, data_dir: str) -> FourEffectSweep:
    train = read_ratings(spark, data_dir)
    test = read_validation(spark, data_dir)
    return FourEffectSweep(train, test, read_catalogue(spark, data_dir))


def sweep_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-effect model's validation error for 41 penalties and flag the best."""
    return mark_best(_curve(spark, data_dir), "lam")


def sweep_separate_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a grid of independent movie and user penalties for the lowest validation error."""
    penalty_grid = list(product(SEPARATE_GRID, repeat=2))
    errors = compute_movie_user_errors(
        read_ratings(spark, data_dir), read_validation(spark, data_dir), penalty_grid
    )
    return mark_best(errors.drop("setting"), "movie_lam", "user_lam")


def sweep_all_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-effect model's validation error for 21 movie and user penalties and flag the best.

    Year and genre penalties are fixed at the two-effect model's best value. Each genre row is scored separately.
    """
    residual_sums = _build_sweep(spark, data_dir).residual_sums(
        build_shared_penalty_grid(FOUR_EFFECT_GRID), build_shared_penalty_grid()
    )
    fixed_penalty = get_best_point(residual_sums.two_effect_curve()).lam
    curve = residual_sums.errors(build_half_fixed_grid(fixed_penalty)).selectExpr(
        "movie_lam AS lam",
        "year_lam AS fixed_lam",
        "n_genre_rows AS n_scored",
        "genre_row_rmse AS rmse",
    )
    return mark_best(curve, "lam")


def sweep_shared_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the four-effect model as it is deployed: one penalty for all effects, one prediction per rating."""
    errors = _build_sweep(spark, data_dir).errors(
        [Penalties.shared(penalty) for penalty in FOUR_EFFECT_GRID]
    )
    return mark_best(errors.selectExpr("movie_lam AS lam", "n_scored", "rmse"), "lam")


def tune_four_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune one penalty per effect by coordinate descent until no single change improves the validation error."""
    best = _build_sweep(spark, data_dir).descend()
    penalties = [int(best[f"{effect}_lam"]) for effect in Penalties._fields]
    schema = "movie_lam int, user_lam int, year_lam int, genre_lam int, n_scored bigint, rmse double"
    return create_literal_table(spark, [(*penalties, best.n_scored, best.rmse)], schema)


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contribution of each of the four effects by refitting the model without it."""
    variants = {"none": DEFAULT_PENALTIES} | {
        effect: Penalties(**{effect: ABLATION_PENALTY}) for effect in Penalties._fields
    }
    errors = _build_sweep(spark, data_dir).errors(list(variants.values()))
    return errors.select(
        lit(list(variants))[col("setting")].alias("left_out"), "n_scored", "rmse"
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two-effect model's penalty by five-fold cross-validation on the training set only."""
    ratings = ensure_min_parallelism(read_ratings(spark, data_dir).drop("rated_at"))
    ratings_with_fold = spill(ratings.withColumn("fold", pair_fold(N_FOLDS)))
    errors = compute_fold_errors(
        ratings_with_fold, N_FOLDS, build_shared_penalty_grid()
    )
    return mark_best(errors.selectExpr("movie_lam AS lam", "n_scored", "rmse"), "lam")


def nested_penalty_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tuning on an inner split with tuning on the validation set, which biases the score optimistically."""

    def tune_inner_penalty() -> float:
        flagged = flag_stratified_candidates(read_ratings(spark, data_dir))
        curve = movie_user_curve(
            flagged.where("NOT is_candidate"), flagged.where("is_candidate")
        )
        return get_best_point(curve.collect()).lam

    inner_penalty, curve = run_concurrently(
        spark, tune_inner_penalty, lambda: _curve(spark, data_dir).collect()
    )
    results = [
        ("inner", *next(point for point in curve if point.lam == inner_penalty)),
        ("validation", *get_best_point(curve)),
    ]
    return create_literal_table(
        spark, results, "tuned_on string, lam double, n_scored bigint, rmse double"
    )


def split_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit and score with five seeds to measure the holdout error's sensitivity to the split."""

    def evaluate_seed(seed: int, flagged: DataFrame) -> tuple:
        split = assign_subsets(flagged.drop("stratum"))
        model = fit_movie_user(get_train_rows(split))
        mean_only_score, _, two_effect_score = sorted(
            model.scores(get_holdout_rows(split)).collect()
        )
        return (
            seed,
            model.n_ratings,
            two_effect_score.n_scored,
            mean_only_score.rmse,
            two_effect_score.rmse,
        )

    flagged_by_seed = flag_candidates_by_seed(
        read_ratings(spark, data_dir), STABILITY_SEEDS
    )
    results = run_concurrently(
        spark,
        *(
            partial(evaluate_seed, *seed_split)
            for seed_split in flagged_by_seed.items()
        ),
    )
    schema = "split_seed int, n_train bigint, n_holdout bigint, mean_only_rmse double, rmse double"
    return create_literal_table(spark, results, schema)


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two-effect model over four expanding training windows, testing each on the next period."""
    ratings = read_ratings(spark, data_dir)
    rated_at = col("rated_at")

    def compute_cutoff_ranks(n: int) -> list[int]:
        return [math.ceil(Fraction(n * percent, 100)) for percent in BACKTEST_PERCENTS]

    def evaluate_period(
        percent: int, cutoff: OrderStatistic, test_end: OrderStatistic
    ) -> tuple:
        model = fit_movie_user(ratings.where(rated_at <= cutoff.value))
        *_, score = sorted(
            model.scores(
                ratings.where((rated_at > cutoff.value) & (rated_at <= test_end.value))
            ).collect()
        )
        return (
            percent,
            cutoff.value,
            cutoff.n_up_to,
            test_end.n_up_to - cutoff.n_up_to,
            score.n_scored,
            score.rmse,
        )

    timestamp_stats = order_statistics(
        to_single_series(ratings, "rated_at"), compute_cutoff_ranks
    )
    cutoffs = timestamp_stats[0].statistics if timestamp_stats else []
    periods = zip(BACKTEST_PERCENTS, cutoffs, cutoffs[1:], strict=False)
    results = run_concurrently(
        spark, *(partial(evaluate_period, *period) for period in periods)
    )
    schema = "train_percent int, cutoff bigint, n_train bigint, n_test bigint, n_scored bigint, rmse double"
    return create_literal_table(spark, results, schema)
