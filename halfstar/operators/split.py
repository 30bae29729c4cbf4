"""Reproducible train/holdout splits."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    try_element_at,
)

from halfstar.functions.hashing import pair_digest, pair_hash, uniform_draw
from halfstar.operators.lookup import join_movies_and_users
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.operators.partitioning import ensure_min_parallelism
from halfstar.operators.quantiles import (
    OrderStatistic,
    exact_quantiles,
    order_statistics,
    to_single_series,
)
from halfstar.operators.ranking import running_sum, with_running_aggregates
from halfstar.session import get_shuffle_partitions, run_concurrently
from halfstar.sources.scratch import spill

# Default split: sample 10% of the rows with seed 1, stratified by rating quartile.
HOLDOUT_SHARE = 0.1
SPLIT_SEED = 1
STRATUM_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Length of the digest prefix, which is enough to order nearly all rows. The remaining digits only break ties.
DRAW_DIGITS = 12
COPIES_PER_CHUNK = 100_000


def _stratum(ratings: DataFrame) -> Column:
    """Return the 1-based index of each rating's right-closed bin between the distinct quartile boundaries."""
    quantiles = exact_quantiles(
        to_single_series(ratings, "rating"), STRATUM_QUANTILES
    ).get(0, [])
    inner_edges = sorted(set(quantiles))[1:-1]
    return sum(((col("rating") > edge).cast("int") for edge in inner_edges), lit(1))


def _lookup_by_stratum(mapping: dict[int, int]) -> Column:
    """Look up each row's stratum in ``mapping``, returning null if it is missing."""
    keys = lit(list(mapping)).cast("array<int>")
    values = lit(list(mapping.values())).cast("array<bigint>")
    return try_element_at(map_from_arrays(keys, values), "stratum")


def _break_cutoff_ties(
    tied: DataFrame, cutoffs: dict[int, OrderStatistic], seed: int
) -> DataFrame:
    """Flag candidates among the rows whose hash equals the cutoff, when only some of them fit in the sample.

    There are usually few such rows, but a user-movie pair can have any number of ratings. Duplicates
    are therefore counted, ranked as a single row and then exploded again in chunks.
    """
    cutoff_ranks, n_tied = {}, 0
    for stratum, cutoff in sorted(cutoffs.items()):
        cutoff_ranks[stratum] = n_tied + cutoff.rank - cutoff.n_below
        n_tied += cutoff.n_equal

    counts = (
        tied.groupBy(*tied.columns)
        .agg(count("*").alias("copies"))
        .withColumn("digest", pair_digest(seed))
    )
    ranked = with_running_aggregates(
        counts, ["stratum", "digest", "rating", "rated_at"], last=running_sum("copies")
    )
    chunks = ranked.selectExpr(
        "*", f"explode(sequence(last - copies + 1, last, {COPIES_PER_CHUNK})) AS first"
    )
    chunks = chunks.repartition(
        min(1 + n_tied // COPIES_PER_CHUNK, get_shuffle_partitions(tied.sparkSession)),
        "first",
    )
    exploded = chunks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {COPIES_PER_CHUNK - 1}, last))) AS place",
    )
    return exploded.select(
        *tied.columns,
        (col("place") <= _lookup_by_stratum(cutoff_ranks)).alias("is_candidate"),
    )


def _flag_lowest_draws(drawn: DataFrame, share: float, seed: int) -> DataFrame:
    hashes = drawn.selectExpr("stratum AS series", "draw AS value")
    ranked = order_statistics(hashes, lambda n: [math.ceil(n * Fraction(str(share)))])
    cutoffs = {stratum: statistics[0] for stratum, (_, statistics) in ranked.items()}
    tied_cutoffs = {
        stratum: cutoff
        for stratum, cutoff in cutoffs.items()
        if cutoff.rank < cutoff.n_up_to
    }

    cutoff_hash = _lookup_by_stratum(
        {stratum: cutoff.value for stratum, cutoff in cutoffs.items()}
    )
    flagged = drawn.withColumn("is_candidate", col("draw") <= cutoff_hash)
    if tied_cutoffs:
        is_tied = col("stratum").isin(*tied_cutoffs) & (col("draw") == cutoff_hash)
        flagged = flagged.where(~is_tied).union(
            spill(_break_cutoff_ties(drawn.where(is_tied), tied_cutoffs, seed))
        )
    return flagged.drop("draw")


def flag_candidates_by_seed(
    ratings: DataFrame, seeds: Sequence[int], share: float = HOLDOUT_SHARE
) -> dict[int, DataFrame]:
    """Compute ``flag_stratified_candidates`` per seed, sharing the quartile boundaries and one copy of the ratings.

    The materialised copy stores each seed's hash, so repeated scans of a split do not recompute the digest.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    hash_cols = {
        f"draw{index}": pair_hash(seed, DRAW_DIGITS) for index, seed in enumerate(seeds)
    }
    hashed = spill(
        ensure_min_parallelism(ratings).withColumns(
            {"stratum": _stratum(ratings), **hash_cols}
        )
    )
    views = (
        hashed.select(*ratings.columns, "stratum", col(name).alias("draw"))
        for name in hash_cols
    )
    jobs = (
        partial(_flag_lowest_draws, view, share, seed)
        for view, seed in zip(views, seeds, strict=True)
    )
    return dict(zip(seeds, run_concurrently(ratings.sparkSession, *jobs), strict=True))


def flag_stratified_candidates(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``stratum``, the rating's quartile bin, and flag exactly ``ceil(share * n)`` of each stratum's ``n`` rows.

    ``is_candidate`` is true for the first rows ordered by the seeded user-movie digest, then rating,
    then timestamp. To avoid a global sort, the cutoff digest is found from bucket counts and each
    row is compared with it.
    """
    return flag_candidates_by_seed(ratings, [seed], share)[seed]


def flag_stable_candidates(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Flag about ``share`` of the user-movie pairs as ``is_candidate``. Adding data never changes existing flags."""
    return ratings.withColumn(
        "is_candidate", uniform_draw(seed, "user_id", "movie_id") < share
    )


def flag_cold_start(flagged: DataFrame) -> DataFrame:
    """Return the candidates with ``cold_movie`` and ``cold_user``, true if no non-candidate row has that id.

    To keep the joins small, only candidates are joined, and only to the few ids whose rows are all candidates.
    """
    candidates = flagged.where("is_candidate")

    def find_cold_ids(entity: str) -> Measured:
        ids = flagged.groupBy(f"{entity}_id").agg(
            bool_and("is_candidate").alias(f"cold_{entity}")
        )
        return checkpoint_and_measure(ids.where(f"cold_{entity}"))

    movies, users = run_concurrently(
        flagged.sparkSession,
        lambda: find_cold_ids("movie"),
        lambda: find_cold_ids("user"),
    )
    flags = (isnotnull(name).alias(name) for name in ("cold_movie", "cold_user"))
    return (
        join_movies_and_users(candidates, movies, users, "left")
        .select(*flagged.columns, *flags)
        .drop("is_candidate")
    )


def assign_subsets(flagged: DataFrame) -> DataFrame:
    """Replace ``is_candidate`` with ``subset``, ensuring every holdout user and movie appears in the training set.

    A candidate is ``holdout`` if its user and its movie each occur among the non-candidates; all
    other rows are ``train``.
    """
    non_candidates = flagged.where("NOT is_candidate").drop("is_candidate")
    subset = expr("if(cold_movie OR cold_user, 'train', 'holdout') AS subset")
    return non_candidates.withColumn("subset", lit("train")).union(
        spill(flag_cold_start(flagged).select(*non_candidates.columns, subset))
    )


def split_ratings(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``subset`` for a stratified train/holdout split. Ratings of cold-start users and movies stay in ``train``."""
    return assign_subsets(
        flag_stratified_candidates(ratings, share, seed).drop("stratum")
    )


def get_train_rows(rows: DataFrame) -> DataFrame:
    """Return the training rows and drop the ``subset`` column."""
    return rows.where(col("subset") == "train").drop("subset")


def get_holdout_rows(rows: DataFrame) -> DataFrame:
    """Return the holdout rows and drop the ``subset`` column."""
    return rows.where(col("subset") == "holdout").drop("subset")
