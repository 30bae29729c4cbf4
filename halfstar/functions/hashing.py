"""Seeded pseudo-random draws that depend only on a row's user and movie.

Row order, partitioning and task retries cannot change them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, pmod, substring, xxhash64


def pair_digest(seed: int) -> Column:
    """The hexadecimal MD5 of ``seed:user_id:movie_id``, which any other tool can reproduce."""
    return md5(concat_ws(":", lit(seed), "user_id", "movie_id"))


def pair_hash(seed: int, n_digits: int) -> Column:
    """The first ``n_digits`` (at most 15) hexadecimal digits of the pair's digest as a bigint."""
    return conv(substring(pair_digest(seed), 1, n_digits), 16, 10).cast("bigint")


def pair_fold(n_folds: int, seed: int = 1) -> Column:
    """The pair's cross-validation fold, from 0 to ``n_folds - 1``."""
    return (pair_hash(seed, 8) % n_folds).cast("int")


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """A number between 0 and 1 that is fixed by the seed and the columns."""
    return xxhash64(lit(seed), *columns) / float(2**64) + 0.5


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """A bucket from 0 to ``n_buckets - 1`` that is fixed by the columns."""
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")
