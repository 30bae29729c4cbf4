"""Drift between stored and new ratings, measured by the population stability index (PSI)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, lit, when

from halfstar.functions.scale import is_valid_rating
from halfstar.functions.text import genre_pieces
from halfstar.sources.scratch import checkpoint

SIDES = "stored", "new"
# Additive smoothing for every count, which keeps the logarithm finite when an item is missing from one side.
PSEUDO_COUNT = 0.5


def count_feature_values(
    stored: DataFrame, new: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return ``feature, item, n_stored, n_new``: both datasets' counts by rating value, release year and genre.

    Each side is read once and aggregated by movie and rating value before the join with the catalogue.
    """
    stars = (
        when(is_valid_rating(col("rating")), col("rating").cast("string"))
        .otherwise("off_scale")
        .alias("stars")
    )
    stored, new = (
        df.select("movie_id", stars, lit(side).alias("side"))
        for df, side in zip((stored, new), SIDES)
    )
    counts = (count_if(col("side") == side).alias(f"n_{side}") for side in SIDES)
    movie_counts = (
        stored.union(new)
        .groupBy("movie_id", "stars")
        .agg(*counts)
        .join(catalogue, "movie_id", "left")
    )
    items_sql = """concat(
        array(('rating' AS feature, stars AS item), ('year' AS feature, string(release_year) AS item)),
        transform(pieces, piece -> ('genre' AS feature, piece AS item)))"""
    exploded = movie_counts.withColumn("pieces", genre_pieces()).selectExpr(
        "n_stored", "n_new", f"inline({items_sql})"
    )
    return exploded.groupBy("feature", "item").agg(
        *(F.sum(f"n_{side}").alias(f"n_{side}") for side in SIDES)
    )


def compute_stability_index(counts: DataFrame) -> DataFrame:
    """Add each item's smoothed ``stored_share`` and ``new_share``, and its feature's PSI as ``drift``.

    The broadcast tables have only one row per feature.
    """
    counts = checkpoint(counts)
    smoothed = {side: col(f"n_{side}") + PSEUDO_COUNT for side in SIDES}
    totals = counts.groupBy("feature").agg(
        *(F.sum(count).alias(side) for side, count in smoothed.items())
    )
    share_columns = (
        (count / col(side)).alias(f"{side}_share") for side, count in smoothed.items()
    )
    shares = counts.join(broadcast(totals), "feature").select(
        *counts.columns, *share_columns
    )
    drift = expr(
        "sum((new_share - stored_share) * ln(new_share / stored_share)) AS drift"
    )
    return shares.join(broadcast(shares.groupBy("feature").agg(drift)), "feature")
