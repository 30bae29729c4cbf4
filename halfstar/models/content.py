"""Content-based cold-start estimates for unrated movies, learned from the genres and decades of rated movies."""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    sort_array,
    transform,
)

from halfstar.functions.text import genre_names
from halfstar.models.movie_user import DEFAULT_PENALTY
from halfstar.sources.scratch import checkpoint

MAX_FEATURES = 2**31 - 1


def _feature_names() -> Column:
    genres = transform(
        sort_array(genre_names()), lambda name: concat(lit("genre:"), name)
    )
    decade = concat(lit("decade:"), floor(col("release_year") / 10).cast("string"))
    return concat(array_compact(array(lit("constant"), decade)), genres)


def predict_cold_start_effects(
    catalogue: DataFrame, effects: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return ``movie_id, expected_effect`` for the catalogue movies that have no ``b_i`` in ``effects``.

    Fits a ridge regression on binary features. Movies with identical features are aggregated into one
    weighted example. The penalty is added as one extra example per feature, with label 0, which
    keeps it independent of how MLlib scales features and labels.
    """
    movies = catalogue.select("movie_id", _feature_names().alias("names"))
    examples = movies.join(effects, "movie_id").groupBy("names")
    examples = examples.agg(
        avg("b_i").alias("label"), count("*").cast("double").alias("weight")
    )
    vocab = examples.select(explode("names").alias("name")).union(
        catalogue.sparkSession.sql("SELECT 'constant'")
    )
    priors = vocab.distinct().select(array("name"), lit(0.0), lit(float(penalty)))
    examples = checkpoint(examples.union(priors))

    encoder = CountVectorizer(
        inputCol="names", outputCol="features", vocabSize=MAX_FEATURES
    ).fit(examples)
    regression = LinearRegression(
        weightCol="weight",
        predictionCol="expected_effect",
        fitIntercept=False,
        maxIter=1000,
        tol=1e-12,
    ).fit(encoder.transform(examples))
    unrated = movies.join(effects, "movie_id", "left_anti")
    return regression.transform(encoder.transform(unrated)).select(
        "movie_id", "expected_effect"
    )
