"""Compute histograms as DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from halfstar.functions.numeric import round_for_comparison
from halfstar.sources.scratch import checkpoint

# A series whose range is below this is treated as constant and gets a single bin.
FLAT_RANGE = 1e-9


def histogram(
    values: DataFrame, n_bins: Mapping[str, int], flat_edge: float | None = None
) -> DataFrame:
    """Bin the column ``x`` of each ``series`` into ``series, bin_no, lower_edge, upper_edge, n_items``.

    Bins are right-closed and centred on multiples of their width, which is the series' range
    divided by one less than its ``n_bins``. Empty bins between non-empty ones are included. A constant
    series has only bin 0, with both edges at ``flat_edge`` if given, or else at the series' value.
    """
    values = checkpoint(values.where(col("series").isin(*n_bins)).select("series", "x"))
    value_range = F.max("x") - F.min("x")
    width = col("width")
    bin_no = col("bin_no")
    bin_count = map_from_arrays(lit(list(n_bins)), lit(list(n_bins.values())))[
        col("series")
    ]
    extents = values.groupBy("series").agg(
        F.min("x").alias("lowest"),
        F.max("x").alias("highest"),
        when(value_range >= FLAT_RANGE, value_range / (bin_count - 1)).alias("width"),
    )

    def get_bin_no(col_name: str):
        first_bin = floor(round_for_comparison(col("lowest") / width) + 0.5)
        return coalesce(
            greatest(
                ceil(round_for_comparison(col(col_name) / width) - 0.5), first_bin
            ),
            lit(0),
        )

    def get_bin_edge(offset: float):
        return coalesce((bin_no + offset) * width, lit(flat_edge), "lowest")

    # Both broadcast tables are bounded by the number of series and bins that the caller requests.
    binned = (
        values.join(broadcast(extents), "series")
        .groupBy("series", get_bin_no("x").alias("bin_no"))
        .count()
    )
    all_bins = extents.withColumn(
        "bin_no", explode(sequence(get_bin_no("lowest"), get_bin_no("highest")))
    )
    return all_bins.join(broadcast(binned), ["series", "bin_no"], "left").select(
        "series",
        "bin_no",
        get_bin_edge(-0.5).alias("lower_edge"),
        get_bin_edge(0.5).alias("upper_edge"),
        coalesce("count", lit(0)).alias("n_items"),
    )
