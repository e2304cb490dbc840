"""Rating counts over a seven-day sliding window, and the top movies in each window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    unix_date,
)

from reelrank.functions.calendar import utc_day
from reelrank.operators.ranking import order_by_count_desc, top_k
from reelrank.sources.scratch import materialize

WINDOW_DAYS = 7
TRENDING_LENGTH = 10


def compute_packed_window_counts(ratings: DataFrame) -> DataFrame:
    """Return, per movie and ``week``, the ``counts`` of the windows starting on each of its days. Supports streaming.

    A rating falls into seven windows, but those start in at most two weeks. Packing the counts by week
    means each rating updates two rows of streaming state instead of seven.
    """
    day = utc_day("ts")
    week_start = date_sub(day, pmod(unix_date(day), lit(WINDOW_DAYS)))
    weeks = explode(array(week_start, date_sub(week_start, WINDOW_DAYS)))
    ratings_by_week = ratings.select("movie_id", day.alias("day"), weeks.alias("week"))
    day_offset = datediff("day", "week")
    counts = [
        count_if(day_offset.between(start, start + WINDOW_DAYS - 1))
        for start in range(WINDOW_DAYS)
    ]
    return ratings_by_week.groupBy("movie_id", "week").agg(
        array(*counts).alias("counts")
    )


def unpack_window_counts(packed_counts: DataFrame) -> DataFrame:
    """Explode packed counts into one row per ``window_start`` and movie, dropping zero counts."""
    windows = packed_counts.select(
        "movie_id", "week", posexplode("counts").alias("start", "count")
    ).filter("count > 0")
    return windows.select(
        date_add("week", col("start")).alias("window_start"), "movie_id", "count"
    )


def update_top_movies(
    current_top: DataFrame, updated_counts: DataFrame, k: int = TRENDING_LENGTH
) -> DataFrame:
    """Return each window's ``k`` most-rated movies after applying ``updated_counts``.

    Counts never decrease, so the new top ``k`` is drawn from the current top ``k`` and the top ``k`` updated rows.
    """
    candidates = current_top.unionByName(
        top_k(
            _filter_top_k_candidates(updated_counts, k),
            ["window_start"],
            order_by_count_desc(),
            k,
        )
    )
    latest_counts = candidates.groupBy("window_start", "movie_id").agg(
        F.max("count").alias("count")
    )
    return top_k(latest_counts, ["window_start"], order_by_count_desc(), k)


def _filter_top_k_candidates(counts: DataFrame, k: int) -> DataFrame:
    """Keep each window's top ``k`` rows by count, including ties. A histogram finds them, so only they need sorting."""
    histogram = counts.groupBy("window_start", "count").agg(count("*").alias("movies"))
    num_higher = F.sum("movies").over(
        Window.partitionBy("window_start").orderBy(desc("count"))
    ) - col("movies")
    top_bins = histogram.withColumn("ahead", num_higher).filter(col("ahead") < k)
    thresholds = materialize(
        top_bins.groupBy("window_start").agg(F.min("count").alias("bar"))
    )
    return (
        counts.join(thresholds, "window_start")
        .filter(col("count") >= col("bar"))
        .drop("bar")
    )
