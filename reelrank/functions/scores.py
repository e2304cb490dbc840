"""Vector arithmetic and fixed-precision score comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, col, expr, lit, ln, rint, sqrt

# Compare scores to nine decimal places, so that floating-point summation order cannot change a ranking.
SCORE_SCALE = 1e9


def quantize_score(score: Column | str) -> Column:
    """Scale the score by ``SCORE_SCALE`` and round it to a whole number, for sorting and threshold checks."""
    return rint(_to_column(score) * SCORE_SCALE)


def round_score(score: Column | str) -> Column:
    """Round the score to the precision used for ranking."""
    return quantize_score(score) / SCORE_SCALE


def exceeds_threshold(score: Column | str, threshold: float) -> Column:
    """Check that the score is strictly greater than ``threshold`` at ranking precision."""
    return quantize_score(score) > round(threshold * SCORE_SCALE)


def dot_product(left: str, right: str, expected_length: int) -> Column:
    """Compute the dot product of two arrays in double precision, or null if either array is null.

    The sum is unrolled for arrays of ``expected_length`` so that Spark can use code generation. Other lengths
    fall back to higher-order functions, which are interpreted.
    """
    unrolled_sql = " + ".join(
        f"double(get({left}, {i})) * get({right}, {i})" for i in range(expected_length)
    )
    fallback_sql = f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"
    return expr(f"if(size({left}) = {expected_length}, {unrolled_sql}, {fallback_sql})")


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean norm of an array."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def inverse_document_frequency(
    num_docs: Column | int, doc_freq: Column | str
) -> Column:
    """Compute the smoothed IDF. A term that appears in every document has weight 0."""
    return ln((lit(num_docs) + 1) / (_to_column(doc_freq) + 1))


def rmse(actual: str, predicted: Column | str) -> Column:
    """Aggregate to the root mean squared error, ignoring rows with a null prediction."""
    return sqrt(avg(F.pow(col(actual) - _to_column(predicted), 2)))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
