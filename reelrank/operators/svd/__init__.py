"""Truncated singular value decomposition of the rating matrix, mean-centred per user.

Ratings are partitioned once by user into *strips*, and movie vectors are partitioned by movie into *slices*. Each
block Lanczos pass sends every movie's low-dimensional vector to the strips containing that movie and sums the results.
Ratings are never reshuffled, and at any scale the driver collects only square matrices of the basis width.

MLlib's ``RowMatrix.computeSVD`` needs one pass per vector and always holds the movie factors in a single process.
"""

import numpy as np
from pyspark.sql import DataFrame

from reelrank.operators.matrix import DEFAULT_SEED
from reelrank.sources.scratch import release_checkpoint

DEFAULT_RANK = 10
