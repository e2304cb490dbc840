"""Persistence for a factor model, whose user and movie vector tables must stay consistent with each other."""

import uuid

from pyspark.sql import DataFrame

from reelrank import tables
from reelrank.sources.warehouse import Warehouse
from reelrank.tables import Table

_MODEL_MARKER_KEY = "model"
_VECTOR_TABLES = (tables.USER_VECTOR, tables.MOVIE_VECTOR)


class ModelMismatchError(RuntimeError):
    """The stored user vectors and movie vectors come from different models."""


def store_vectors(
    warehouse: Warehouse, users: DataFrame, movies: DataFrame
) -> dict[Table, DataFrame]:
    """Overwrite UserVector and then MovieVector, tagging both with the same model id.

    Movie vectors are written last because retraining warm-starts from them, so an interrupted run leaves them intact.
    """
    markers = {_MODEL_MARKER_KEY: uuid.uuid4().hex}
    return {
        table: warehouse.replace(table, df, markers)
        for table, df in zip(_VECTOR_TABLES, (users, movies), strict=True)
    }


def require_matching_models(warehouse: Warehouse) -> None:
    """Raise ``ModelMismatchError`` if the two vector tables have different model ids, e.g. after a partial write."""
    if (
        len(
            {
                warehouse.version(table).marks.get(_MODEL_MARKER_KEY)
                for table in _VECTOR_TABLES
            }
        )
        > 1
    ):
        raise ModelMismatchError(
            f"{warehouse.root} holds halves of two models; let the job that stores them finish"
        )
