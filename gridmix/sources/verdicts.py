"""HTTP status and validation verdict helpers shared by all sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HTTP_OK = 200
OK = "ok"


def was_downloaded() -> Column:
    """Check whether ``http_status`` is 200. A null status, as after a timeout, is a failure."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows whose ``verdict`` is ``ok``."""
    return validated.filter(F.col("verdict") == OK)


def refused(validated: DataFrame) -> DataFrame:
    """Return the rejected rows, which have a ``verdict`` other than ``ok``."""
    return validated.filter(F.col("verdict") != OK)


def clear_accepted_bodies(validated: DataFrame) -> DataFrame:
    """Null out the already parsed ``body`` of accepted rows before materialising them for reuse."""
    return validated.withColumn("body", F.when(F.col("verdict") != OK, F.col("body")))


def null_if_rejected(value: Column) -> Column:
    """Return ``value`` for accepted rows and null for rejected rows."""
    return F.when(F.col("verdict") == OK, value)
