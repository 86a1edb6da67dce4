"""Normalized keys for matching manually entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and no-break space.
_PADDING_CHARS = " \u00a0"


def name_key(name: Column | str) -> Column:
    """Trim and lowercase a name, returning null if the result is empty. Accents are preserved."""
    return F.nullif(F.lower(F.btrim(name, F.lit(_PADDING_CHARS))), F.lit(""))
