"""Pipeline stages that MLlib can save and load without this package."""

from pyspark.ml.feature import SQLTransformer


def build_add_columns_stage(**columns: str) -> SQLTransformer:
    """Build a stage that adds columns defined by SQL expressions."""
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
