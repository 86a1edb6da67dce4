"""Helpers for building small document DataFrames. All texts are synthetic."""

import random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.storage.workspace import stored
from tests.builders import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "text_hash kept key node size rows row ids score mine fingerprint host a.b".split()
)


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(count)
    ]


def prose(seed: object, word_count: int = 60) -> str:
    return " ".join(words(seed, word_count))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential doc_ids starting at 0."""
    return create_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    )


# Covers nulls in each column; empty, blank and very long texts; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \n\t", "web"),
    (4, prose("long", 30_000), "books"),
    (5, prose("twice"), "web"),
    (5, prose("twice"), "web"),
    (6, prose("first of an id"), "web"),
    (6, "Ünïcödé \U0001f600 <|endoftext|> \x00 end", "books"),
    (None, prose("no id"), None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("kind"), F.lit("made up"))}
    )


def make_edge_case_documents(
    spark: SparkSession, extra_rows: list[tuple] = ()
) -> DataFrame:
    return with_conflicting_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, [*EDGE_CASE_ROWS, *extra_rows])
    )


def run_sql_on_documents(sql: str, docs: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(sql).to_arrow_table()


def track_intermediate_row_counts(module, monkeypatch) -> dict[str, int]:
    """Patch `module.stored` to record each intermediate result's row count, keyed by purpose."""
    row_counts = {}

    def store_and_count(df: DataFrame, purpose: str) -> DataFrame:
        stored_df = stored(df, purpose)
        row_counts[purpose] = stored_df.count()
        return stored_df

    monkeypatch.setattr(module, "stored", store_and_count)
    return row_counts
