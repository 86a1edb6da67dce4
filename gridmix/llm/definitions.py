"""Reference DuckDB queries that define the expected output of jobs expressible in SQL."""

from pathlib import Path


def load_sql_definition(job_name: str) -> str:
    """Read a job's reference query from the ``sql`` directory."""
    return (Path(__file__).parent / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
