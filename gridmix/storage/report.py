"""Reports of the input that a job rejected or quarantined."""

import logging

from pyspark.sql import DataFrame

from gridmix.storage.workspace import new_work_dir

_LOG = logging.getLogger(__name__)
_MAX_EXAMPLES = 5


class RejectedInputError(ValueError):
    """Raised by a strict report when a job rejects input."""


class RejectionReport:
    """Collects the records excluded from a run, as one Parquet table per category in ``folder``.

    If no folder is given, a new one is created in the shared work folder and its path is logged. A
    ``strict`` report fails the job if any download or request is rejected.
    """

    def __init__(self, folder: str | None = None, strict: bool = False):
        self.folder = folder
        self.strict = strict
        self._written: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Read a previously written report table by name."""
        df = self._written[name]
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def set_aside(self, name: str, df: DataFrame) -> int:
        """Quarantine excluded records with their reasons and return the row count."""
        path = self._write(name, df)
        count = self[name].count()
        if count:
            _LOG.warning("%s: %d listed in %s", name, count, path)
        return count

    def refuse(self, name: str, df: DataFrame) -> None:
        """Record fully rejected downloads or requests. In strict mode, raise if there are any."""
        count = self.set_aside(name, df)
        if count and self.strict:
            examples = [
                row.asDict() for row in self[name].drop("body").take(_MAX_EXAMPLES)
            ]
            raise RejectedInputError(
                f"{name}: {count} listed in {self.folder}, such as {examples}"
            )

    def enclose(self, name: str, df: DataFrame) -> None:
        """Record a side output, preserving its row order."""
        _LOG.info("%s: kept in %s", name, self._write(name, df))

    def note(self, name: str, metrics_df: DataFrame) -> None:
        """Record a single row of metrics, such as a model's test error."""
        path = self._write(name, metrics_df)
        if _LOG.isEnabledFor(logging.INFO):
            _LOG.info("%s: %s, kept in %s", name, self[name].first().asDict(), path)

    def _write(self, name: str, df: DataFrame) -> str:
        self.folder = self.folder or new_work_dir(df.sparkSession, "report")
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written[name] = df
        return path
