"""Features for site clustering: standardised coordinates and a label-encoded technology."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.numbers import has_multiple_values
from gridmix.operators.joins import broadcast_if_small
from gridmix.storage.workspace import checkpoint

FEATURES = ("latitude_z", "longitude_z", "technology_type_int")

_AXES = ("latitude", "longitude")


@dataclass(frozen=True)
class FeatureSpace:
    """Coordinate scaling parameters and technology codes fitted on a set of sites."""

    scaling: dict[str, dict[str, float]]
    technology_codes: DataFrame

    @classmethod
    def learn(cls, sites: DataFrame) -> "FeatureSpace":
        """Fit means and population standard deviations, and encode technologies in code-point order."""

        def compute_axis_stats(axis: str) -> Column:
            stddev = F.when(has_multiple_values(axis), F.stddev_pop(axis)).otherwise(
                1.0
            )
            return F.struct(F.avg(axis).alias("mean"), stddev.alias("deviation")).alias(
                axis
            )

        # The unpartitioned window only covers the distinct technology names, not every site.
        code = F.row_number().over(Window.orderBy("technology_type")) - 1
        codes = (
            sites.select("technology_type")
            .distinct()
            .withColumn("technology_type_int", code)
        )
        scaling = (
            sites.agg(*map(compute_axis_stats, _AXES)).first().asDict(recursive=True)
        )
        return cls(scaling, checkpoint(codes))

    def apply(self, sites: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` columns, dropping sites whose technology has no fitted code."""
        z_scores = {
            f"{axis}_z": (F.col(axis) - stats["mean"]) / stats["deviation"]
            for axis, stats in self.scaling.items()
        }
        encoded = sites.join(
            broadcast_if_small(self.technology_codes), "technology_type"
        )
        return encoded.select(*sites.columns, "technology_type_int").withColumns(
            z_scores
        )
