"""Pack readings into arrays with one slot per fuel.

The feed repeats its long string keys for each of about 20 fuels. Packing those rows into one during
map-side aggregation reduces the rows shuffled and the timestamps parsed by about 20x.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gridmix.operators.joins import broadcast_if_small

# With more fuels than this, packed rows would be wide and sparse.
MAX_PACKED_FUELS = 32

_FUEL_COLUMNS = ("fuel_type", "fuel_group", "fuel_name")


class FuelSlots:
    """Assigns an array index (slot) to each row of a fuel table, ordered by fuel code.

    If the table is too large to pack, this falls back to a join and each fuel gets its own
    single-slot packed rows. Both strategies give the same results.
    """

    def __init__(self, fuels: DataFrame):
        self._fuels = fuels.select(*_FUEL_COLUMNS)
        rows = sorted(self._fuels.take(MAX_PACKED_FUELS + 1))
        if len(rows) <= MAX_PACKED_FUELS:
            self._listed = [row.fuel_type for row in rows]
            self._keys = ()
            labels = {
                name: F.lit([row[name] for row in rows]) for name in _FUEL_COLUMNS
            }
        else:
            self._listed, self._keys = [], _FUEL_COLUMNS
            labels = {name: F.array(name) for name in _FUEL_COLUMNS}
        self._labels = {
            name: label.cast("array<string>") for name, label in labels.items()
        }

    @property
    def codes(self) -> Column:
        """The fuel codes of a packed row, in slot order."""
        return self._labels["fuel_type"]

    def each(self, template: str) -> Column:
        """Build an array of SQL expressions by substituting each slot index for ``{slot}``."""
        slots = range(max(len(self._listed), 1))
        return F.expr(
            f"array({', '.join(template.format(slot=slot) for slot in slots)})"
        )

    def group(self, packed: DataFrame, *keys: Column | str) -> GroupedData:
        """Group packed rows by ``keys``, ensuring each slot maps to one fuel within a group."""
        return packed.groupBy(*keys, *self._keys)

    def pack(
        self,
        readings: DataFrame,
        keys: Sequence[str],
        all_keys: bool = False,
        **aggregates: str,
    ) -> DataFrame:
        """Group readings by ``keys`` and compute each SQL aggregate as a per-fuel array.

        Unknown fuels are filtered out at the scan. Set ``all_keys`` to also keep keys that only
        have readings for unknown fuels.
        """
        if self._keys:
            join_type = "left" if all_keys else "inner"
            readings = readings.join(
                broadcast_if_small(self._fuels), "fuel_type", join_type
            )
            slot = F.when(F.col("fuel_name").isNotNull(), 0)
        else:
            readings = readings.filter(F.col("fuel_type").isin(self._listed) | all_keys)
            slot = F.array_position(self.codes, F.col("fuel_type")) - 1
        arrays = [
            self.each(aggregate + " FILTER (WHERE _slot = {slot})").alias(name)
            for name, aggregate in aggregates.items()
        ]
        return self.group(readings.withColumn("_slot", slot), *keys).agg(*arrays)

    def unpack(
        self, packed: DataFrame, value_column: str, *extra_columns: str
    ) -> DataFrame:
        """Explode ``value_column`` into one row per non-null slot, with the fuel's code and names.

        Each array in ``extra_columns`` is replaced by its element at the same slot.
        """
        other_columns = [name for name in packed.columns if name != value_column]
        arrays = self._labels | {name: F.col(name) for name in extra_columns}
        output_columns = [
            *[name for name in other_columns if name not in self._keys],
            value_column,
            *_FUEL_COLUMNS,
        ]
        return (
            packed.select(
                *other_columns, F.posexplode(value_column).alias("_slot", value_column)
            )
            .filter(F.col(value_column).isNotNull())
            .withColumns(
                {name: F.get(array, "_slot") for name, array in arrays.items()}
            )
            .select(*output_columns)
        )
