"""Stratified sharding: shards with equal row counts that preserve the corpus's source mixture.

Rows are ordered within their source by a seeded hash, and the k-th of a source's n rows gets the
position (k + phase) / n in the unit interval. Any subinterval then contains every source in
proportion, to within one row, so shards are simply contiguous ranges of positions. The phase is
seeded per source, which prevents rows from many small sources from colliding at one position.

Only narrow key columns are ranked, block by block, so a source of any size is distributed across
all tasks. The full rows are shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from gridmix.operators.joins import join_totals
from gridmix.storage.workspace import stored

ROWS_PER_BLOCK = 256

_MAX_BLOCKS = 50_000


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _fingerprint(docs: DataFrame) -> Column:
    """Return a 128-bit row hash computed over all columns."""
    hash_inputs = []
    for field in docs.schema:
        column = _named(field.name)
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        hash_inputs += [column.isNull(), F.to_json(column) if is_nested else column]
    # Avoid a struct join key: its type would differ once materialized, forcing an extra shuffle.
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *hash_inputs)), 16, "0")
        for salt in range(2)
    ]
    return F.unhex(F.concat(*hashes))


def _rank_within_groups(
    df: DataFrame, group_cols: list[str], num_blocks: int
) -> DataFrame:
    """Compute each row's zero-based ``rank`` by ``point`` (0 to 1) and the ``size`` of its group.

    Rows are sorted within blocks of ``point`` values. Only the per-block counts go through the
    group-wide running sum.
    """
    block_keys = [*group_cols, "block"]
    df = df.withColumn("block", F.floor(F.col("point") * num_blocks))
    group_window = Window.partitionBy(*group_cols)
    counts_df = df.groupBy(*block_keys).agg(F.count("*").alias("rows"))
    block_offset = F.sum("rows").over(group_window.orderBy("block")) - F.col("rows")
    counts_df = counts_df.withColumns(
        {"before": block_offset, "size": F.sum("rows").over(group_window)}
    )
    df = join_totals(df, stored(counts_df, "shard-blocks"), block_keys, "rows")
    rank_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("point", "fingerprint")
    )
    rank = F.col("before") + rank_in_block - 1
    return df.select("fingerprint", "stratum", "size", rank.alias("rank"))


def _uniform_hash(seed: int, column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 11) / float(1 << 53)


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratum: str = "source"
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot`` within it, contiguous from 0.

    Shard sizes differ by at most one row, and every contiguous range of slots also preserves the
    distribution of ``stratum``. The result depends only on the rows and the seed, not on input
    order or partitioning.

    Null ``stratum`` values form their own stratum; nulls in other columns get no special handling.
    Duplicate rows each get a slot. Existing ``shard`` or ``slot`` columns are replaced and all
    others are preserved. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    fingerprint = _fingerprint(docs).alias("fingerprint")
    keys_df = stored(
        docs.select(fingerprint, F.col(stratum).alias("stratum")), "shard-keys"
    )
    num_rows = keys_df.count()
    num_blocks = min(num_rows // ROWS_PER_BLOCK + 1, _MAX_BLOCKS)

    ranked_df = _rank_within_groups(
        keys_df.withColumn("point", _uniform_hash(seed, "fingerprint")),
        ["stratum"],
        num_blocks,
    )
    position = (F.col("rank") + _uniform_hash(seed, "stratum")) / F.col("size")
    positions_df = stored(
        ranked_df.select("fingerprint", "stratum", position.alias("point")),
        "shard-order",
    )
    assignments_df = (
        _rank_within_groups(positions_df, [], num_blocks)
        .withColumn("shard", F.expr(f"rank * {num_shards} div size").cast("int"))
        .withColumn(
            "slot", F.expr(f"rank - (shard * size + {num_shards - 1}) div {num_shards}")
        )
    )
    # Deduplicate so identical rows are shuffled once. The join restores one copy per assigned slot.
    row = F.struct(*map(_named, docs.drop("shard", "slot").columns))
    deduped_df = docs.select(fingerprint, row.alias("row")).dropDuplicates(
        ["fingerprint"]
    )
    return deduped_df.join(assignments_df, "fingerprint").select(
        "row.*", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    stratum: str = "source",
) -> DataFrame:
    """Write the ``assign_shards`` result as ``shard=N`` Parquet partitions and read it back.

    ``output_dir`` must not exist yet. Each shard spans multiple files, so that no single task
    writes a whole shard. Each file is sorted by slot.
    """
    sharded_df = assign_shards(docs, num_shards, seed, stratum)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
