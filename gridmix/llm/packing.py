"""Pack examples into training sequences using three-dimensional vector bin packing.

Each example is a demand vector of tokens, segments (always one) and loss tokens, normalized by the
corresponding limits. A sequence is filled greedily: among the examples that fit, it takes the one
whose vector has the largest dot product with the remaining capacity (Panigrahy et al., "Heuristics
for Vector Bin Packing", 2011). A sequence with spare loss-token capacity therefore favors long
responses, while one that is close to that limit favors long prompts.

Token ids are never shuffled. Each task packs its own partition through a bounded pool and leaves
only its last sequences partially filled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridmix.llm.batches import iter_batch_slices
from gridmix.llm.tokenizing import broadcast_encoder
from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

POOL_SIZE = 2048

_LEAST_TASK_BYTES = 1 << 20
_PIECES_PER_BATCH = 256
_SEQUENCES_PER_TASK = 1 << 32
_PACKED_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")],
        *[(name, pa.int64()) for name in ("loss_tokens", "sequence_id", "offset")],
        *[(name, pa.binary()) for name in ("ids", "loss_mask")],
    ]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    loss_mask: np.ndarray


_Example = tuple[int | None, np.ndarray, np.ndarray]


def _split_examples(
    examples: Iterable[_Example], limits: SequenceLimits
) -> Iterator[_Piece]:
    """Split oversized examples into the longest pieces that fit, and yield the others whole."""
    for doc_id, ids, loss_mask in examples:
        start = 0
        while start < len(ids):
            loss_positions = np.flatnonzero(loss_mask[start : start + limits.tokens])
            over_limit = len(loss_positions) > limits.loss_tokens
            end = start + (
                int(loss_positions[limits.loss_tokens]) if over_limit else limits.tokens
            )
            span = slice(start, end)
            yield _Piece(
                doc_id, start, len(ids), ids[span].copy(), loss_mask[span].copy()
            )
            start = end


def fill_sequences(demands: np.ndarray, limits: SequenceLimits) -> Iterator[list[int]]:
    """Yield the row indices of ``demands`` (tokens, segments, loss tokens) for each sequence."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.ascontiguousarray(demands.T, float)
    pending = np.ones(demands.shape[1], bool)
    while pending.any():
        remaining = capacity.copy()
        selected = []
        fits = pending.copy()
        while fits.any():
            best = int(np.argmax((remaining / capacity**2) @ demands * fits))
            selected.append(best)
            remaining -= demands[:, best]
            pending[best] = False
            fits = pending & (demands <= remaining[:, None]).all(axis=0)
        yield selected


def _drain_pool(
    pool: list[_Piece], max_remaining: int, limits: SequenceLimits
) -> Iterator[list[_Piece]]:
    """Yield sequences, draining ``pool`` in place to at most ``max_remaining`` pieces."""
    demands = np.array([(len(p.ids), 1, np.count_nonzero(p.loss_mask)) for p in pool])
    remaining = dict(enumerate(pool))
    for selected in fill_sequences(demands.reshape(-1, 3), limits):
        yield [remaining.pop(index) for index in selected]
        if len(remaining) <= max_remaining:
            break
    pool[:] = remaining.values()


def _iter_sequences(
    pieces: Iterable[_Piece], limits: SequenceLimits, pool_size: int
) -> Iterator[list[_Piece]]:
    pool = []
    for piece in pieces:
        pool.append(piece)
        if len(pool) >= pool_size:
            yield from _drain_pool(pool, pool_size // 2, limits)
    yield from _drain_pool(pool, 0, limits)


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[_Example]],
    limits: SequenceLimits,
    pool_size: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(filter(len, batches), None)) is None:
        return
    first_sequence_id = first_batch["task"][0].as_py() * _SEQUENCES_PER_TASK
    rows = []
    sequences = _iter_sequences(
        _split_examples(read(chain([first_batch], batches)), limits), limits, pool_size
    )
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, start, doc_tokens, ids, mask in pieces:
            metadata = (
                doc_id,
                start,
                len(ids),
                doc_tokens,
                np.count_nonzero(mask),
                sequence_id,
                offset,
            )
            rows.append((*metadata, ids.astype("<u4").tobytes(), mask.tobytes()))
            offset += len(ids)
        if len(rows) >= _PIECES_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), schema=_PACKED_SCHEMA)
            rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_PACKED_SCHEMA)


def _pack(
    df: DataFrame, read: Callable, limits: SequenceLimits, pool_size: int
) -> DataFrame:
    # Coalesce small partitions, since every task leaves a partially filled sequence. Sorting by
    # hash mixes long and short examples and keeps the output deterministic across task retries.
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    coalesced_df = df.coalesce(
        min(max(estimated_bytes // _LEAST_TASK_BYTES, 1), 1 << 30)
    )
    sorted_df = coalesced_df.sortWithinPartitions(F.xxhash64(*df.columns), *df.columns)
    tagged_df = sorted_df.withColumn("task", F.spark_partition_id())
    pack_partition = partial(
        _pack_batches, read=read, limits=limits, pool_size=pool_size
    )
    return tagged_df.mapInArrow(pack_partition, from_arrow_schema(_PACKED_SCHEMA))


def _read_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[_Example]:
    for batch in batches:
        for doc_id, ids, mask in zip(batch["doc_id"], batch["ids"], batch["loss_mask"]):
            yield doc_id.as_py(), ids.values.to_numpy(), mask.values.to_numpy(
                zero_copy_only=False
            )


def _read_documents(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int
) -> Iterator[_Example]:
    for batch, texts in iter_batch_slices(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.value.encode(texts)
        ):
            ids_with_eos = np.append(ids.values.to_numpy(), np.int32(end_id))
            yield doc_id, ids_with_eos, np.ones(len(ids_with_eos), bool)


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack instruction examples with ``doc_id``, ``ids`` (integers) and ``loss_mask`` (booleans).

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the example's
    ``doc_tokens`` tokens, its ``loss_tokens`` count, its ``sequence_id`` and ``offset`` within that
    sequence (contiguous from 0), ``ids`` as little-endian unsigned 32-bit integers and
    ``loss_mask`` as one byte per token. Sequence ids are unique but not consecutive.

    An example is split only if it exceeds a limit on its own. Examples with null or empty ``ids``
    produce no rows, and null token ids are dropped. Tokens with a null or missing mask entry are
    excluded from the loss. Duplicate rows and rows with a null ``doc_id`` are packed as usual, and
    other columns are ignored.
    """
    tokens = F.filter(
        F.arrays_zip("ids", F.coalesce("loss_mask", F.array()).alias("loss_mask")),
        lambda token: token["ids"].isNotNull(),
    )
    tokens_df = examples.select(F.col("doc_id").cast("bigint"), tokens.alias("tokens"))
    tokens_df = tokens_df.where(F.col("tokens").isNotNull()).select(
        "doc_id",
        F.col("tokens.ids"),
        F.transform("tokens.loss_mask", lambda flag: flag.eqNullSafe(True)).alias(
            "loss_mask"
        ),
    )
    return _pack(tokens_df, _read_examples, limits, pool_size)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack as in ``pack_examples``, in one pass.

    Every token contributes to the loss. A null or empty text is encoded as just ``end_id``, and an
    empty input produces an empty result.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    read = partial(_read_documents, encoder=encoder, end_id=end_id)
    return _pack(
        docs.select(F.col("doc_id").cast("bigint"), "text"), read, limits, pool_size
    )
