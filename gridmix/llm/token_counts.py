"""Exact token counts, with long documents encoded as overlapping chunks across executors.

A tokenizer first splits text into words from left to right, and no token spans two words. A chunk
that starts mid-word is therefore mistokenized only until it reaches a true word boundary, and a
truncated chunk is mistokenized only in its last words. Adjacent chunks are merged at a shared
anchor: a position in their overlap, away from the left chunk's truncated end, where both start the
same word with the same token ids. The first chunk is correct from its start, so by induction every
shared anchor is a true boundary.

If any overlap has no shared anchor, the document is retried with a larger overlap. In the worst
case it becomes a single chunk, so every document gets an exact count.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding

from gridmix.llm.batches import iter_batch_slices, append_columns
from gridmix.llm.documents import text_or_empty
from gridmix.llm.tokenizing import broadcast_encoder
from gridmix.operators.joins import join_totals, broadcast_if_small
from gridmix.operators.shipping import register_pickle_by_value
from gridmix.storage.workspace import stored

register_pickle_by_value(__name__)

CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 128

_OVERLAP_GROWTH_FACTOR = 8
_ANCHOR_MAP_TYPE = pa.map_(pa.string(), pa.int64())


def _count_unchunked_tokens(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_batch_slices(batches):
        yield append_columns(batch, n_tokens=encoder.value.count(texts))


def _find_overlap_anchors(
    encoding: Encoding, chunk_offset: int, start: int, end: int
) -> list[tuple[str, int]]:
    """Return (anchor key, preceding token count) for the words in a character range of a chunk.

    The key combines the word's document offset and token ids. The first word is skipped because it
    may start before the range, and the last two because text after the range could change them.
    """

    def get_token_start(token_index: int) -> int:
        return encoding.token_to_chars(token_index)[0]

    ids = encoding.ids
    all_indices = range(len(encoding))
    indices = range(
        *(bisect_left(all_indices, pos, key=get_token_start) for pos in (start, end))
    )
    words = [list(word) for _, word in groupby(indices, encoding.token_to_word)]
    return [
        (f"{chunk_offset + get_token_start(w[0])} {ids[w[0] : w[-1] + 1]}", w[0])
        for w in words[1:-2]
    ]


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = encoder.value.tokenizer
    # Leave a margin: a special token truncated at the end of a chunk is tokenized as plain words.
    margin = max(
        (len(t.content) for t in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )
    for batch, texts in iter_batch_slices(batches):
        token_counts = []
        head_anchors = []
        tail_anchors = []
        for chunk_index, text in zip(batch["chunk"].to_pylist(), texts.to_pylist()):
            encoding = tokenizer.encode(text, add_special_tokens=False)
            token_counts.append(len(encoding))
            head_anchors.append(
                _find_overlap_anchors(encoding, chunk_index * stride, 0, overlap)
            )
            tail_anchors.append(
                _find_overlap_anchors(
                    encoding, chunk_index * stride, stride, len(text) - margin
                )
            )
        yield append_columns(
            batch,
            tokens=pa.array(token_counts, pa.int64()),
            head=pa.array(head_anchors, _ANCHOR_MAP_TYPE),
            tail=pa.array(tail_anchors, _ANCHOR_MAP_TYPE),
        )


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks overlapping by ``overlap`` characters, deduplicated and shuffled."""
    # Use a possessive quantifier: a greedy one recurses at every emoji and can overflow the stack.
    strides = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{stride}}}+"), 0)
    next_strides = F.slice("strides", 2, F.size("strides"))
    overlapping_chunks = F.zip_with(
        "strides",
        next_strides,
        lambda curr, nxt: F.concat_ws("", curr, F.left(nxt, F.lit(overlap))),
    )
    chunks_df = texts.select("digest", strides.alias("strides")).select(
        "digest", F.posexplode(overlapping_chunks).alias("chunk", "text")
    )
    # Drop a final chunk that is fully covered by the previous chunk's overlap.
    chunks_df = chunks_df.filter((F.col("chunk") == 0) | (F.length("text") > overlap))
    return chunks_df.groupBy("digest", "chunk", "text").agg(
        F.count("*").alias("copies")
    )


def _spliced(
    texts: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return ``copies`` and ``n_tokens`` (null if a shared anchor is missing) per ``digest``."""
    encoded_df = _split_into_chunks(texts, stride, overlap).mapInArrow(
        partial(_encode_chunks, encoder=encoder, stride=stride, overlap=overlap),
        "digest string, chunk int, copies bigint, tokens bigint, "
        "head map<string, bigint>, tail map<string, bigint>",
    )
    next_head = F.lead("head").over(Window.partitionBy("digest").orderBy("chunk"))
    shared_anchor = F.get(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")), 0
    )
    # Count tokens up to the anchor, minus those the next chunk will count before that anchor.
    contribution = F.when(F.col("next_head").isNull(), F.col("tokens")).otherwise(
        F.try_element_at("tail", shared_anchor)
        - F.try_element_at("next_head", shared_anchor)
    )
    contributions_df = encoded_df.withColumn("next_head", next_head).withColumn(
        "share", contribution
    )
    return contributions_df.groupBy("digest").agg(
        F.max("copies").alias("copies"),
        F.when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens"),
    )


def _count_chunked_tokens(
    texts: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    result_dfs, pending_df = [], texts
    while True:
        counts_df = stored(
            _spliced(pending_df, encoder, max(stride, overlap), overlap), "token-counts"
        )
        result_dfs.append(counts_df.filter(F.col("n_tokens").isNotNull()))
        failed_df = counts_df.filter(F.col("n_tokens").isNull()).select("digest")
        if not (num_failed := failed_df.count()):
            return reduce(DataFrame.union, result_dfs)
        pending_df = texts.join(
            broadcast_if_small(failed_df, num_failed), "digest", "semi"
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 text size) and ``n_tokens`` for each input row.

    Regardless of chunk size, counts match encoding the whole text with the ``tokenizers`` library
    without adding special tokens. A null or empty text has 0 bytes and 0 tokens. Duplicate rows and
    rows with null ids are preserved, other columns are ignored, and an empty input produces an
    empty result. Duplicate long texts are encoded only once.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        text_or_empty().alias("text"),
    )
    is_long = F.col("n_bytes") > chunk_chars + overlap_chars
    short_df = texts_df.filter(~is_long).mapInArrow(
        partial(_count_unchunked_tokens, encoder=encoder),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
    long_df = texts_df.filter(is_long).withColumn("digest", F.sha2("text", 256))
    counts_df = _count_chunked_tokens(long_df, encoder, chunk_chars, overlap_chars)
    return short_df.union(
        join_totals(long_df, counts_df, ["digest"], "copies").select(*short_df.columns)
    )
