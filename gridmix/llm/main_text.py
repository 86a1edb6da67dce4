"""Main text extraction for web pages, using per-host voting on container paths.

Scoring a page in isolation is unreliable: its comments may be longer than its article. However, a
host builds its pages from a few templates. Each page therefore votes for the path of its best
container, Spark counts the votes per host, and every page is parsed again using its host's winning
paths. Votes go to both the exact path and a generalised one with numbered names masked, so that
``div.post-17`` and ``div.post-18`` match.

Votes are partially aggregated before the shuffle, and the pages of a large host are never shuffled
into a single partition.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.llm.batches import iter_batch_slices, append_columns
from gridmix.llm.html_page import Element, Page
from gridmix.operators.joins import join_totals
from gridmix.operators.shipping import register_pickle_by_value
from gridmix.storage.workspace import stored

register_pickle_by_value(__name__)

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.2

_NUMBERED_NAME_RE = re.compile(r"(?<![^\W_])[^\W\d_]*+\d[^\W_]*")


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user, port or ``www.``, or null if it has none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def _hash_container_path(container: Element) -> list[int]:
    """Return the hashes of a container's exact and generalised paths."""
    path = container.path()
    variants = path, _NUMBERED_NAME_RE.sub("#", path)
    return [
        xxhash.xxh3_64_intdigest(variant.encode(), seed) >> 1
        for seed, variant in enumerate(variants)
    ]


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in iter_batch_slices(batches):
        best_containers = (Page(html).best_container() for html in pages.to_pylist())
        votes = [
            [] if best is None else _hash_container_path(best)
            for best in best_containers
        ]
        yield append_columns(batch, paths=pa.array(votes, pa.list_(pa.int64())))


def _extract_article(html: str, winners: list[int] | None) -> str:
    page = Page(html)
    container_hashes = [
        (container, _hash_container_path(container)) for container in page.containers
    ]
    for path_hash in winners or []:
        if matches := [
            container for container, hashes in container_hashes if path_hash in hashes
        ]:
            return page.text(max(matches, key=lambda container: container.score))
    best = page.best_container()
    return "" if best is None else page.text(best)


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, pages in iter_batch_slices(batches):
        texts = map(_extract_article, pages.to_pylist(), batch["winners"].to_pylist())
        yield append_columns(
            batch.drop_columns("winners"), text=pa.array(texts, pa.string())
        )


def _rank_paths_by_host(
    pages: DataFrame, min_votes: int, min_vote_share: float
) -> DataFrame:
    """Return each host's page count (``pages``) and path hashes in priority order (``winners``).

    Generalised paths are ranked by votes, each preceded by its exact variants that also qualify.
    A path needs at least ``min_vote_share`` of the votes, which keeps each host's list short.
    """
    page_votes = pages.select("host", "text").mapInArrow(
        _emit_path_votes, "host string, paths array<bigint>"
    )
    votes = page_votes.select(
        "host",
        F.get("paths", 1).alias("general"),
        F.explode_outer("paths").alias("path"),
    )
    votes = stored(
        votes.groupBy(*votes.columns).agg(F.count("*").alias("votes")), "votes"
    )
    is_general = F.col("path") == F.col("general")
    host_totals = votes.groupBy("host").agg(
        F.count("*").alias("paths"),
        F.sum(F.when(is_general, F.col("votes"))).alias("voters"),
        F.sum(F.when(F.isnull("path") | is_general, F.col("votes"))).alias("pages"),
    )
    host_totals = stored(host_totals, "turnout")
    threshold = F.greatest(F.lit(min_votes), min_vote_share * F.col("voters"))
    top_paths = join_totals(votes.dropna(), host_totals, ["host"], "paths").filter(
        F.col("votes") >= threshold
    )
    top_paths = top_paths.withColumn(
        "support", F.max("votes").over(Window.partitionBy("host", "general"))
    )
    sort_key = F.struct(
        -F.col("support"), "general", is_general, -F.col("votes"), "path"
    )
    ranked_paths = top_paths.groupBy("host").agg(
        F.sort_array(F.collect_list(sort_key))["path"].alias("winners")
    )
    return stored(
        host_totals.select("host", "pages").join(ranked_paths, "host", "left"),
        "winning-paths",
    )


def extract_main_text(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_vote_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block collapses to one space, and
    blocks are joined with newlines in document order; ``<br>`` also ends a block.

    A page with no host, or with none of its host's winning paths, falls back to its own best
    container. Null, empty or text-free HTML yields an empty string, and malformed markup is parsed
    on a best-effort basis. Duplicate rows each vote and each produce an output row. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    host_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        extract_host(F.col("url")).alias("host"),
        F.col("html").alias("text"),
    )
    with_paths = join_totals(
        host_pages,
        _rank_paths_by_host(host_pages, min_votes, min_vote_share),
        ["host"],
        "pages",
    )
    return with_paths.select("page_id", "url", "winners", "text").mapInArrow(
        _extract_article_batches, "page_id bigint, url string, text string"
    )
