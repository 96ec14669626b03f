"""Extract the main text of web pages using per-host consensus.

Scoring a page in isolation can mistake a long comment thread for the main content when the article
is short. Pages on a host share templates, so each page first scores its containers and votes for
the tag-and-class path of the best one. A *consensus path* is one that scored best on the majority
of the host's pages that contain it. A second pass extracts each page's text from its highest-ranked
consensus path.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    get,
    lit,
    lower,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rowgate.functions.columns import alias_columns
from rowgate.llm.arrays import to_structs
from rowgate.llm.documents import (
    iter_batch_slices,
    join_stored,
    stored_alone,
    make_vectorized_udf,
    sanitize_text,
)
from rowgate.llm.html_page import Page
from rowgate.sources.scratch import materialize

MIN_VOTES = 3

_PAGE_KEY = ["host", "digest"]


def find_consensus_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return one row per ``host`` and consensus ``path`` hash, with its ``share`` and ``votes``.

    Paths rank by vote share among the pages that contain them, then by vote count, then by hash.
    Votes are partially aggregated within each task, so even a large host shuffles few rows.
    """
    return _select_consensus_paths(_explode_candidate_paths(pages), min_votes)


def extract_main_text(
    pages: DataFrame, winners: DataFrame | None = None, output_col: str = "main"
) -> DataFrame:
    """Add ``output_col``, a struct of ``text``, ``path`` and ``by_consensus``.

    The text has one line per block, with character references decoded and whitespace collapsed. It
    is empty, with a null path, if ``html`` is null or contains only boilerplate. A page with no
    host, or with none of its host's consensus paths, falls back to its own top-scoring container
    (the first in a tie). Every row votes, including duplicates. Pass ``winners`` to reuse the
    output of :func:`find_consensus_paths` from an earlier crawl.
    """
    disputed = _find_disputed_pages(pages, winners)
    keyed = pages.select(struct("*").alias("page"), *_page_key())

    @arrow_udf("text string, path string, by_consensus boolean")
    def extract(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch({"html": html, "paths": paths}) for html, paths in columns
        )
        for batch in iter_batch_slices(batches, "html"):
            text, path, by_consensus = zip(
                *(_extract_page_text(**row) for row in batch.to_pylist())
            )
            yield to_structs(
                text=text, path=pa.array(path, pa.string()), by_consensus=by_consensus
            )

    paths = when(col("host").isNull(), array()).otherwise(col("paths"))
    main_text = extract(sanitize_text("page.html"), paths)
    joined = join_stored(keyed, disputed, _PAGE_KEY, "left")
    return joined.select(
        col("page").withField(output_col, main_text).alias("page")
    ).select("page.*")


@stored_alone
def _find_disputed_pages(pages: DataFrame, winners: DataFrame | None) -> DataFrame:
    """Return the page key and ``paths``, the page's consensus paths (if any) in rank order.

    Most pages voted for their highest-ranked consensus path. Omitting them keeps the result small.
    """
    candidates = materialize(_explode_candidate_paths(pages))
    winners = materialize(
        _select_consensus_paths(candidates, MIN_VOTES) if winners is None else winners
    )
    sort_key = struct(*alias_columns(share=-col("share"), votes=-col("votes")), "path")
    sort_keys = collect_set(when(col("votes").isNotNull(), sort_key))
    joined = join_stored(candidates, winners, ["host", "path"], "left")
    ranked = joined.groupBy(*_PAGE_KEY).agg(
        *alias_columns(paths=sort_array(sort_keys).path, vote=min_by("path", "place"))
    )
    return ranked.where(~get("paths", 0).eqNullSafe(col("vote"))).drop("vote")


def _explode_candidate_paths(pages: DataFrame) -> DataFrame:
    """Return the page key, rank (``place``) and ``path`` per candidate, for pages with a host."""
    paths = make_vectorized_udf(lambda: _extract_candidate_paths, "array<long>")(
        sanitize_text("html")
    )
    candidates = pages.where(_host().isNotNull()).select(
        *_page_key(), paths.alias("ballot")
    )
    return candidates.select(*_PAGE_KEY, posexplode("ballot").alias("place", "path"))


def _select_consensus_paths(candidates: DataFrame, min_votes: int) -> DataFrame:
    votes = count_if(col("place") == 0)
    vote_counts = candidates.groupBy("host", "path").agg(
        *alias_columns(share=votes / count("*"), votes=votes)
    )
    return vote_counts.where((col("votes") >= min_votes) & (col("share") > 0.5))


def _page_key() -> list[Column]:
    return [_host().alias("host"), xxhash64(sanitize_text("html")).alias("digest")]


def _host() -> Column:
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return nullif(host, lit(""))


def _extract_candidate_paths(htmls: pa.Array) -> pa.Array:
    """Return the distinct container paths of each page. The first path is the page's vote."""
    paths = [
        list(dict.fromkeys(container.path for container in Page(html).containers))
        for html in htmls.to_pylist()
    ]
    return pa.array(paths, pa.list_(pa.int64()))


def _extract_page_text(
    html: str, paths: list[int] | None
) -> tuple[str, str | None, bool]:
    """Return ``(text, path, by_consensus)`` for a single page.

    ``paths`` lists the page's consensus paths, or is None if its own vote ranks highest among them.
    """
    page = Page(html)
    if not page.containers:
        return "", None, False
    paths = [page.containers[0].path] if paths is None else paths
    ranks = {path: rank for rank, path in enumerate(paths)}
    # A consensus path that would exclude the page's headline belongs to a different template.
    eligible = [
        container
        for container in page.containers
        if container.has_headline >= page.containers[0].has_headline
    ]
    selected = min(
        eligible, key=lambda container: ranks.get(container.path, len(ranks))
    )
    return page.text(selected), selected.readable_path(), selected.path in ranks
