"""Main text extraction from web pages using per-host voting on DOM paths.

A single page is unreliable evidence: a short article may sit next to a long comment thread. Pages
on the same host share a template, so each page votes for the path of its best container, votes are
aggregated per host, and a second pass extracts each page's text at the consensus paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from plantledger.llm.page_tree import Page
from plantledger.llm.tasks import (
    Columns,
    map_slices,
    store,
    materialize_and_clean_up,
    sanitize_text,
)
from plantledger.operators.joins import lookup
from plantledger.operators.ranking import top_n_per_key

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
_TEASER_RATIO = 20


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias("host")


def _vote_for_paths(pages: pa.RecordBatch) -> Columns:
    return pages["host"], [Page(html).best_path() for html in pages["html"].to_pylist()]


def find_consensus_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return the ``paths`` that meet both vote thresholds for each ``host``, most votes first.

    A host with several templates may have several paths. Ties are broken by ascending path.
    Pages with no host or no text are excluded from voting.
    """
    pages_with_host = pages.select(_extract_host(), sanitize_text("html")).dropna()
    page_paths = map_slices(
        pages_with_host, _vote_for_paths, "host string, path string", by="html"
    ).dropna()
    vote_counts = store(
        page_paths.groupBy("host", "path").agg(count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("voters"))
    order = [desc("votes"), asc("path")]
    top_paths = top_n_per_key(
        vote_counts, ["host"], order, int(1 / min_share) + 1, "rank"
    )
    return (
        top_paths.join(host_totals, "host")
        .filter(
            (col("votes") >= min_votes) & (col("votes") >= min_share * col("voters"))
        )
        .groupBy("host")
        .agg(sort_array(collect_list(struct("rank", "path")))["path"].alias("paths"))
    )


def _extract_page_text(html: str, consensus_paths: list[str]) -> tuple[str, str | None]:
    """Return (text, path) for the first matching consensus path, falling back to the page's best path."""
    page = Page(html)
    best_path = page.best_path()
    if best_path is None:
        return "", None
    best_text = page.text_at(best_path)
    for path in consensus_paths:
        text = best_text if path == best_path else page.text_at(path)
        # In another template on the same host, a higher-ranked path may contain only a teaser.
        if text and not (
            best_path in consensus_paths and len(best_text) > _TEASER_RATIO * len(text)
        ):
            return text, path
    return best_text, best_path


def _extract_text_batch(pages: pa.RecordBatch) -> Columns:
    pairs = zip(pages["html"].to_pylist(), pages["paths"].to_pylist())
    texts, paths = zip(
        *(
            _extract_page_text(html, consensus_paths or [])
            for html, consensus_paths in pairs
        )
    )
    return pages["page_id"], pages["url"], texts, [*map(len, texts)], paths


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the main text from (page_id, url, html) rows as (page_id, url, text, n_chars, path).

    ``text`` contains the article's blocks, one per line, with character references decoded and
    whitespace collapsed; ``<br>`` ends a block. ``path`` is the DOM path the text came from.
    ``paths`` defaults to ``find_consensus_paths(pages)``.

    A null, empty or textless page yields empty text and a null path. A page without a host falls
    back to its own best container. Each input row produces one output row, including duplicates and
    rows with a null id. Other columns are ignored.
    """
    if paths is None:
        paths = materialize_and_clean_up(lambda: find_consensus_paths(pages))
    joined = lookup(
        pages.select("page_id", "url", _extract_host(), sanitize_text("html")),
        paths,
        ["host"],
    )
    schema = "page_id long, url string, text string, n_chars long, path string"
    return map_slices(joined.drop("host"), _extract_text_batch, schema, by="html")
