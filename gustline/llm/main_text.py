"""Main text extraction from web pages using per-host voting.

Scoring a page in isolation is unreliable: a long comment can outscore a short article. Pages on a
host share templates, so each page votes for the path of its best container, and Spark counts, per
host and path, how many of the pages containing the path voted for it. Each page's text is then
extracted from the highest-ranked of its own paths. A host may have any number of templates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.arrays import Batches, Columns, iter_chunks, map_batches
from gustline.llm.page_layout import Element, parse_page
from gustline.llm.tables import sanitize_text
from gustline.operators.joins import skew_safe_join
from gustline.sources.folders import materialize

# A container inherits half of each child container's score, with a bonus if marked as content.
_ANCESTOR_WEIGHT = 0.5
_ARTICLE_BONUS, _NAME_BONUS = 4.0, 1.5
_CHUNK_BYTES = 4 << 20
MAX_BROADCAST_PAGES = 1_000_000

_VOTE_SCHEMA = (
    "page long, host string, vote long, marked boolean, scores map<long, double>"
)


class Page:
    """A page's candidate article containers. Each path is identified by the hash of its steps."""

    def __init__(self, html: str):
        self._containers, self._blocks = parse_page(html)
        base_scores: dict[Element, float] = defaultdict(float)
        for block in self._blocks:
            container, score = block.element.container, block.plain_chars
            while container and score >= 0.5:
                base_scores[container] += score
                container, score = (
                    _parent_container(container),
                    score * _ANCESTOR_WEIGHT,
                )
        scores = {
            container: score * _content_bonus(container)
            for container, score in base_scores.items()
        }
        # Keep the highest container score per path, then choose the path this page votes for.
        self.scores = {
            node.path: scores[node] for node in sorted(scores, key=scores.get)
        }
        self.vote, self.is_marked = None, False
        if best := max(scores, key=scores.get, default=None):
            expanded = self._widened(best)
            self.vote = expanded.path
            self.is_marked = _content_bonus(best) * _content_bonus(expanded) > 1
            self.scores[self.vote] = scores[best]

    def text_under(self, path: int | None) -> str:
        """Return the text of all containers at `path`, excluding nested clutter."""
        selected = set()
        for container in self._containers:
            if container.path == path or _parent_container(container) in selected:
                selected.add(container)
        return " ".join(
            block.text for block in self._blocks if block.element.container in selected
        )

    def spell(self, path: int | None) -> str | None:
        """Format one of the page's paths as `tag.class>tag`."""
        container = next((node for node in self._containers if node.path == path), None)
        steps = []
        while container and container.step:
            steps.append(container.step)
            container = _parent_container(container)
        return container and ">".join(reversed(steps))

    def _widened(self, best: Element) -> Element:
        """Expand `best` to its enclosing article, or the next larger container if it has the headline.

        Either one also includes any lead paragraph. Falls back to `best` itself.
        """
        ancestors = [best]
        while parent := _parent_container(ancestors[-1]):
            ancestors.append(parent)
        if article := next((node for node in ancestors if node.tag == "article"), None):
            return article
        with_headline = set()
        for block in self._blocks:
            container = block.element.container if block.element.tag == "h1" else None
            while container and container not in with_headline:
                with_headline.add(container)
                container = _parent_container(container)
        parent = next((node for node in ancestors if node.chars > best.chars), None)
        return (
            parent
            if best not in with_headline and parent in with_headline and parent.step
            else best
        )


def compute_page_votes(pages: DataFrame) -> DataFrame:
    """Return the `vote` and per-path `scores` of each `page` that has a `host` and text."""
    eligible_df = pages.select(_url_host(), sanitize_text("html")).filter(
        "host IS NOT NULL"
    )
    return map_batches(
        eligible_df.withColumn("page", _page_key()), _vote_batches, _VOTE_SCHEMA
    )


def aggregate_host_votes(votes_df: DataFrame) -> DataFrame:
    """For each `host` and `path` with a vote, count its `votes` and the `pages` containing it."""
    return (
        votes_df.select("host", "vote", F.explode(F.map_keys("scores")).alias("path"))
        .groupBy("host", "path")
        .agg(
            F.count_if(F.expr("path = vote")).alias("votes"),
            F.count("*").alias("pages"),
        )
        .filter("votes > 0")
    )


def find_path_overrides(votes_df: DataFrame) -> DataFrame:
    """Return each `page` whose vote is overridden by its host, with the path to use (`winner`).

    Of a page's paths, the one with the highest vote share wins. Ties go to the page's own vote,
    then to the higher score. A vote for unmarked content that no other page shares is weak
    evidence, so its share is halved against an alternative with at least a tenth of its score.
    """
    vote, score = F.col("vote"), F.col("score")
    candidates_df = votes_df.select(
        "page",
        "host",
        vote,
        "marked",
        F.col("scores")[vote].alias("best"),
        F.explode("scores").alias("path", "score"),
    )
    vote_share = F.col("votes") / F.col("pages")
    is_own_vote = F.col("path") == vote
    alternative = F.struct(vote_share.alias("share"), score, "path")
    page_stats_df = (
        skew_safe_join(
            candidates_df, materialize(aggregate_host_votes(votes_df)), ["host", "path"]
        )
        .groupBy("page")
        .agg(
            F.max(F.when(is_own_vote, vote_share)).alias("own"),
            F.bool_or(is_own_vote & F.expr("votes = 1 AND NOT marked")).alias("lone"),
            F.max(F.when(~is_own_vote, alternative)).alias("rival"),
            F.max("best").alias("best"),
        )
    )
    threshold = F.expr("own / IF(lone AND rival.score * 10 >= best, 2, 1)")
    overridden_df = page_stats_df.filter(F.col("rival.share") > threshold)
    return overridden_df.select("page", F.col("rival.path").alias("winner"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and its container `path` for every row.

    A page without a host uses its own best path. Null, empty or textless `html` gives an empty text
    and a null path. Duplicate rows are kept and each one votes. Empty input gives empty output.
    Each page is loaded in full; time and memory grow with its size but not its nesting depth.
    Pages are shuffled only if more than `MAX_BROADCAST_PAGES` are overridden by their hosts.
    """
    overrides_df = materialize(
        find_path_overrides(materialize(compute_page_votes(pages)))
    )
    if overrides_df.count() <= MAX_BROADCAST_PAGES:
        overrides_df = F.broadcast(overrides_df)
    with_host_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        _url_host(),
        sanitize_text("html"),
    )
    joined_df = skew_safe_join(
        with_host_df.withColumn("page", _page_key()), overrides_df, ["page"], "left"
    )
    return map_batches(
        joined_df,
        _extract_batches,
        "page_id long, url string, text string, path string",
    )


def _url_host() -> Column:
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
    host = F.regexp_extract(F.lower(F.col("url").cast("string")), pattern, 1)
    return F.nullif(host, F.lit("")).alias("host")


def _page_key() -> Column:
    """Build a join key from all inputs to a page's result, since ids may be null or duplicated."""
    return F.xxhash64("host", "html")


def _parent_container(container: Element) -> Element | None:
    return container.parent and container.parent.container


def _content_bonus(container: Element) -> float:
    if container.tag == "article":
        return _ARTICLE_BONUS
    return _NAME_BONUS if container.looks.marks & {"article", "content"} else 1.0


def _vote_batches(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "html", _CHUNK_BYTES):
        parsed_pages = map(Page, chunk["html"].to_pylist())
        keyed_pages = zip(
            chunk["page"].to_pylist(), chunk["host"].to_pylist(), parsed_pages
        )
        votes = [
            (page_key, host, page.vote, page.is_marked, list(page.scores.items()))
            for page_key, host, page in keyed_pages
            if page.vote is not None
        ]
        if votes:
            yield list(zip(*votes))


def _extract_article(html: str, winner: int | None) -> tuple[str, str | None]:
    page = Page(html)
    path = winner if winner in page.scores else page.vote
    return page.text_under(path), page.spell(path)


def _extract_batches(batches: Batches) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "html", _CHUNK_BYTES):
        articles = map(
            _extract_article, chunk["html"].to_pylist(), chunk["winner"].to_pylist()
        )
        yield chunk["page_id"], chunk["url"], *zip(*articles)
