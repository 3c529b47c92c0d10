"""Extract the main text of web pages using per-host consensus.

Each page is first reduced to an *outline*: its containers with their non-link text lengths and
normalised paths (tags and classes with numbers masked). Text that appears at the same path in most
of a host's pages is treated as template text and down-weighted. Each page then votes for the path
of its top-scoring container. Pages on a host share templates, so the top-voted paths locate its articles.

A second pass parses each page again and extracts the text at its host's consensus paths. This finds
a short article next to a long comment thread, which single-page scoring would miss. A page with none
of those paths falls back to its own top-scoring container.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from erari.llm.frames import limit_arrow_batches
from erari.llm.html_blocks import Block, Element, Page, parse
from erari.operators.reshape import prepare_for_skew_join
from erari.workspace import materialize

_MAX_PATH_DEPTH = 6
# Fraction of a container's score propagated to its parent. Above 0.5, the parent of two equal sections outscores either.
_PARENT_SCORE_SHARE = 0.7
_TAG_WEIGHTS = {"article": 3.0, "main": 1.5}
# High enough for the container holding the title to outscore the one holding the body text.
_TITLE_WEIGHT = 1.5
# An article may be wrapped in a form or a misleadingly named element. It can still win if the page has little other text.
_BOILERPLATE_WEIGHT = 0.01
# Minimum number and fraction of a host's distinct pages that must contain a text for it to count as template text.
_TEMPLATE_PAGES, _TEMPLATE_SHARE = 3, 0.5
_TEMPLATE_WEIGHT = 0.02
_SENTENCE_ENDS = tuple(".!?…。！？")
_CLOSING_MARKS = "\"')]»”’"
_OUTLINE_SCHEMA = "array<struct<path: string, parent: int, prose: bigint, weight: double, text_key: bigint>>"


class _Candidate(NamedTuple):
    """A container in an outline. Its score propagates to the candidate at index ``parent``, if any."""

    path: str
    parent: int | None
    prose: int
    weight: float
    # Hash of the container's path and direct text. None for table cells, whose labels can legitimately repeat.
    text_key: int | None


def extract_main_texts(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each ``(page_id, url, html)`` row.

    The text is the article's blocks in document order, joined by single spaces, with character
    references decoded and whitespace collapsed. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and comments are removed.

    Null, empty or boilerplate-only HTML yields an empty string. Pages are parsed in linear time
    and never truncated. Pages without a host do not vote and are extracted independently.
    Duplicate rows each vote and each produce an output row. Other columns are ignored, and empty
    input returns no rows.
    """
    limit_arrow_batches(pages.sparkSession)
    pages = pages.select(
        "page_id",
        "url",
        F.make_valid_utf8("html").alias("html"),
        parse_host("url").alias("host"),
    )
    consensus = materialize(compute_host_consensus(pages, min_votes, min_share))

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["html"], batch["paths"], batch["template"])
            texts = (
                extract_main_text(
                    html.as_py() or "", paths.as_py() or (), keys.as_py() or ()
                )
                for html, paths, keys in rows
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return pages.join(consensus, "host", "left").mapInArrow(extract_batches, schema)


def parse_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def compute_host_consensus(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Compute each host's consensus paths and template keys, if any, from ``(host, html)`` rows.

    ``paths`` lists the paths with enough votes, ordered by votes and then name, up to ``1 / min_share`` of them.
    ``template`` lists the keys of the host's recurring texts, at most twice its average number of keys per page.
    """
    outline_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))

    def build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_outlines = [
                list(_build_outline(parse(html.as_py())).values())
                for html in batch["html"]
            ]
            yield batch.select(["host"]).append_column(
                "outline", pa.array(batch_outlines, outline_type)
            )

    def vote_for_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["outline"], batch["template"])
            best_paths = (
                _best_path(
                    [_Candidate(**fields) for fields in outline.as_py()],
                    keys.as_py() or (),
                )
                for outline, keys in rows
            )
            yield batch.select(["host"]).append_column(
                "path", pa.array(best_paths, pa.string())
            )

    outlines = materialize(
        pages.select("host", "html")
        .dropna()
        .mapInArrow(build_outlines, f"host string, outline {_OUTLINE_SCHEMA}")
    )
    distinct_pages = materialize(
        outlines.select(
            "host", F.array_compact("outline.text_key").alias("keys")
        ).distinct()
    )
    text_keys = distinct_pages.select(
        "host", F.explode(F.array_distinct("keys")).alias("key")
    )
    templates = materialize(
        _aggregate_votes(
            text_keys, "key", distinct_pages, _TEMPLATE_PAGES, _TEMPLATE_SHARE
        ).toDF("host", "template")
    )
    votes = materialize(
        outlines.join(templates, "host", "left")
        .mapInArrow(vote_for_paths, "host string, path string")
        .dropna()
    )
    return (
        _aggregate_votes(votes, "path", votes, min_votes, min_share)
        .toDF("host", "paths")
        .join(templates, "host", "full")
    )


def _aggregate_votes(
    votes: DataFrame,
    value_col: str,
    voters: DataFrame,
    min_votes: int,
    min_share: float,
) -> DataFrame:
    """Collect the values that meet both vote thresholds per ``host``, ordered by descending votes and then value."""
    voter_counts = prepare_for_skew_join(
        voters.groupBy("host").agg(F.count("*").alias("turnout"))
    )
    return (
        votes.groupBy("host", value_col)
        .agg(F.count("*").alias("votes"))
        .filter(F.col("votes") >= min_votes)
        .join(voter_counts, "host")
        .filter(F.col("votes") >= min_share * F.col("turnout"))
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct(-F.col("votes"), value_col)))[
                value_col
            ]
        )
    )


def extract_main_text(
    html: str, paths: Sequence[str] = (), template_keys: Collection[int] = ()
) -> str:
    """Extract the text at the first matching path, or else in the top-scoring container, plus any adjacent lead text.

    Text matching the host's ``template_keys`` is dropped unless it is directly at the selected path.
    """
    page, template_keys = parse(html), set(template_keys)
    outline = _build_outline(page)
    if not (sections := _select_containers(outline, paths, template_keys)):
        return ""
    template_containers = {
        container
        for container, candidate in outline.items()
        if candidate.text_key in template_keys
    }.difference(sections)
    block_indices, scanned_end = set(), 0
    for section in sections:
        section_range = range(max(scanned_end, section.first), section.end)
        block_indices.update(
            i
            for i in section_range
            if page.blocks[i].element.container.furniture is section.furniture
        )
        scanned_end = max(scanned_end, section.end)
    if (first_section := sections[0]).tag in ("div", "section"):
        parent = first_section.parent.container
        parent_range = range(parent.first, parent.end)
        block_indices.update(
            i
            for i in parent_range
            if _belongs_to_article(
                page.blocks[i], parent, is_before=i < first_section.first
            )
        )
    blocks = (page.blocks[i] for i in sorted(block_indices))
    return " ".join(
        block.text
        for block in blocks
        if block.element.container not in template_containers
    )


def get_container_path(container: Element) -> str:
    """Return the trailing segments of a container's path, such as ``body>div#page>article.post.post-0``."""
    segments = []
    while container.parent and len(segments) < _MAX_PATH_DEPTH:
        segments.append("body" if container.tag == "body" else container.step)
        container = container.parent.container
    return ">".join(reversed(segments))


def _belongs_to_article(block: Block, parent: Element, is_before: bool) -> bool:
    """Check whether a nearby block is named as article content, or is a preceding or adjacent title or sentence."""
    element = block.element
    if (
        element.container.furniture is not parent.furniture
        or element.suspected is not parent.suspected
    ):
        return False
    is_near = (
        is_before or element.container is parent and parent.tag not in ("", "body")
    )
    is_prose = element.block.tag == "h1" or block.text.rstrip(_CLOSING_MARKS).endswith(
        _SENTENCE_ENDS
    )
    has_article_name = element.named_article is not parent.named_article
    return (
        is_near and is_prose or has_article_name
    ) and 2 * block.link_characters < len(block.text)


def _select_containers(
    outline: dict[Element, _Candidate],
    paths: Sequence[str],
    template_keys: Collection[int],
) -> list[Element]:
    """Return the containers at the selected path as sections of one article, or only the best if the path is ambiguous."""
    candidates = list(outline.values())
    scores_by_path = defaultdict(dict)
    for container, score in zip(outline, _score_candidates(candidates, template_keys)):
        scores_by_path[outline[container].path][container] = score
    matches = next(
        (
            scores_by_path[path]
            for path in [*paths, _best_path(candidates, template_keys)]
            if path in scores_by_path
        ),
        None,
    )
    if not matches:
        return []
    best = max(matches, key=matches.get)
    is_generic_layout = best.step == best.tag and (
        best.tag == "td" or get_container_path(best).count(">") < 2
    )
    return [best] if best.tag == "article" or is_generic_layout else list(matches)


def _build_outline(page: Page) -> dict[Element, _Candidate]:
    """Build a candidate for each non-empty container that could be the article, in document order."""
    blocks_by_container = defaultdict(list)
    for block in page.blocks:
        blocks_by_container[block.element.container].append(block)
    outline, index_by_container = {}, {}
    for container in page.containers:
        direct_blocks = blocks_by_container[container]
        weight = _compute_container_weight(
            container, any(block.element.block.tag == "h1" for block in direct_blocks)
        )
        if weight and container.first < container.end:
            path = get_container_path(container)
            parent = container.parent and container.parent.container
            text_hash = xxhash.xxh3_64_intdigest(
                "\n".join([path, *(block.text for block in direct_blocks)]).encode(
                    errors="replace"
                )
            )
            index_by_container[container] = len(outline)
            outline[container] = _Candidate(
                path,
                (
                    index_by_container.get(parent)
                    if parent and parent.furniture is container.furniture
                    else None
                ),
                sum(len(block.text) - block.link_characters for block in direct_blocks),
                weight,
                (
                    text_hash >> 1
                    if direct_blocks and container.tag not in ("table", "td")
                    else None
                ),
            )
    return outline


def _compute_container_weight(container: Element, has_title: bool) -> float:
    default_weight = (
        _TITLE_WEIGHT if has_title and container.tag not in ("", "body") else 1.0
    )
    weight = _TAG_WEIGHTS.get(container.tag, default_weight)
    boilerplate = container.furniture
    if boilerplate is None:
        return weight
    in_form = boilerplate.tag == "form" and boilerplate is not container
    is_misnamed = container.tag == "article" and not (
        boilerplate.traits.is_furniture or boilerplate.traits.names_comments
    )
    return weight * _BOILERPLATE_WEIGHT * (in_form or is_misnamed)


def _score_candidates(
    candidates: list[_Candidate], template_keys: Collection[int]
) -> list[float]:
    """Score each container by its weighted count of non-link characters, including a fraction of its descendants'."""
    template_keys = set(template_keys)
    text_scores = [
        candidate.prose
        * (_TEMPLATE_WEIGHT if candidate.text_key in template_keys else 1)
        for candidate in candidates
    ]
    for i in reversed(range(len(candidates))):
        if (parent := candidates[i].parent) is not None:
            text_scores[parent] += _PARENT_SCORE_SHARE * text_scores[i]
    return [
        score * candidate.weight for score, candidate in zip(text_scores, candidates)
    ]


def _best_path(
    candidates: list[_Candidate], template_keys: Collection[int]
) -> str | None:
    scores = _score_candidates(candidates, template_keys)
    return candidates[scores.index(max(scores))].path if any(scores) else None
