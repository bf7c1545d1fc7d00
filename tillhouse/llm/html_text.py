"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a root-to-leaf tag path with a lot of text and punctuation per node,
while menus and captions have little text spread over many nodes. Pages are processed independently,
so the job is a single scan without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import fmean

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tillhouse.llm.html_blocks import HEADINGS, Block, Element, parse_page
from tillhouse.llm.tasks import Batches, as_bytes, map_batches, slice_batches

_SLICE_BYTES = 4 << 20
_MIN_MENU_LINKS = 3
_MIN_THREAD_ENTRIES = 3
_MAX_BYLINE_CHARS = 60
_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")
_SENTENCE_END = re.compile("[.!?…。！？؟।]\\W*$")

_SUBHEADINGS = HEADINGS - {"h1"}
_TABLE_HEADER_TAGS = {"thead", "tr", "th"}
_QUOTE_TAGS = {"blockquote", "figure"}
_ENTRY_TAGS = {"article", "div", "li"}
_MAIN_TAGS = {"article", "main"}
_PAGE_TAGS = {"", "html", "body"}

# Comment and related-article headings, and advert labels, in English, French, German and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|commentaires?|kommentare|comentarios?)( \(\d+\))?:?"
    r"|leave a (comment|reply)|related (articles|posts|stories)|you (may|might) also like"
    r"|articles similaires|ähnliche (artikel|beiträge)|artículos relacionados",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    "advertisement|sponsored( content)?|publicité|anzeige|werbung|publicidad",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class ExtractionConfig:
    """Parameters for scoring and selecting tag paths.

    Scores are smoothed over `radius` blocks on either side, and multiplied by `decay` for each
    level that separates a block from the headline. A path is content if it reaches `threshold`
    times the best score. A path whose link density exceeds `max_link_share` is treated as a menu.
    """

    radius: int = 2
    decay: float = 0.25
    threshold: float = 0.5
    max_link_share: float = 0.5


def extract_pages(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Extract the main text of each page's full `html` as `page_id`, `url`, `text` and `n_chars`.

    Null or empty html, or a page with no content, gives empty text. Returns one row per input row,
    passing through its id and url even if null or duplicated. Other columns are ignored, and empty
    input gives an empty result.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            documents = (
                html.decode(errors="replace") for html in as_bytes(batch["html"])
            )
            texts = pa.array(
                [extract_main_text(html, config) for html in documents], pa.string()
            )
            yield batch.drop_columns("html").append_column("text", texts)

    rows = pages.select(col("page_id").cast("long"), col("url").cast("string"), "html")
    extracted = map_batches(
        rows, extract_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_main_text(html: str, config: ExtractionConfig = ExtractionConfig()) -> str:
    """Return a page's main text, one line per block, with entities decoded and spaces collapsed.

    Blocks on content paths are kept. Lists and captions score low on their own, and are kept if
    they lie between those blocks or inside their common container. A heading in that region is kept
    if the block that follows it is kept.
    """
    elements, blocks = parse_page(html.removeprefix("\ufeff"))
    blocks = _drop_boilerplate(elements, blocks)
    if not blocks:
        return ""
    headline = _find_headline(_select_main_blocks(elements, blocks) or blocks)
    if headline:
        blocks = _drop_comment_threads(elements, blocks, headline)
    best_path_blocks = max(_group_by_path(blocks).values(), key=_compute_content_score)
    distances = _compute_anchor_distances(
        elements, (headline or max(best_path_blocks, key=_count_non_link_chars)).element
    )
    blocks = [block for block in blocks if block.element in distances]

    paths = _group_by_path(blocks, distances)
    scores = _score_paths(blocks, paths, config)
    prose_paths = [
        path for path in paths if _link_density(paths[path]) <= config.max_link_share
    ]
    positions = {block: index for index, block in enumerate(blocks)}
    # An article continues below its headline, so a path that ends above it is treated as a notice.
    candidates = [
        path
        for path in prose_paths
        if positions[paths[path][-1]] > positions.get(headline, -1)
    ] or prose_paths
    min_score = config.threshold * max((scores[path] for path in candidates), default=0)
    content = {
        block
        for path in candidates
        if scores[path] >= min_score
        for block in paths[path]
    }
    if not content:
        return ""

    content_elements = _with_descendants(
        elements, _find_content_containers(elements, blocks, content, headline)
    )
    selected = (content | {headline}) - {None}
    first = min(map(positions.get, selected))
    last = max(map(positions.get, selected))
    selected |= {
        block
        for path in prose_paths
        for block in paths[path]
        if block.element.tag not in HEADINGS
        and (first <= positions[block] <= last or block.element in content_elements)
    }
    for block, next_block in reversed(list(pairwise(blocks))):
        is_near_content = positions[block] >= first or block.element in content_elements
        if block.element.tag in HEADINGS and is_near_content and next_block in selected:
            selected.add(block)
    return "\n".join(block.text for block in blocks if block in selected)


def _with_descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    """Return `roots` and all their descendants."""
    descendants = set(roots)
    for element in elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _with_ancestors(elements: list[Element], leaves: set[Element]) -> set[Element]:
    """Return `leaves` and all their ancestors."""
    ancestors = set(leaves)
    for element in reversed(elements):
        if element in ancestors:
            ancestors.add(element.parent)
    return ancestors - {None}


def _sum_by_element(
    elements: list[Element], blocks: Iterable[Block], metric: Callable[[Block], int]
) -> dict[Element | None, int]:
    """Sum `metric` over the blocks in each element's subtree. The key None holds the page total."""
    totals = defaultdict(int)
    for block in blocks:
        totals[block.element] += metric(block)
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _count_non_link_chars(block: Block) -> int:
    return len(block.text) - block.link_chars


def _drop_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks that the page marks as menus, adverts, forms, comments or other boilerplate.

    A wrapper around the main content, or around a headline and most of the text, is exempt
    regardless of its tag or attributes. So are the header containing an article's own heading, the
    article's table headers, and the footer of a quotation.
    """
    with_h1 = _with_ancestors(
        elements, {element for element in elements if element.tag == "h1"}
    )
    with_heading = _with_ancestors(
        elements, {element for element in elements if element.tag in HEADINGS}
    )
    mains = {element for element in elements if element.tag == "main"}
    articles = {element for element in elements if element.tag == "article"}
    char_counts = _sum_by_element(elements, blocks, _count_non_link_chars)
    exempt = _with_ancestors(elements, mains | (articles & with_h1))
    exempt |= _with_descendants(elements, mains | articles) & with_h1
    exempt |= {
        el
        for el in _with_descendants(elements, articles) & with_heading
        if el.tag == "header"
    }
    exempt |= {
        el
        for el in with_h1
        if 2 * char_counts[el] > char_counts[None] and el.tag != "header"
    }
    exempt |= {
        el
        for el in _with_descendants(elements, mains | articles)
        if el.tag in _TABLE_HEADER_TAGS
    }
    exempt |= {
        el for el in elements if el.tag == "footer" and el.parent.tag in _QUOTE_TAGS
    }
    with_prose = {el.parent for el in elements if el.tag == "p" and char_counts[el]}
    prose_containers = {el for el in with_prose if el.tag not in _PAGE_TAGS}
    exempt |= {
        el for el in with_h1 if el.tag == "header" and el.parent in prose_containers
    }

    flagged = {el for el in elements if el.is_furniture} | _find_boilerplate_sections(
        blocks
    )
    # Per the HTML standard, a nested article is a comment on the outer one or related content.
    in_main_article = _with_descendants(elements, articles & with_h1 & with_prose)
    flagged |= {el for el in articles if el.parent in in_main_article}
    boilerplate = _with_descendants(elements, flagged - exempt)
    filtered_blocks = [
        block
        for block in blocks
        if block.element not in boilerplate and not _ADVERT_LABEL.fullmatch(block.text)
    ]
    return list(_drop_boilerplate_runs(filtered_blocks))


def _is_boilerplate_heading(block: Block) -> bool:
    return block.element.tag in _SUBHEADINGS and bool(
        _BOILERPLATE_HEADING.fullmatch(block.text)
    )


def _drop_boilerplate_runs(blocks: list[Block]) -> Iterator[Block]:
    """Drop a heading such as "12 comments" that has no wrapper element, and the blocks after it.

    The run must follow an article sentence, and ends at a heading of the same or higher rank.
    """
    boilerplate_tag, has_sentence = None, False
    for block in blocks:
        tag = block.element.tag
        if tag in HEADINGS and (not boilerplate_tag or tag <= boilerplate_tag):
            has_sentence = has_sentence and tag != "h1"
            boilerplate_tag = (
                tag if has_sentence and _is_boilerplate_heading(block) else None
            )
        if not boilerplate_tag and (
            block is blocks[0] or not _is_boilerplate_heading(block)
        ):
            has_sentence = has_sentence or (
                tag not in HEADINGS and _ends_sentence(block)
            )
            yield block


def _ends_sentence(block: Block) -> bool:
    return bool(_SENTENCE_END.search(block.text[-_MAX_BYLINE_CHARS:]))


def _first_block_by_element(blocks: list[Block]) -> dict[Element, Block]:
    """Map each non-empty element to the first block in its subtree."""
    first_blocks = {}
    for block in blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    return first_blocks


def _find_boilerplate_sections(blocks: list[Block]) -> set[Element]:
    """Find elements that start with a heading such as "12 comments", unless it starts the page."""
    headings = set(filter(_is_boilerplate_heading, blocks[1:]))
    sections = {
        element
        for element, block in _first_block_by_element(blocks).items()
        if block in headings
    }
    return sections - {block.element for block in headings}


def _drop_comment_threads(
    elements: list[Element], blocks: list[Block], headline: Block
) -> list[Block]:
    """Drop unlabelled comments: siblings with the same path, each a byline followed by text.

    Only searches outside the headline's parent, and only if that parent has sentences of its own.
    """
    article_elements = _with_descendants(elements, {headline.element.parent})
    body_blocks = (
        block
        for block in blocks
        if block.element in article_elements and block is not headline
    )
    if not any(map(_ends_sentence, body_blocks)):
        return blocks
    article_elements |= _with_descendants(
        elements, {el for el in headline.element.lineage() if el.tag == "article"}
    )

    char_counts = _sum_by_element(elements, blocks, _count_non_link_chars)
    entries = defaultdict(set)
    for element, first_block in _first_block_by_element(blocks).items():
        is_byline = (
            len(first_block.text) <= _MAX_BYLINE_CHARS
            and first_block.element.tag not in HEADINGS
        )
        if (
            is_byline
            and char_counts[element] > 2 * len(first_block.text)
            and element.tag in _ENTRY_TAGS
        ):
            entries[element.parent, element.path].add(element)
    thread_entries = {
        el
        for siblings in entries.values()
        if len(siblings) >= _MIN_THREAD_ENTRIES
        for el in siblings
    }
    comments = _with_descendants(
        elements, thread_entries - _with_ancestors(elements, article_elements)
    )
    return [block for block in blocks if block.element not in comments]


def _select_main_blocks(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Return the blocks of an `article` or `main` with a leading heading and most of the text.

    In that case, a top-level heading in another branch of the page is the site name.
    """
    char_counts = _sum_by_element(elements, blocks, _count_non_link_chars)
    in_h1_parent = _with_descendants(
        elements, {el.parent for el in elements if el.tag == "h1"}
    )
    mains = {
        element
        for element, first_block in _first_block_by_element(blocks).items()
        if element.tag in _MAIN_TAGS and first_block.element.tag in HEADINGS
        if element not in in_h1_parent and 2 * char_counts[element] > char_counts[None]
    }
    in_main = _with_descendants(elements, mains)
    return [block for block in blocks if block.element in in_main]


def _find_headline(blocks: list[Block]) -> Block | None:
    """Return the `h1` followed by the most text. One above a menu is skipped as the site name."""
    lengths, heading = defaultdict(int), None
    for index, block in enumerate(blocks):
        if block.element.tag == "h1" and (
            not heading or heading.element is not block.element
        ):
            next_blocks = blocks[index + 1 : index + 1 + _MIN_MENU_LINKS]
            is_above_menu = (
                sum(not _count_non_link_chars(other) for other in next_blocks)
                == _MIN_MENU_LINKS
            )
            heading = None if is_above_menu else block
        if heading:
            lengths[heading] += _count_non_link_chars(block)
    return max(lengths, key=lengths.get, default=None)


def _compute_anchor_distances(
    elements: list[Element], anchor: Element
) -> dict[Element, int]:
    """Count levels from `anchor` to its common ancestor with each element in its article or page."""
    distances = {}
    for levels, ancestor in enumerate(anchor.lineage()):
        distances[ancestor] = max(levels - 1, 0)
        if ancestor.tag in _MAIN_TAGS:
            break
    for element in elements:
        if element not in distances and element.parent in distances:
            distances[element] = distances[element.parent]
    return distances


BlocksByPath = dict[tuple[int, int], list[Block]]


def _group_by_path(
    blocks: list[Block], distances: dict[Element, int] | None = None
) -> BlocksByPath:
    """Group blocks by tag path and distance. Distance separates columns with identical markup."""
    paths = defaultdict(list)
    for block in blocks:
        paths[block.element.path, distances[block.element] if distances else 0].append(
            block
        )
    return paths


def _link_density(blocks: list[Block]) -> float:
    return sum(block.link_chars for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _compute_content_score(blocks: list[Block]) -> float:
    """Return the geometric mean of a path's text length and punctuation, per block and per parent.

    An article's paragraphs are siblings, whereas each teaser or comment has its own parent.
    """
    text_length = sum(map(_count_non_link_chars, blocks))
    punctuation_count = 1 + sum(
        len(_PUNCTUATION.findall(block.text)) for block in blocks
    )
    parent_count = len({block.element.parent for block in blocks})
    return math.sqrt(text_length * punctuation_count / (len(blocks) * parent_count))


def _score_paths(
    blocks: list[Block], paths: BlocksByPath, config: ExtractionConfig
) -> dict[tuple, float]:
    """Return each path's content score after distance decay and Gaussian smoothing along the page.

    Decay starts beyond the nearest path with a significant score. A neighbour's weight decreases
    with its distance from the block in the tree. Headings only introduce content, so score zero.
    """
    raw_scores = {
        path: _compute_content_score(path_blocks) for path, path_blocks in paths.items()
    }
    min_score = config.decay * max(raw_scores.values())
    min_distance = min(
        distance for (_, distance), score in raw_scores.items() if score >= min_score
    )
    block_scores, distances = {}, {}
    for (path, distance), path_blocks in paths.items():
        decay = config.decay ** max(distance - min_distance, 0)
        block_scores |= dict.fromkeys(path_blocks, raw_scores[path, distance] * decay)
        distances |= dict.fromkeys(path_blocks, distance)

    smoothed = {}
    for index, block in enumerate(blocks):
        start = max(index - config.radius, 0)
        window = blocks[start : index + config.radius + 1]
        weights = [
            math.exp(-(offset**2))
            * config.decay ** abs(distances[other] - distances[block])
            for offset, other in enumerate(window, start - index)
        ]
        is_heading = block.element.tag in HEADINGS
        total = sum(
            weight * block_scores[other] for weight, other in zip(weights, window)
        )
        smoothed[block] = 0 if is_heading else total / sum(weights)
    return {
        path: fmean(map(smoothed.get, path_blocks))
        for path, path_blocks in paths.items()
    }


def _find_content_containers(
    elements: list[Element],
    blocks: list[Block],
    content: set[Block],
    headline: Block | None,
) -> set[Element]:
    """Find the article, or else the smallest element, containing all content; never the whole page.

    Includes the headline's siblings if they are further sections or the container is one paragraph.
    """
    counts = _sum_by_element(elements, content, lambda _: 1)
    common_ancestors = [
        el for el in elements if counts[el] == len(content) and el.tag != "p"
    ]
    container = (
        [el for el in common_ancestors if el.tag == "article"] or common_ancestors
    )[-1]
    if container.tag in _PAGE_TAGS:
        return set()
    headline_parent = headline and headline.element.parent
    if (
        container.tag == "article"
        or headline_parent not in common_ancestors
        or headline_parent.tag in _PAGE_TAGS
    ):
        return {container}
    if container.parent is headline_parent and all(
        el.parent is not container for el in elements
    ):
        return {headline_parent}
    sections = {
        el
        for el, first_block in _first_block_by_element(blocks).items()
        if first_block.element.tag == "h2"
    }
    return {container} | {el for el in sections if el.parent is headline_parent}
