"""Extract the main text of web pages using tag-path ratios.

Article blocks share a small number of tag paths, which contain long, punctuated text. Text length
and punctuation counts are aggregated per path, combined into a score, smoothed over neighbouring
paths and thresholded. See Wu, Li, Hu and Wu, "Web news extraction via path ratios".
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickloom.llm.frames import limit_arrow_batch_size, sanitize_text
from tickloom.llm.html_blocks import HEADING_TAGS, Block, Page, TagPath, parse_page

_PUNCTUATION_RE = re.compile("[.,;:!?、。，；：！？،।]")
# Elements that structure text rather than act as page layout containers.
_INNER_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt li ol p pre section table tbody thead tr ul".split()
)
_PAGE_TAGS = ("", "html", "body")
_POST_TAGS = ("article", "div", "li", "section")
_WRAPPER_TAGS = ("article", "div", "form", "section")
_BYLINE_LENGTH = 60
_WRAPPED_LENGTH = 200
_REGION_WEIGHTS = {"article": 1.0, "main": 0.45, "page": 0.2}
_UNTITLED_WEIGHT = 0.3
_MAX_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Extract each page's main content from `html` into `text`, replacing any existing column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with blank lines in document order. The text is empty for null or empty HTML and for pages with
    only boilerplate, such as menus and ads. Each row is processed in full and independently, in
    linear time, so there is no shuffle and duplicate rows get identical results.

    A path counts as content if its smoothed score is at least `threshold` times the highest score.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), threshold) for html in html_batch),
            pa.string(),
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf(sanitize_text("html")))


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Return the text of a page's content blocks and the headings that directly precede them."""
    page = parse_page(html)
    paths = page.paths
    blocks = _remove_user_comments(page, _remove_boilerplate(page))
    scores = _smooth_path_scores(paths, _score_paths(paths, blocks))
    min_score = threshold * max(scores.values(), default=0)
    texts, precedes_content = [], False
    for block in reversed(blocks):
        is_content_heading = precedes_content and paths[block.path].tag in HEADING_TAGS
        if is_content := is_content_heading or scores.get(block.path, -1) >= min_score:
            texts.append(block.text)
        precedes_content = is_content and paths[block.path].tag != "h1"
    return "\n\n".join(reversed(texts))


def _group_by_path(blocks: Sequence[Block]) -> dict[int, list[Block]]:
    """Group blocks by path ID, with paths in order of first occurrence."""
    grouped = defaultdict(list)
    for block in blocks:
        grouped[block.path].append(block)
    return grouped


def _remove_boilerplate(page: Page) -> Sequence[Block]:
    """Return the blocks outside elements marked as boilerplate.

    Some pages wrap their article in a form or a container with a name like "content-sidebar-wrap".
    If a page has no article or title outside its boilerplate, also keep the first such wrapper that
    has a title and more text than the non-boilerplate blocks, excluding any nested boilerplate.
    """
    paths = page.paths
    content_blocks = [
        block for block in page.blocks if not paths[block.path].furniture_depth
    ]
    if any(
        path.tag in ("article", "h1") and not path.furniture_depth for path in paths
    ):
        return content_blocks
    wrapper_ids = [0] * len(paths)
    for path_id, path in enumerate(paths):
        if path.furniture_depth:
            is_boilerplate_root = (
                path.furniture_depth != paths[path.parent].furniture_depth
            )
            wrapper_ids[path_id] = (
                path_id if is_boilerplate_root else wrapper_ids[path.parent]
            )
    lengths = Counter()
    for block in page.blocks:
        lengths[wrapper_ids[block.path]] += len(block.text) - block.linked_length
    for path, wrapper_id in zip(paths, wrapper_ids):
        is_title = path.tag == "h1" and (
            path.region == "article" or paths[wrapper_id].tag == "form"
        )
        is_long = lengths[wrapper_id] > max(lengths[0], _WRAPPED_LENGTH)
        if is_title and is_long and paths[wrapper_id].tag in _WRAPPER_TAGS:
            return [
                block
                for block in page.blocks
                if wrapper_ids[block.path] in (0, wrapper_id)
            ]
    return content_blocks


def _remove_user_comments(page: Page, blocks: Sequence[Block]) -> Sequence[Block]:
    """Drop unmarked user comments, detected as repeated containers that start with a short byline.

    Nothing is dropped from within an article element, or from a page that contains only comments.
    """
    by_path = _group_by_path(blocks)
    first_paths = {
        path_id: (position, path_id) for position, path_id in enumerate(by_path)
    }
    lengths = Counter(
        {i: sum(len(block.text) for block in group) for i, group in by_path.items()}
    )
    for path_id in range(len(page.paths) - 1, 0, -1):
        if path_id in first_paths:
            parent = page.paths[path_id].parent
            first_paths[parent] = min(
                first_paths[path_id], first_paths.get(parent, first_paths[path_id])
            )
            lengths[parent] += lengths[path_id]
    comment_paths = set()
    for path_id, path in enumerate(page.paths):
        _, first_path_id = first_paths.get(path_id, (0, path_id))
        n_elements = page.elements[path_id]
        has_bylines = (
            first_path_id != path_id
            and page.paths[first_path_id].tag not in HEADING_TAGS
            and len(by_path[first_path_id]) == n_elements > 1
            and lengths[first_path_id]
            <= min(n_elements * _BYLINE_LENGTH, lengths[path_id] / 2)
        )
        is_candidate = (
            path.tag in _POST_TAGS and page.paths[path.parent].region != "article"
        )
        if path.parent in comment_paths or is_candidate and has_bylines:
            comment_paths.add(path_id)
    return [block for block in blocks if block.path not in comment_paths] or blocks


def _score_paths(paths: Sequence[TagPath], blocks: Sequence[Block]) -> dict[int, float]:
    """Score paths by the geometric mean of total and per-block text length and punctuation count.

    Link text is excluded from the length, and paths with high link density are not scored. Paths
    outside the page's main region or outside the title's container are down-weighted.
    """
    scores = {}
    for path_id, group in _group_by_path(blocks).items():
        length = sum(len(block.text) for block in group)
        link_length = sum(block.linked_length for block in group)
        if link_length <= _MAX_LINK_DENSITY * length:
            length -= link_length
            punct_count = 1 + sum(
                len(_PUNCTUATION_RE.findall(block.text)) for block in group
            )
            length_ratio = length / len(group)
            punct_ratio = punct_count / len(group)
            raw_score = (length * punct_count * length_ratio * punct_ratio) ** 0.25
            scores[path_id] = raw_score * _REGION_WEIGHTS[paths[path_id].region]
    titled_paths = {
        paths[path_id].parent for path_id in scores if paths[path_id].tag == "h1"
    }
    titled_paths |= {
        paths[path_id].parent
        for path_id in titled_paths
        if paths[path_id].tag == "header"
    }
    for path_id, path in enumerate(paths):
        if path.parent in titled_paths:
            titled_paths.add(path_id)
    return {
        i: score * (1 if i in titled_paths else _UNTITLED_WEIGHT)
        for i, score in scores.items()
    }


def _smooth_path_scores(
    paths: Sequence[TagPath], scores: dict[int, float]
) -> dict[int, float]:
    """Average each path's score with the highest score in its enclosing containers.

    This boosts headings, lists and quotations that appear between an article's paragraphs.
    """
    containers = [0] * len(paths)
    for path_id, path in enumerate(paths):
        is_inner = path.tag in _INNER_TAGS or paths[path.parent].region == "article"
        containers[path_id] = containers[path.parent] if is_inner else path_id
    max_scores = [0.0] * len(paths)
    for path_id, score in scores.items():
        max_scores[containers[path_id]] = max(max_scores[containers[path_id]], score)
    for path_id, path in enumerate(paths):
        # Text directly under the body is not evidence that the page's containers hold content.
        if path.tag in _INNER_TAGS or paths[path.parent].tag not in _PAGE_TAGS:
            max_scores[path_id] = max(max_scores[path_id], max_scores[path.parent])
    return {
        path_id: (score + max_scores[path_id]) / 2 for path_id, score in scores.items()
    }
