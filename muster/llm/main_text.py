"""Extract a page's main text using tag path text and punctuation ratios (Wu et al. 2013).

Blocks with the same path from the root usually have the same role. Article paths have long blocks
with frequent punctuation, unlike those of menus or notices. Each path's features are fused into one
score, smoothed over the tree so that headings and lists benefit from the surrounding paragraphs,
and compared with a threshold. An article split across several containers is merged first. Elements
marked up as navigation, ads, comments or other boilerplate are excluded.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from muster.llm.arrays import each_value
from muster.llm.html_blocks import Block, Element, parse_page
from muster.runtime.shipping import ship_package

THRESHOLD = 0.5

# Score multipliers for entering a container off the best path, and leaving that path's container.
CONTAINER_ENTRY_DECAY = 0.35
CONTAINER_EXIT_DECAY = 0.3

# Score multiplier for paths inside <article> or <main>, or in the page title's container.
LANDMARK_BONUS = 4.0

MAX_LINK_DENSITY = 0.7
PUNCTUATION = re.compile("[,.:;!?…、。，：；！？،؟।]")


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace each row's ``html`` with the extracted article ``text``, without a shuffle.

    Character references are decoded, and whitespace and block boundaries collapse to one space.
    There is no limit on page length or nesting depth. Null or empty pages, and pages without an
    article, produce an empty string. Ties go to the first path. An existing ``text`` column is
    overwritten.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf(StringType())
    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html or "", threshold) for html in each_value(batch)),
            pa.string(),
        )

    return pages.withColumn("text", extract_batch(F.col("html").cast("string"))).drop(
        "html"
    )


class TextNode(NamedTuple):
    text: str
    linked: int
    owner: Element


@dataclass(eq=False)
class TagPath:
    """Text nodes that share the same tag path from the root."""

    nodes: list[TextNode]

    @property
    def link_share(self) -> float:
        return sum(node.linked for node in self.nodes) / sum(
            len(node.text) for node in self.nodes
        )

    def fused_score(self) -> float:
        """Return the geometric mean of non-link length and punctuation, in total and per node."""
        length = sum(max(len(node.text) - node.linked, 0) for node in self.nodes)
        num_punct = 1 + sum(len(PUNCTUATION.findall(node.text)) for node in self.nodes)
        num_nodes = len(self.nodes)
        return (
            math.prod(
                (length, length / num_nodes, num_punct, 1 + num_punct / num_nodes)
            )
            ** 0.25
        )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    elements, blocks = parse_page(html)
    nodes = _extract_text_nodes(elements, blocks)
    paths = _group_by_tag_path(elements, nodes)
    title = next((node.owner for node in nodes if node.owner.tag == "h1"), None)
    landmarks = _collect_subtrees(
        elements, {el for el in elements if el.tag in ("article", "main")}
    )
    near_title = _collect_subtrees(
        elements, {_find_container(title)} if title else set()
    )

    scores = {}
    for path in paths:
        owner = path.nodes[0].owner
        bonus = LANDMARK_BONUS ** ((owner in landmarks) + (owner in near_title))
        scores[path] = path.fused_score() * (1 if owner is title else bonus)
    best = max(scores, key=scores.get, default=None)
    if not scores.get(best):
        return ""

    article_paths = [
        best,
        *_find_continuation_paths(elements, scores, best, title, threshold),
    ]
    merged_path = TagPath([node for path in article_paths for node in path.nodes])
    proximity, affinity = _smoothing_weights(elements, merged_path, title)
    selected = set()
    for path, score in scores.items():
        if (
            path is best
            or path.link_share <= MAX_LINK_DENSITY
            or path.nodes[0].owner is title
        ):
            for owner in (node.owner for node in path.nodes):
                if (
                    proximity[owner] * ((score / scores[best]) ** 2 + affinity[owner])
                    >= threshold
                ):
                    selected.add(owner)
    return " ".join(node.text for node in nodes if node.owner in selected)


def _extract_text_nodes(elements: list[Element], blocks: list[Block]) -> list[TextNode]:
    """Return a text node for each block that contains non-boilerplate text."""
    links = _collect_subtrees(elements, {el for el in elements if el.tag == "a"})
    boilerplate = _find_boilerplate(elements, blocks, links)
    nodes = []
    for block in blocks:
        runs = [run for run in block.runs if run[1] not in boilerplate]
        if text := " ".join("".join(text for text, _ in runs).split()):
            link_length = sum(
                len(text.strip()) for text, element in runs if element in links
            )
            nodes.append(TextNode(text, link_length, block.owner))
    return nodes


def _find_boilerplate(
    elements: list[Element], blocks: list[Block], links: set[Element]
) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    Suspected boilerplate is exempt if it is a page wrapper, meaning that it contains an <h1> or
    <main> and most of the text.
    """
    landmarks = _collect_subtrees(
        elements, {el for el in elements if el.tag in ("article", "main")}
    )
    site_headers = {el for el in elements if el.tag == "header" and el not in landmarks}
    definite = _collect_subtrees(
        elements, site_headers | {el for el in elements if el.is_furniture}
    )
    lengths = Counter()
    markers = Counter(el for el in elements if el.tag in ("h1", "main"))
    for block in blocks:
        for text, element in block.runs:
            if element not in definite and element not in links:
                lengths[element] += len(text.strip())
    for element in reversed(elements[1:]):
        lengths[element.parent] += lengths[element]
        markers[element.parent] += markers[element]
    wrappers = {
        el for el in elements if markers[el] and 2 * lengths[el] > lengths[elements[0]]
    }
    return definite | _collect_subtrees(
        elements, {el for el in elements if el.is_suspect} - wrappers
    )


def _group_by_tag_path(
    elements: list[Element],
    nodes: list[TextNode],
    column_tags: tuple[str, ...] = ("div", "td"),
) -> list[TagPath]:
    """Group nodes by the tags and classes of their block-level ancestors.

    A classless container or cell with multiple children gets a unique path segment. Otherwise,
    layout columns without classes would share the same path.
    """
    child_counts = Counter(element.parent for element in elements if element.is_block)
    child_counts.update(node.owner for node in nodes)
    segment_ids: dict[tuple, int] = {}
    path_ids = {elements[0]: -1}
    for element in elements[1:]:
        path_ids[element] = parent_id = path_ids[element.parent]
        if element.is_block:
            is_column = element.tag in column_tags and child_counts[element] > 1
            segment = (
                parent_id,
                element.tag,
                element.classes or (element if is_column else None),
            )
            path_ids[element] = segment_ids.setdefault(segment, len(segment_ids))
    nodes_by_path = defaultdict(list)
    for node in nodes:
        nodes_by_path[path_ids[node.owner]].append(node)
    return list(map(TagPath, nodes_by_path.values()))


def _find_continuation_paths(
    elements: list[Element],
    scores: dict[TagPath, float],
    best: TagPath,
    title: Element | None,
    threshold: float,
) -> list[TagPath]:
    """Find paths that continue the best path's text in other containers.

    An <article> is treated as self-contained. Any other path qualifies if its score is close to the
    best, or if it meets two of three criteria: its score without bonuses is close to the best
    path's, the two differ only in classless containers, and both are inside <main> or the title's
    container.
    """
    articles = _collect_subtrees(
        elements, {el for el in elements if el.tag == "article"}
    )
    if best.nodes[0].owner in articles:
        return []
    content_roots = {el for el in elements if el.tag == "main"}
    if title and _find_container(title) is not elements[0]:
        content_roots.add(_find_container(title))
    content_region = _collect_subtrees(elements, content_roots)
    best_subtree = _collect_subtrees(
        elements, {_find_enclosing_containers(elements, best)[0][0]}
    )
    coarse_paths = _group_by_tag_path(
        elements, [node for path in scores for node in path.nodes], ("td",)
    )
    similar_nodes = next(
        set(path.nodes) for path in coarse_paths if best.nodes[0] in path.nodes
    )
    best_fused_score = best.fused_score()

    def is_continuation(path: TagPath) -> bool:
        owner = path.nodes[0].owner
        if owner in best_subtree or owner in articles or owner is title:
            return False
        criteria = (
            (path.fused_score() / best_fused_score) ** 2 >= threshold,
            path.nodes[0] in similar_nodes,
            owner in content_region and best.nodes[0].owner in content_region,
        )
        return (scores[path] / scores[best]) ** 2 >= threshold or sum(criteria) >= 2

    return [
        path
        for path in scores
        if path.link_share <= MAX_LINK_DENSITY and is_continuation(path)
    ]


def _find_enclosing_containers(
    elements: list[Element], path: TagPath
) -> tuple[list[Element], Counter[Element]]:
    """Return the path's enclosing containers, innermost first, and its node count per subtree."""
    node_counts = Counter(node.owner for node in path.nodes)
    for element in reversed(elements[1:]):
        node_counts[element.parent] += node_counts[element]
    common_ancestors = [
        el for el in reversed(elements) if node_counts[el] == len(path.nodes)
    ]
    return [el for el in common_ancestors if el.is_box or el.tag == "td"], node_counts


def _smoothing_weights(
    elements: list[Element], best: TagPath, title: Element | None
) -> tuple[dict[Element, float], dict[Element, float]]:
    """Compute each element's proximity to the best path's container and affinity to that path.

    Proximity decays with each level above the container. Affinity decays with each container
    entered that holds none of the best path's nodes.
    """
    containers, node_counts = _find_enclosing_containers(elements, best)
    article_root = next((el for el in containers if el.tag == "article"), containers[0])

    proximity = {
        el: CONTAINER_EXIT_DECAY**level
        for level, el in enumerate(containers[containers.index(article_root) :])
    }
    affinity = {elements[0]: 1.0}
    for element in elements[1:]:
        proximity.setdefault(element, proximity[element.parent])
        is_off_path = element.is_box and not node_counts[element]
        affinity[element] = affinity[element.parent] * (
            CONTAINER_ENTRY_DECAY if is_off_path else 1
        )
    if title and elements.index(title) < elements.index(best.nodes[0].owner):
        proximity[title], affinity[title] = proximity[title] / CONTAINER_EXIT_DECAY, 1.0
    return proximity, affinity


def _find_container(element: Element) -> Element:
    while not element.is_box:
        element = element.parent
    return element


def _collect_subtrees(elements: list[Element], roots: set[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    collected = set(roots)
    for element in elements:
        if element.parent in collected:
            collected.add(element)
    return collected
