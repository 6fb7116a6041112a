"""Extract the main text of web pages using tag-path ratios.

The paragraphs of an article share a root-to-leaf tag path and contain long, punctuated text. Text length and
punctuation counts are therefore aggregated per path, smoothed over nearby paths so that headings and lists are kept
with their article, and combined into one score. Blocks whose path reaches a threshold are treated as content. Markup
hints, such as class names and article tags, only weight these ratios. Each page is processed independently, so no
shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import sanitize_text, with_fields

# HTML tags grouped by role. All other tags are treated as inline and are not part of a tag path.
_CONTAINER_TAGS = {
    "article",
    "aside",
    "body",
    "center",
    "div",
    "footer",
    "form",
    "header",
    "main",
    "nav",
    "section",
}
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li menu "
    "ol p pre summary table tbody td tfoot th thead tr ul".split()
)
_SKIPPED_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_EXEMPT_TAGS = set(
    "area base body col embed head html img input link main meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_HEADER_NAMES = {"header", "page-header", "site-header"}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# A class, id or role indicates boilerplate if it consists of these words, optionally combined with neutral words.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice "
    "popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_NEUTRAL_WORDS = set(
    "area articles bar block body bottom box buttons container content form global icons inline item left links list "
    "main mobile page post posts primary reader right secondary section signup site slot stories text thread top unit "
    "user widget wrap wrapper".split()
)
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_TAG_START = re.compile("<[A-Za-z/!]")
_PUNCTUATION = re.compile("[.,;:!?、。，！？]")

# A boilerplate paragraph scores below a single character elsewhere. Several can still qualify as content.
_BOILERPLATE_WEIGHT = 0.004
# Per-block caps: one huge block is no stronger evidence of an article than a paragraph of this size.
_FULL_CHARS, _FULL_MARKS = 600, 12
# Minimum number of similar sibling containers to treat as records (e.g. comments or teasers) that share a path.
_MIN_RECORDS = 4


@dataclass(eq=False)
class _Element:
    parent: _Element | None
    tag: str
    classes: str = ""
    weight: float = 1.0
    in_article: bool = False
    is_header: bool = False
    child_tags: list[str] = field(default_factory=list)

    def is_titled(self) -> bool:
        """Return whether this is an implicit article: a non-header container with an h1 and multiple paragraphs."""
        is_candidate = (
            self.tag in ("div", "form", "main", "section", "td") and not self.is_header
        )
        return (
            is_candidate and "h1" in self.child_tags and self.child_tags.count("p") > 1
        )


@dataclass(eq=False)
class _TagPath:
    """A tag path with totals for its text blocks. ``copies`` is the number of repeated records that share the path."""

    parent: _TagPath | None
    tag: str
    number: int
    step_weight: float = 1.0
    weight: float = 1.0
    copies: int = 1
    in_article: bool = False
    is_marked: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    marks: int = 0


class _PageParser(HTMLParser):
    """Parses a page into block-level ``elements`` (parents first) and ``blocks`` of (element, text, link length)."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [_Element(None, "")]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._element = self.elements[0]
        self._parts = []
        self._link_chars = 0
        self._open = Counter()
        self._unread = None
        self._article_has_prose = False
        self._blocks_unread = Counter()
        truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
        self.feed(
            html[: truncated_tag.start() if truncated_tag else None].replace(
                "<![", "<!_["
            )
        )
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unread:
            self._open[tag] += tag == self._unread
            self._blocks_unread[tag] += tag in _BLOCK_TAGS
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._enter(tag, dict(attrs))
        elif tag in _SKIPPED_TAGS or self._label_weight(tag, dict(attrs)) < 1:
            self._unread, self._open[tag], self._blocks_unread = tag, 1, Counter()
        elif tag in ("a", "code"):
            self._open[tag] = 1

    def handle_endtag(self, tag: str) -> None:
        if tag == self._unread:
            self._open[tag] -= 1
            self._unread = tag if self._open[tag] else None
        elif self._unread and (
            self._blocks_unread[tag]
            or self._unread in _SKIPPED_TAGS
            and self._unread != "button"
        ):
            self._blocks_unread[tag] -= 1
        elif tag in _BLOCK_TAGS and self._open[tag]:
            self._end_block()
            self._unread, self._open["a"], self._open["code"] = None, 0, 0
            while self._leave() != tag:
                pass
        elif tag in ("a", "code"):
            self._open[tag] = 0

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)
            self._link_chars += self._open["a"] * len(data.strip())

    def _label_weight(self, tag: str, attrs: dict) -> float:
        """Return an element's weight based on its visibility, class, role and id.

        Names inside code are ignored because they denote token types. A heading's id is ignored because it only
        repeats the heading text.
        """
        if not attrs or tag in _BOILERPLATE_EXEMPT_TAGS:
            return 1.0
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style") or ""):
            return 0.0
        if self._open["pre"] or self._open["code"]:
            return 1.0
        names = [
            attrs.get("class"),
            attrs.get("role"),
            None if tag in _HEADING_TAGS else attrs.get("id"),
        ]
        return (
            _BOILERPLATE_WEIGHT
            if any(map(_is_boilerplate_name, " ".join(filter(None, names)).split()))
            else 1.0
        )

    def _enter(self, tag: str, attrs: dict) -> None:
        parent = self._element
        classes = attrs.get("class") or ""
        is_header = not parent.in_article and not _HEADER_NAMES.isdisjoint(
            [tag, attrs.get("id"), *classes.split()]
        )
        # HTML represents a reader's comment as an article nested in the article it replies to.
        is_reply = tag == "article" and parent.in_article and self._article_has_prose
        tag_weight = (
            0.0
            if tag in _BOILERPLATE_TAGS
            else _BOILERPLATE_WEIGHT if is_reply or is_header or tag == "form" else 1.0
        )
        weight = min(tag_weight, self._label_weight(tag, attrs))
        in_article = parent.in_article or tag == "article"
        self._article_has_prose &= parent.in_article
        self._element = _Element(
            parent,
            tag,
            classes and re.sub(r"\d+", "", classes),
            weight,
            in_article,
            is_header,
        )
        self.elements.append(self._element)
        parent.child_tags.append(tag)
        self._open[tag] += 1

    def _leave(self) -> str:
        tag, self._element = self._element.tag, self._element.parent
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append((self._element, text, min(self._link_chars, len(text))))
            self._article_has_prose |= (
                self._element.in_article and self._element.tag == "p"
            )
        self._parts, self._link_chars = [], 0


def _is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in _NAME_WORD.findall(name)} - _NEUTRAL_WORDS
    return bool(words) and words <= _BOILERPLATE_WORDS


def _exempt_layout_wrappers(elements: list[_Element]) -> None:
    """Restore full weight to the first article and its ancestors, which are layout wrappers rather than boilerplate."""
    visible = {None}
    for element in elements:
        if element.weight and element.parent in visible:
            visible.add(element)
            if (
                element.tag == "main"
                or element.is_titled()
                or element.tag == "article"
                and element.weight == 1
            ):
                while element:
                    element.weight, element = 1.0, element.parent
                return


def _build_tag_paths(elements: list[_Element]) -> dict[_Element, _TagPath]:
    """Map each element to its tag path. Each container gets its own path unless it is a record or is inside one."""

    def get_signature(element: _Element) -> tuple:
        structure = (
            (element.classes, frozenset(element.child_tags))
            if element.tag in _CONTAINER_TAGS
            else None
        )
        return element.tag, element.weight, structure

    signatures = {element: get_signature(element) for element in elements[1:]}
    sibling_counts = Counter(
        (element.parent, signature)
        for element, signature in signatures.items()
        if element.tag in _CONTAINER_TAGS
    )
    paths = {elements[0]: _TagPath(None, "", 0)}
    path_by_key = {}
    for element, signature in signatures.items():
        parent = paths[element.parent]
        n_similar = sibling_counts[element.parent, signature]
        copies = parent.copies * (
            n_similar if n_similar >= _MIN_RECORDS and element.tag != "section" else 1
        )
        key = parent, signature, element if n_similar and copies == 1 else None
        if key not in path_by_key:
            is_marked = parent.is_marked or element.in_article or element.is_titled()
            weights = element.weight, parent.weight * element.weight
            path_by_key[key] = _TagPath(
                parent,
                element.tag,
                len(path_by_key) + 1,
                *weights,
                copies,
                element.in_article,
                is_marked,
            )
        paths[element] = path_by_key[key]
    return paths


def _compute_path_ratios(paths: list[_TagPath], decay: float) -> np.ndarray:
    """Compute each path's weighted non-link text length and punctuation count, in total and per block.

    Totals are averaged over repeated records.
    """
    ratios = np.zeros((len(paths), 4))
    for path in paths:
        if path.blocks:
            weight = path.weight * (decay if path.copies > 1 else 1)
            chars = weight * max(path.prose_chars, 1)
            punctuation = weight * (path.marks + 1)
            ratios[path.number] = (
                chars / path.copies,
                chars / path.blocks,
                punctuation / path.copies,
                punctuation / path.blocks,
            )
    return ratios


def _smooth_ratios(
    paths: list[_TagPath], ratios: np.ndarray, decay: float
) -> np.ndarray:
    """Smooth each path's ratios by taking the maximum over all paths, applying ``decay`` per container in between.

    Containers inside an article add no distance, and a section adds half. Records are not decayed again when
    propagating upward, as their ratios already include the penalty.
    """
    smoothed, edges = ratios.copy(), []
    for path in paths[1:]:
        distance = (path.tag in _CONTAINER_TAGS and not path.parent.in_article) / (
            2 if path.tag == "section" else 1
        )
        up_weight = 1.0 if path.copies > path.parent.copies else decay**distance
        edges.append(
            (
                path.number,
                path.parent.number,
                up_weight,
                decay**distance * path.step_weight,
            )
        )
    for child, parent, up_weight, _ in reversed(edges):
        np.maximum(smoothed[parent], up_weight * smoothed[child], out=smoothed[parent])
    for child, parent, _, down_weight in edges:
        np.maximum(smoothed[child], down_weight * smoothed[parent], out=smoothed[child])
    return smoothed


def score_blocks(
    html: str, threshold: float = 0.4, decay: float = 0.5
) -> list[tuple[str, float]]:
    """Return each text block of a page with the normalized score of its tag path.

    Scores are relative to the highest path score, or to the score of a single character if that is higher.
    An explicit article or a titled container is trusted if its own relative score reaches ``threshold``, which rules
    out teasers. All other paths are then penalized as if they were two containers further away.
    """
    page = _PageParser(html)
    _exempt_layout_wrappers(page.elements)
    path_by_element = _build_tag_paths(page.elements)
    for element, text, link_chars in page.blocks:
        path = path_by_element[element]
        path.blocks += 1
        path.chars += len(text)
        path.link_chars += link_chars
        path.prose_chars += min(len(text) - link_chars, _FULL_CHARS)
        path.marks += min(len(_PUNCTUATION.findall(text)), _FULL_MARKS)

    paths = list(dict.fromkeys(path_by_element.values()))
    scores = (
        _smooth_ratios(paths, _compute_path_ratios(paths, decay), decay).prod(axis=1)
        ** 0.25
    )
    scores *= [_link_density_weight(path) for path in paths]
    is_marked = np.array([path.is_marked for path in paths])
    if is_marked.any() and scores[is_marked].max(initial=1) >= threshold * scores.max():
        scores[~is_marked] *= decay**2
    normalized_scores = scores / scores.max(initial=1)
    # Undo one decay step for titles, which often have their own container next to the article body.
    normalized_scores[
        [path.tag == "h1" and not path.is_marked for path in paths]
    ] /= decay
    return [
        (text, normalized_scores[path_by_element[element].number])
        for element, text, _ in page.blocks
    ]


def _link_density_weight(path: _TagPath) -> float:
    """Down-weight link-heavy paths as menus, even near the article. Headings are exempt because they may self-link."""
    is_menu = path.link_chars >= 0.8 * path.chars and path.tag not in _HEADING_TAGS
    return 0.0 if not path.blocks else _BOILERPLATE_WEIGHT if is_menu else 1.0


def extract_main_text(html: str, threshold: float = 0.4, decay: float = 0.5) -> str:
    """Return the blocks from ``score_blocks`` whose score is nonzero and at least ``threshold``, one per line."""
    return "\n".join(
        text
        for text, score in score_blocks(html, threshold, decay)
        if score and score >= threshold
    )


def extract_text(
    pages: DataFrame, threshold: float = 0.4, decay: float = 0.5
) -> DataFrame:
    """Add ``text``, the main text of the ``html`` column, and ``n_chars``, its length in code points.

    Character references are decoded and whitespace within a block is collapsed. Null pages and pages without content
    yield an empty string. Malformed markup is parsed on a best-effort basis, and long pages are never truncated.
    Duplicate rows are preserved, and empty input returns no rows. Other columns are preserved unless their names
    collide with an output column.
    """

    def extract_batch(html_batch) -> list[tuple[str]]:
        return [
            (extract_main_text(html, threshold, decay),)
            for html in html_batch.to_pylist()
        ]

    extracted = with_fields(pages, sanitize_text("html"), "text string", extract_batch)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
