"""Parse an HTML page into containers, each with a normalised path, a content score and text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

import xxhash

from methylmend.llm import html_markup as markup

# Fraction of a container's text score that propagates to its parent.
_DECAY = 0.5
_UNNAMED_STEPS = ("div", "td")
# Score multiplier within an element whose class or id hints at boilerplate.
_BOILERPLATE_HINT_PENALTY = 0.2
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.85
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element with subtree statistics. Only containers have a path segment (``step``).

    ``dropped`` elements are never extracted. ``suspect`` marks likely boilerplate, which is
    excluded from its ancestors' text. A page never votes for a path inside it, but host consensus
    may still select one. ``doubtful`` marks a class or id hint that only lowers scores.
    """

    tag: str
    parent: Element | None = None
    step: str | None = None
    path_key: int = 0
    block_depth: int = 0
    claim: float = markup.NO_CLAIM
    inner_claim: float = markup.NO_CLAIM
    has_blocks: bool = False
    in_article: bool = False
    in_comments: bool = False
    closed: bool = False
    doubtful: bool = False
    suspect: bool = False
    dropped: bool = False
    trust: float = 1.0
    prose: int = 0
    near_prose: float = 0.0
    link_chars: int = 0
    n_links: int = 0

    def lineage(self) -> Iterable[Element]:
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def path(self) -> str:
        return "/".join(
            reversed([element.step for element in self.lineage() if element.step])
        )

    @property
    def score(self) -> float:
        """Content score, based on the length of non-link text.

        The whole subtree counts if the element has a content hint at least as strong as any
        descendant's. Otherwise the score is weighted towards its own paragraphs.
        """
        has_strongest_hint = (
            self.claim > markup.NO_CLAIM and self.claim >= self.inner_claim
        )
        return self.trust * (
            self.claim * self.prose if has_strongest_hint else self.near_prose
        )

    @property
    def holds_claim(self) -> bool:
        return self.inner_claim > markup.NO_CLAIM

    @property
    def is_paragraph(self) -> bool:
        """Whether this counts as its parent's own text: a non-container or an unnamed leaf."""
        return not self.step or (self.step in _UNNAMED_STEPS and not self.has_blocks)


class Page(HTMLParser):
    """A lenient HTML parser that accepts any string and closes open tags much like a browser."""

    def __init__(self, html: str) -> None:
        super().__init__()
        root = Element("body", step="body")
        self._elements, self._open = [root], [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[int, Element, str]] = []
        self._block_no = 0
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
        self.close()
        self._clear_wrappers()
        self._add_up()
        self._claim_by_headline()
        self.containers = [e for e in self._elements if e.step and not e.dropped]

    def best(self) -> Element:
        """Return the highest-scoring container, preferring the outermost on ties."""
        return max(self.containers, key=lambda container: container.score)

    def at_path(self, path_key: int) -> list[Element]:
        """Return the best container at a path, plus same-path siblings unless it is unnamed."""
        matches = [
            container for container in self.containers if container.path_key == path_key
        ]
        if not matches:
            return []
        best = max(matches, key=lambda container: container.score)
        if best.step in _UNNAMED_STEPS:
            return [best]
        return [container for container in matches if container.parent is best.parent]

    def text_of(self, containers: list[Element]) -> str:
        """Return the containers' non-boilerplate text in document order, one block per line."""
        included = set(containers)
        for element in self._elements:
            if element.parent in included and not (element.dropped or element.suspect):
                included.add(element)
        runs = (run for run in self._runs if run[1] in included)
        blocks = (
            "".join(run[2] for run in block)
            for _, block in groupby(runs, itemgetter(0))
        )
        return "\n".join(
            " ".join(words) for block in blocks if (words := block.split())
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in markup.BLOCK_TAGS:
            self._block_no += 1
        if tag in markup.VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in markup.BLOCK_TAGS:
            tags_to_close = ("p", *markup.IMPLIED_END_TAGS.get(tag, ()))
            while self._open[depth := self._open[-1].block_depth].tag in tags_to_close:
                self._close_from(depth)
        elif tag == "a":
            self.handle_endtag(tag)
        element = self._describe(tag, dict(attrs))
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self._elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in markup.BLOCK_TAGS:
            self._block_no += 1
        depths = self._depths[tag]
        if depths and (
            tag not in markup.INLINE_TAGS or depths[-1] > self._open[-1].block_depth
        ):
            self._open[depths[-1]].closed = True
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        n_chars = len(data.strip())
        self._runs.append((self._block_no, element, data))
        if self._depths["a"]:
            element.link_chars += n_chars
        else:
            element.prose += n_chars
            element.near_prose += n_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        element = Element(
            tag, parent, path_key=parent.path_key, n_links=int(tag == "a")
        )
        element.block_depth = (
            len(self._open) if tag in markup.BLOCK_TAGS else parent.block_depth
        )
        # Heading ids repeat the heading text. Names on inline tags or inside code are only styling.
        class_and_id = attributes.get("class"), (
            "" if tag in markup.HEADING_TAGS else attributes.get("id")
        )
        is_style_only = (
            tag in markup.INLINE_TAGS or self._depths["pre"] or self._depths["code"]
        )
        names = (
            []
            if is_style_only
            else [
                n
                for value in class_and_id
                for n in markup.extract_semantic_names(value)
            ]
        )
        tokens = markup.tokenize_names(names)
        element.dropped = parent.dropped or markup.is_boilerplate(tag, attributes)
        element.suspect = markup.is_likely_boilerplate(tag, names, parent.in_article)
        element.doubtful = markup.has_boilerplate_hint(tokens, parent.in_article)
        element.in_comments = parent.in_comments or not tokens.isdisjoint(
            markup.COMMENT_NAMES
        )
        if tag in markup.CONTAINER_TAGS:
            classes, ids = map(markup.extract_template_names, class_and_id)
            element.step = ".".join([tag, *sorted(set(classes or ids))])
            element.path_key = (
                xxhash.xxh64_intdigest(element.step.encode(), parent.path_key) >> 1
            )
            element.claim = markup.score_content_hint(tag, attributes, tokens)
        opens_article = tag == "main" or element.claim >= markup.NAMED_CLAIM
        element.in_article = parent.in_article or opens_article
        return element

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flags on elements that wrap the article, at any depth.

        The article is the ``main`` element if there is one. Otherwise it is a ``suspect`` region
        with both more text and stronger article signals than the page has outside all such regions.
        """
        root = self._elements[0]
        region_by_element = {root: root}
        text_lengths = Counter()
        hint_scores = Counter()
        heading_scores = Counter()
        for element in self._elements:
            if element.parent:
                is_landmark = element.closed and element.tag in markup.LANDMARK_TAGS
                element.dropped |= element.parent.dropped or is_landmark
                region_by_element[element] = (
                    element if element.suspect else region_by_element[element.parent]
                )
            if not element.dropped:
                region = region_by_element[element]
                text_lengths[region] += element.prose
                hint_scores[region] |= 2 * (element.claim >= markup.NAMED_CLAIM)
                if element.tag in markup.HEADING_TAGS:
                    heading_scores[region] = max(
                        heading_scores[region], 1 + (element.tag == "h1")
                    )
        signals = hint_scores + heading_scores
        candidates = [
            r
            for r in signals
            if signals[r] > signals[root] and text_lengths[r] > text_lengths[root]
        ]
        main_elements = [e for e in self._elements if e.tag == "main" and not e.dropped]
        best_region = max(
            (r for r in candidates if not r.in_comments),
            key=text_lengths.get,
            default=root,
        )
        for wrapper in (main_elements[0] if main_elements else best_region).lineage():
            wrapper.suspect = wrapper.doubtful = False

    def _add_up(self) -> None:
        """Aggregate statistics bottom-up, skipping boilerplate, then propagate penalties down."""
        for element in reversed(self._elements[1:]):
            is_link_heavy = element.doubtful and element.link_chars > element.prose
            element.suspect |= (is_link_heavy and not element.holds_claim) or _is_menu(
                element
            )
            if not (element.dropped or element.suspect):
                parent = element.parent
                parent.prose += element.prose
                weight = (
                    1 if element.is_paragraph else _DECAY
                ) * _BOILERPLATE_HINT_PENALTY**element.doubtful
                parent.near_prose += weight * element.near_prose
                parent.has_blocks |= (
                    element.has_blocks or element.tag in markup.BLOCK_TAGS
                )
                parent.link_chars += element.link_chars
                parent.n_links += element.n_links
                if element.prose:
                    parent.inner_claim = max(
                        parent.inner_claim, element.inner_claim, element.claim
                    )
        for element in self._elements[1:]:
            multiplier = (
                0
                if element.suspect
                else _BOILERPLATE_HINT_PENALTY if element.doubtful else 1
            )
            element.trust = min(element.parent.trust, multiplier)

    def _claim_by_headline(self) -> None:
        """Raise the smallest container with the headline and additional text to ``NAMED_CLAIM``."""
        if headline := self._headline():
            candidates = (
                e
                for e in headline.lineage()
                if e.claim >= markup.NAMED_CLAIM
                or (e.step and e.prose > 1.5 * headline.prose)
            )
            if (container := next(candidates, None)) and container.parent:
                container.claim = max(container.claim, markup.NAMED_CLAIM)

    def _headline(self) -> Element | None:
        """Return the longest heading found in the page title, falling back to the first ``h1``.

        Candidates inside an element marked as an article take precedence.
        """
        title, words_by_heading = [], defaultdict(list)
        for _, element, text in self._runs:
            if element.tag == "title":
                title += text.split()
            elif (
                element.tag in markup.HEADING_TAGS
                and element.trust
                and not element.dropped
            ):
                words_by_heading[element] += text.split()
        title = " ".join(title)
        match_lengths = {
            e: e.prose * (" ".join(words) in title)
            for e, words in words_by_heading.items()
        }
        candidates = [
            e
            for e in words_by_heading
            if match_lengths[e] or (e.tag == "h1" and e.prose)
        ]
        return max(
            candidates, key=lambda e: (e.in_article, match_lengths[e]), default=None
        )


def _is_menu(element: Element) -> bool:
    return (
        element.n_links >= _MENU_LINKS
        and element.tag in ("div", "ol", "td", "ul")
        and not element.in_article
        and not element.holds_claim
        and element.link_chars
        >= _MENU_LINK_SHARE * (element.link_chars + element.prose)
    )
