"""Training examples for the block labeller, generated from unlabelled pages.

Weak labels are derived from each page's markup. To generalise across sites, each article is
augmented with synthetic layouts, one of which is repeated with its markup hints removed.
"""

import random
from collections.abc import Iterable, Iterator
from html import escape
from itertools import cycle, islice

from footfall.llm.html_blocks import (
    CONTENT_WORDS,
    BOILERPLATE_WORDS,
    UNMARKED,
    Block,
    parse_blocks,
)

MIN_PAGE_SAMPLES = 600
LAYOUTS_PER_PAGE = 2

_PARAGRAPH_CHARS = 80
_PARAGRAPHS_PER_LAYOUT = 12
_MAX_PARAGRAPH_CHARS = 4_000
_NEUTRAL_CLASSES = (
    "box",
    "col",
    "container",
    "inner",
    "layout",
    "left",
    "page",
    "row",
    "text",
    "wrapper",
)
_PROSE_TAGS = ("p", "p", "p", "p", "p", "p", "div", "pre", "blockquote p", "ul li")
_PHRASE_TAGS = (
    "h2",
    "h3",
    "p",
    "div",
    "ul li",
    "ol li",
    "table tr td",
    "figure figcaption",
)

Example = tuple[list[Block], list[bool]]


def labels_from_markup(blocks: list[Block]) -> list[bool]:
    """Label the blocks in the highest-ranked content zone as main text.

    If no block is marked as content, fall back to the unmarked blocks with low link density from
    the first heading or paragraph to the last.
    """
    max_zone = max((block.place.zone for block in blocks), default=UNMARKED)
    if max_zone > UNMARKED:
        return [block.place.zone == max_zone for block in blocks]
    eligible = [
        block.place.zone == UNMARKED and block.link_share < 0.5 for block in blocks
    ]
    prose_indices = [
        i
        for i, block in enumerate(blocks)
        if eligible[i]
        and (block.place.tag in ("h1", "p") or len(block.text) >= _PARAGRAPH_CHARS)
    ]
    article_range = (
        range(prose_indices[0], prose_indices[-1] + 1)
        if prose_indices
        else range(len(blocks))
    )
    return [
        is_eligible and i in article_range for i, is_eligible in enumerate(eligible)
    ]


def generate_training_examples(pages: Iterable[str], seed: int) -> Iterator[Example]:
    """Yield each page and its augmented layouts, oversampling small inputs to ``MIN_PAGE_SAMPLES`` pages."""
    rng = random.Random(seed)
    parsed = list(filter(None, map(parse_blocks, pages)))
    for blocks in islice(cycle(parsed), max(len(parsed), MIN_PAGE_SAMPLES)):
        labels = labels_from_markup(blocks)
        yield blocks, labels
        if article := [block.text for block, is_main in zip(blocks, labels) if is_main]:
            layouts = [
                parse_blocks(_LayoutGenerator(article, rng).page())
                for _ in range(LAYOUTS_PER_PAGE)
            ]
            yield from ((layout, labels_from_markup(layout)) for layout in layouts)
            yield list(map(_strip_markup_hints, layouts[0])), labels_from_markup(
                layouts[0]
            )


def _strip_markup_hints(block: Block) -> Block:
    return block._replace(place=block.place._replace(path=block.place.bare_path))


class _LayoutGenerator:
    """Generates pages that surround an article with random boilerplate built from the article's own words."""

    def __init__(self, article: list[str], rng: random.Random) -> None:
        self._article, self._chance = article, rng

    def page(self) -> str:
        rng = self._chance
        n_paragraphs = rng.randint(1, min(len(self._article), _PARAGRAPHS_PER_LAYOUT))
        parts = [
            self._prose(text) + self._phrases()
            for text in rng.sample(self._article, n_paragraphs)
        ]
        if rng.random() < 0.15:
            return rng.choice(
                (
                    parts[0],
                    self._phrases(),
                    self._words(1, 40),
                    f"<p>{self._words(1, 9)}",
                )
            )
        for pos in (rng.randint(1, len(parts)), len(parts) + 1):
            if rng.random() < 0.4:
                parts.insert(pos, self._furniture())
        if rng.random() < 0.8:
            parts.insert(
                0, _wrap_in_tags([rng.choice(("h1", "h1", "h2"))], self._words(1, 12))
            )
        body = self._marked("".join(parts), ("article", "main"), CONTENT_WORDS)
        body = _wrap_in_tags(
            rng.choice(([], [], ["article"], ["main", "article"])), body
        )
        before, after = (
            "".join(self._furniture() for _ in range(rng.randint(0, 3)))
            for _ in range(2)
        )
        page_html = self._wrapped(before + body + after)
        return _wrap_in_tags(["main"] * (rng.random() < 0.2), page_html)

    def _furniture(self) -> str:
        rng = self._chance
        kind = rng.choice(
            ("menu", "menu", "notice", "notice", "teasers", "comments", "comments")
        )
        items = range(rng.randint(1, 5))
        if kind == "notice":
            content = _wrap_in_tags(["p"] * rng.randint(0, 1), self._words(1, 30))
        elif kind == "comments":
            content = "".join(self._comment() for _ in items)
        else:
            links = (
                _wrap_in_tags(["li", "a"], self._words(1, 2 if kind == "menu" else 10))
                for _ in items
            )
            content = _wrap_in_tags(["h3"], self._words(0, 2)) + _wrap_in_tags(
                ["ul"], "".join(links)
            )
        return self._marked(
            content, ("aside", "footer", "form", "header", "nav"), BOILERPLATE_WORDS
        )

    def _comment(self) -> str:
        rng = self._chance
        author = _wrap_in_tags([rng.choice(("a", "b"))], self._words(0, 2))
        return _wrap_in_tags(
            [rng.choice(("article", "div", "li"))],
            author + self._prose(rng.choice(self._article)),
        )

    def _marked(
        self, content: str, elements: tuple[str, ...], classes: tuple[str, ...]
    ) -> str:
        if self._chance.random() < 0.35:
            return _wrap_in_tags(
                [self._chance.choice(elements)], self._wrapped(content)
            )
        tag = self._chance.choice(("div", "div", "section"))
        return f'<{tag} class="{self._chance.choice(classes)}">{self._wrapped(content)}</{tag}>'

    def _wrapped(self, content: str) -> str:
        """Randomly wrap ``content`` in a ``div`` with a non-semantic class, or return it unchanged."""
        random_class = "".join(self._chance.choices("bcdfgklmnprstvz", k=5))
        class_name = self._chance.choice(
            (self._chance.choice(_NEUTRAL_CLASSES), random_class)
        )
        return (
            f'<div class="{class_name}">{content}</div>'
            if self._chance.random() < 0.4
            else content
        )

    def _prose(self, text: str) -> str:
        link = " " + _wrap_in_tags(["a"], self._words(1, 3))
        content = escape(text[:_MAX_PARAGRAPH_CHARS]) + link * (
            self._chance.random() < 0.15
        )
        return _wrap_in_tags(self._chance.choice(_PROSE_TAGS).split(), content)

    def _phrases(self) -> str:
        """Generate zero or more short elements, such as subheadings, captions or list items."""
        tags = self._chance.choice(_PHRASE_TAGS).split()
        return "".join(
            _wrap_in_tags(tags, self._words(1, 8))
            for _ in range(self._chance.choice((0, 0, 0, 0, 1, 3)))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._chance.choice(self._article)[:_MAX_PARAGRAPH_CHARS].split()
        start = self._chance.randrange(len(words))
        return escape(
            " ".join(words[start : start + self._chance.randint(min_words, max_words)])
        )


def _wrap_in_tags(tags: Iterable[str], content: str) -> str:
    for tag in reversed(list(tags)):
        content = f"<{tag}>{content}</{tag}>"
    return content
