"""Training data for the block labeller, generated without manual labelling.

Labels are derived from the markup of pages that mark their article with semantic tags. A model trained only on
those pages would overfit to such tags, so their text is also rendered into random synthetic layouts whose regions
have semantic tags, descriptive class names, or neither.
"""

from collections.abc import Iterable
from html import escape
from random import Random
from typing import NamedTuple

from cohortwatch.llm.html_blocks import (
    FEATURE_BITS,
    CLASS_WORDS,
    REGION_TAGS,
    Block,
    leaf_blocks,
)

# Common boilerplate phrases, used alongside the boilerplate extracted from the corpus.
_BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience. By continuing you accept our privacy policy.",
    "© All rights reserved. Terms of use | Privacy | Contact",
    "Subscribe to our newsletter",
    "Advertisement",
    "Share this article",
    "Related posts",
    "Log in to leave a comment",
)


class LabelledPage(NamedTuple):
    """A page's blocks, with one label per block that is True for main text."""

    blocks: list[Block]
    labels: list[bool]


def label_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label non-boilerplate blocks in ``article`` as main text, falling back to ``main``.

    Return None if neither contains any.
    """

    def is_boilerplate(path: int) -> bool:
        return bool(
            path & FEATURE_BITS[".furniture"]
            or path & FEATURE_BITS[".header"]
            and not path & FEATURE_BITS["h1"]
        )

    for region_bit in (FEATURE_BITS["article"], FEATURE_BITS["main"]):
        labels = [
            bool(block.path & region_bit) and not is_boilerplate(block.path)
            for block in blocks
        ]
        if any(labels):
            return LabelledPage(blocks, labels)
    return None


def build_training_pages(
    pages: Iterable[str], n_synthetic: int, seed: int
) -> list[LabelledPage]:
    """Return the ``pages`` that can be labelled from markup, plus ``n_synthetic`` pages generated from their text."""
    parsed = [leaf_blocks(html) for html in pages]
    labelled = [page for page in map(label_by_markup, parsed) if page]
    main_texts = [
        block.text for page in labelled for block, label in zip(*page) if label
    ]
    main_texts = main_texts or [
        block.text for blocks in parsed for block in blocks if len(block.text) > 80
    ]
    boilerplate = [
        block.text
        for page in labelled
        for block, label in zip(*page)
        if not label and not block.linked
    ]
    generator = _SyntheticPageGenerator(
        main_texts or [" ".join(FEATURE_BITS) + "."], boilerplate, Random(seed)
    )
    return labelled + [generator.page() for _ in range(n_synthetic)]


class _SyntheticPageGenerator:
    """Renders texts into random page layouts, recording each block's label as it is generated."""

    def __init__(self, main_texts: list[str], boilerplate: list[str], rng: Random):
        self._prose = main_texts
        self._furniture = boilerplate
        self._random = rng

    def page(self) -> LabelledPage:
        rng = self._random
        self._labels, self._style = [], rng.choice(
            ["semantic", "semantic", "named", "named", "opaque"]
        )
        top = self._regions(
            ["header", "menu", "menu", "notice", "advert", "form", "sidebar"], 4
        )
        middle = self._regions(["menu", "advert", "sidebar"], 1) + self._article()
        middle += self._regions(
            ["comments", "comments", "sidebar", "advert", "form"], 2
        )
        bottom = self._regions(
            ["sidebar", "comments", "advert", "notice", "menu"], 2
        ) + self._region("footer")
        if rng.random() < 0.4:
            middle = (
                f"<main>{middle}</main>"
                if self._style == "semantic"
                else self._box(middle)
            )
        html = top + middle + bottom
        html = self._box(html) if rng.random() < 0.3 else html
        return LabelledPage(
            leaf_blocks(rng.choice(["", *["<html><body>"] * 3]) + html), self._labels
        )

    def _article(self) -> str:
        rng, html = self._random, ""
        if rng.random() < 0.9:
            html = self._leaf(
                rng.choice(["h1", "h1", "h1", "h2"]), self._words(2, 10), True
            )
            if html.startswith("<h1") and rng.random() < 0.2:
                html = self._wrap(
                    "header", html + self._leaf("p", self._words(2, 5), False)
                )
        paragraph_tag = rng.choice(["p", "p", "p", "p", "div"])
        for i in range(rng.choice([1, 2, 3, 5, 8, 20])):
            kind = rng.choices(
                ["text", "heading", "list", "table", "quote", "furniture"],
                [12, 2, 1, 0.4, 1, 2],
            )[0]
            if kind == "text" or not i:
                html += self._leaf(
                    paragraph_tag,
                    rng.choice(self._prose),
                    True,
                    linked=rng.choice([0] * 4 + [0.2]),
                )
            elif kind == "heading":
                html += self._leaf(f"h{rng.randint(2, 6)}", self._words(1, 7), True)
            elif kind == "list":
                outer, inner = rng.choice(
                    [
                        ("ul", "li"),
                        ("ol", "li"),
                        ("dl", "dd"),
                        ("dl", "dt"),
                        ("section", "p"),
                    ]
                )
                items = "".join(
                    self._leaf(inner, self._words(2, 20), True)
                    for _ in range(rng.randint(2, 5))
                )
                html += f"<{outer}>{items}</{outer}>"
            elif kind == "table":
                cells = "".join(
                    self._leaf(rng.choice(["td", "th"]), self._words(1, 4), True)
                    for _ in range(4)
                )
                html += f"<table>{rng.choice(['', '<tbody>', '<thead>'])}<tr>{cells}</table>"
            elif kind == "quote":
                html += self._leaf(
                    rng.choice(["blockquote", "pre", "figcaption"]),
                    rng.choice(self._prose),
                    True,
                )
            elif self._style != "opaque":
                html += self._region(
                    rng.choice(["advert", "sidebar", "form", "notice", "menu"]),
                    telling=True,
                )
        if self._style != "opaque" and rng.random() < 0.2:
            html += self._region(rng.choice(["comments", "footer"]), telling=True)
        return self._wrap(
            "content", self._box(html) if rng.random() < 0.2 else html, telling=True
        )

    def _regions(self, kinds: list[str], max_regions: int) -> str:
        return "".join(
            map(
                self._region,
                self._random.sample(kinds, self._random.randint(0, max_regions)),
            )
        )

    def _region(self, kind: str, telling: bool = False) -> str:
        rng, html = self._random, ""
        if kind in ("header", "sidebar", "comments", "form") and rng.random() < 0.6:
            level = (
                rng.randint(2, 4) if telling or kind != "header" else rng.randint(1, 2)
            )
            html += self._leaf(f"h{level}", self._words(1, 3), False)
        if (
            kind == "menu"
            or kind in ("header", "sidebar", "footer")
            and rng.random() < 0.6
        ):
            tag = rng.choice(["li", "li", "div", "p"])
            max_words = rng.choice([1, 2, 9])
            links = "".join(
                self._leaf(tag, self._words(1, max_words), False, 1)
                for _ in range(rng.randint(1, 6))
            )
            html += f"<ul>{links}</ul>" if tag == "li" else links
        if kind == "comments":
            container = rng.choice(["div", "li", "article"])
            has_author = self._style == "opaque" or rng.random() < 0.6
            for _ in range(rng.randint(1, 4)):
                author = (
                    self._leaf("div", self._words(1, 3), False) if has_author else ""
                )
                html += f"<{container}>{author}{self._leaf('p', rng.choice(self._prose), False)}</{container}>"
        elif kind != "menu":
            for _ in range(rng.randint(0 if html else 1, 2)):
                pool = rng.choice(
                    [
                        self._furniture,
                        _BOILERPLATE_PHRASES,
                        () if self._style == "opaque" else self._prose,
                    ]
                )
                html += self._leaf(
                    rng.choice(["p", "div"]),
                    rng.choice(pool or _BOILERPLATE_PHRASES),
                    False,
                )
        if kind in ("form", "notice") and rng.random() < 0.7:
            html += self._leaf("button", self._words(1, 2), False)
        return self._wrap(kind, html, telling)

    def _wrap(self, kind: str, html: str, telling: bool = True) -> str:
        """Wrap a region in the page's markup style. If ``telling`` is false, sometimes use a generic container."""
        rng = self._random
        if self._style == "opaque" or not telling and rng.random() < 0.2:
            return self._box(html)
        if (
            self._style == "semantic"
            and kind in REGION_TAGS
            and (kind == "content" or rng.random() < 0.7)
        ):
            tag = (
                "main"
                if kind == "content" and rng.random() < 0.3
                else REGION_TAGS[kind][0]
            )
            return f"<{tag}>{html}</{tag}>"
        tag = rng.choice(["div", "div", "section"])
        class_prefix = rng.choice(["", "post" * telling, self._name()])
        return f'<{tag} class="{class_prefix}-{rng.choice(CLASS_WORDS[kind])}">{html}</{tag}>'

    def _box(self, html: str) -> str:
        if self._random.random() < 0.1:
            return f"<table><tr><td>{html}</td></tr></table>"
        return f'<div class="{self._random.choice(["", self._name()])}">{html}</div>'

    def _name(self) -> str:
        return "".join(self._random.choices("bcfghjkqwxz", k=4))

    def _words(self, n_min: int, n_max: int) -> str:
        return " ".join(
            self._random.choice(self._prose).split(maxsplit=n_max)[
                : self._random.randint(n_min, n_max)
            ]
        )

    def _leaf(self, tag: str, text: str, label: bool, linked: float = 0) -> str:
        self._labels.append(label)
        link_end = round(len(text) * linked)
        return (
            f"<{tag}><a>{escape(text[:link_end])}</a>{escape(text[link_end:])}</{tag}>"
        )
