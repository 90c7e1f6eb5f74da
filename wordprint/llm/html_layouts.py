"""Labelled synthetic training pages, generated by filling random layouts with words from a corpus.

Real pages can be labelled only when their markup identifies the article. Synthetic pages cover the
other cases: plain ``div`` and table layouts, missing or misleading class names, and rare boilerplate.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from wordprint.llm.html_blocks import ROLE_KEYWORDS, Page, parse_page

# A private-use character that marks the main text and is stripped after parsing.
_MAIN_TEXT_MARKER = "\ue000"
_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PROSE_ROLES = ("advert", "footer", "notice", "sidebar")
# Made-up examples of boilerplate text, by role.
_STOCK_PHRASES = {
    "menu": ("Home", "About us", "Contact", "News", "Log in", "Next page"),
    "footer": (
        "© All rights reserved.",
        "Privacy policy | Terms of use",
        "Copyright 2020",
    ),
    "notice": (
        "This site uses cookies to improve your experience.",
        "Please enable JavaScript.",
    ),
    "advert": (
        "Advertisement",
        "Sponsored: buy now and save 50%!",
        "Click here for a free trial.",
    ),
    "form": (
        "Subscribe to our newsletter.",
        "Your email address",
        "Search",
        "Leave a reply",
    ),
    "comments": ("12 comments", "Anonymous says:", "Reply", "Posted 3 days ago"),
    "related": ("Related articles", "Share this", "Read more", "Most popular"),
    "byline": ("By our staff | 3 May 2020", "Published 2 hours ago"),
}
_FALLBACK_WORDS = (
    "Some plain words stand in for the text, if a corpus has too few.".split() * 200
)


def generate_synthetic_page(
    words: Sequence[str], rng: Random
) -> tuple[Page, list[bool]]:
    """Return a parsed synthetic page and one label per block, True for main text."""
    elements, blocks = parse_page(
        _SyntheticLayout(max(words, _FALLBACK_WORDS, key=len), rng).page()
    )
    clean_blocks = [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, "") or ".")
        for block in blocks
    ]
    return Page(elements, clean_blocks), [
        _MAIN_TEXT_MARKER in block.text for block in blocks
    ]


class _SyntheticLayout:
    """HTML generator for one synthetic site with randomly chosen markup conventions."""

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self.words, self.random = words, rng
        self.own_tags = rng.choice((0, 0, 0.7, 1))
        self.telling_names = rng.choice((0, 0.7, 1, 1))
        self.vague_names = rng.choice((0, 0, 0.5))
        self.misleading_names = rng.choice((0, 0.3, 0.6))
        self.paragraph_tag = rng.choice(("p",) * 6 + ("div", "div", "br"))

    def page(self) -> str:
        if self.chance(0.15):
            return self.fragment()
        article = self.article() if self.chance(0.97) else ""
        before = self.some(0.15, self.menu, self.advert, self.notice)
        after = self.some(0.25, self.related, self.advert, self.form)
        main_column = before + article + after + self.some(0.5, self.comments)
        if self.chance(0.4):
            tag = "main" if self.chance(self.own_tags) else "div"
            main_column = _render_tag(tag, main_column, self.name("content"))
        columns = [
            self.some(0.25, self.sidebar),
            main_column,
            self.some(0.45, self.sidebar),
        ]
        top = self.some(0.65, self.header, self.menu) + self.some(
            0.3, self.notice, self.advert
        )
        bottom = self.some(0.15, self.advert, self.form, self.menu) + self.some(
            0.85, self.footer
        )
        if not self.own_tags and self.chance(0.25):
            rows = [[top], columns, [self.random.choice((bottom, self.line("footer")))]]
            rendered_rows = (
                "".join(_render_tag("td", cell) for cell in row) for row in rows
            )
            return _render_tag(
                "table", "".join(_render_tag("tr", row) for row in rendered_rows)
            )
        bottom += self.some(0.15, self.notice)
        return self.wrapped(top + self.wrapped("".join(columns)) + bottom)

    def fragment(self) -> str:
        """Render a page with little or no boilerplate, whose main text may be very short."""
        line = _MAIN_TEXT_MARKER + self.text(1, self.random.choice((3, 10, 200)))
        body = self.random.choice((line, line, self.paragraph(), self.article_body()))
        body = self.region("content", body) if self.chance(0.5) else body
        menu, footer = (
            render(True) * self.chance(0.3) for render in (self.menu, self.footer)
        )
        return self.wrapped(menu + self.wrapped(body) + footer)

    def article(self) -> str:
        headline = self.main(
            self.random.choice(("h1",) * 5 + ("h2",)), 1, 14
        ) * self.chance(0.85)
        head = headline + self.some(
            0.2, lambda: self.region("byline", self.phrase("byline"), True)
        )
        if self.chance(0.2):
            head = self.region("header", head)
        body = self.article_body()
        if self.chance(0.3):
            body = _render_tag("div", body, f"{self.name('content')} {self.topic()}")
        tail_renderers = (self.related, self.comments, self.footer, self.form)
        tail = self.some(
            0.08, *(lambda render=render: render(True) for render in tail_renderers)
        )
        if self.chance(0.1 * self.telling_names):
            return f'<div role="main">{head}{body}{tail}</div>'
        if head == headline and self.chance(0.1):
            return head + self.region("content", body + tail)
        return self.region("content", head + body + tail)

    def article_body(self) -> str:
        extra_renderers = (
            *[self.subheading] * 2,
            self.listing,
            self.quote,
            self.table,
            self.inset,
        )
        extra_renderers += (self.section,) * bool(self.misleading_names)
        extra_probability = self.random.choice((0, 0.05, 0.15))

        def render_passage() -> str:
            return self.paragraph() + self.some(extra_probability, *extra_renderers)

        if self.chance(0.25):
            tag = self.random.choice(("section", "div"))

            def render_section() -> str:
                inner_html = self.some(0.7, self.subheading) + self.repeat(
                    1, 4, render_passage
                )
                return _render_tag(tag, inner_html, self.topic()) + self.some(
                    0.2, self.inset
                )

            return self.repeat(1, 5, render_section)
        final_section = self.some(self.misleading_names / 2, self.section)
        return (
            self.repeat(1, self.random.choice((2, 6, 12, 30)), render_passage)
            + final_section
        )

    def section(self) -> str:
        inner_html = self.some(0.6, self.subheading) + self.repeat(1, 4, self.paragraph)
        return _render_tag(
            self.random.choice(("section", "div")), inner_html, self.topic(True)
        )

    def paragraph(self) -> str:
        text = _MAIN_TEXT_MARKER + self.text(
            1, self.random.choice((8, 60, 60, 150, 300))
        )
        if self.chance(0.25):
            text += self.repeat(1, 3, lambda: f" {self.link(1, 4)} {self.text(1, 25)}")
        text += "." * self.chance(0.8)
        if self.paragraph_tag == "p" and self.chance(0.02):
            text = f'<a href="/">{text}</a>'
        return (
            f"{text}<br><br>"
            if self.paragraph_tag == "br"
            else _render_tag(self.paragraph_tag, text)
        )

    def subheading(self) -> str:
        return self.main(self.random.choice(("h2", "h3")), 1, 8)

    def listing(self) -> str:
        return _render_tag("ul", self.repeat(2, 7, lambda: self.main("li", 1, 20)))

    def quote(self) -> str:
        outer_tag, inner_tag = self.random.choice(
            (("blockquote", "p"), ("figure", "figcaption"))
        )
        if self.chance(0.5):
            return _render_tag(outer_tag, self.main(inner_tag, 2, 50))
        return self.main(self.random.choice(("blockquote", "pre")), 2, 60)

    def table(self) -> str:
        n_columns = self.random.randint(2, 4)

        def render_row() -> str:
            return _render_tag(
                "tr", self.repeat(n_columns, n_columns, lambda: self.main("td", 1, 5))
            )

        return _render_tag("table", self.repeat(1, 4, render_row))

    def inset(self) -> str:
        if self.chance(0.15):
            return _render_tag("div", self.links("related"))
        renderers = (
            self.advert,
            self.advert,
            self.related,
            self.sidebar,
            self.form,
            self.notice,
        )
        return self.random.choice((*renderers, self.menu))(True)

    def header(self) -> str:
        site_name = self.link(1, 3) if self.chance(0.5) else self.text(1, 4)
        title = _render_tag(
            self.random.choice(("div", "div", "p", "h1", "h2")), site_name
        )
        extras = self.some(0.35, lambda: self.line("header"), self.menu, self.form)
        return self.region("header", title + extras)

    def menu(self, force_class: bool = False) -> str:
        return self.region("menu", self.links("menu"), force_class)

    def footer(self, force_class: bool = False) -> str:
        lines = self.repeat(1, 2, lambda: self.line("footer"))
        return self.region(
            "footer", lines + self.some(0.4, lambda: self.links("menu")), force_class
        )

    def sidebar(self, force_class: bool = False) -> str:
        def render_widget() -> str:
            blurb = _render_tag("p", self.text(8, 70) + ".")
            body = self.links("related") if self.chance(0.6) else blurb
            return self.wrapped(self.heading("related") + body) + self.some(
                0.2, self.advert
            )

        return self.region("sidebar", self.repeat(1, 3, render_widget), force_class)

    def notice(self, force_class: bool = False) -> str:
        actions = self.some(
            0.35,
            lambda: _render_tag("button", self.text(1, 2)),
            lambda: self.link(1, 3),
        )
        return self.region("notice", self.line("notice") + actions, force_class)

    def advert(self, force_class: bool = False) -> str:
        body = self.line("advert") if self.chance(0.7) else self.link(3, 15)
        return self.region("advert", body, force_class)

    def form(self, force_class: bool = False) -> str:
        fields = self.repeat(
            0, 3, lambda: _render_tag("label", self.text(1, 3)) + "<input>"
        )
        fields += _render_tag("button", self.text(1, 2))
        return self.region(
            "form", self.some(0.6, lambda: self.line("form")) + fields, force_class
        )

    def related(self, force_class: bool = False) -> str:
        def render_teaser() -> str:
            return self.card(
                _render_tag("h3", self.link(3, 9)) + _render_tag("p", self.text(5, 35))
            )

        body = (
            self.links("related")
            if self.chance(0.65)
            else self.repeat(2, 5, render_teaser)
        )
        return self.region("related", self.heading("related") + body, force_class)

    def comments(self, force_class: bool = False) -> str:
        has_author = self.chance(0.8)
        has_links = self.chance(0.4)
        use_cards = self.chance(0.9)
        author_tag = self.random.choice(("div", "p", "h4", "b"))

        def render_comment() -> str:
            author = self.link(1, 2) if has_links else self.phrase("comments", 4)
            body = self.repeat(1, 2, lambda: _render_tag("p", self.text(3, 90) + "."))
            comment = (
                _render_tag(author_tag, author) * has_author
                + body
                + self.link(1, 1) * has_links
            )
            return self.card(comment) if use_cards else comment

        thread = self.heading("comments") + self.repeat(1, 9, render_comment)
        if not use_cards or force_class and not has_author:
            # Only an explicit class name distinguishes these comments from an article section.
            return _render_tag("div", thread, "comments")
        return self.region("comments", thread, force_class)

    def region(self, role: str, inner_html: str, force_class: bool = False) -> str:
        """Wrap a page region in the site's markup; with ``force_class``, its tag or class always shows its role."""
        if role in _SEMANTIC_TAGS and self.chance(self.own_tags):
            return _render_tag(_SEMANTIC_TAGS[role], inner_html, self.name(role))
        tag = "section" if self.chance(self.own_tags / 3) else "div"
        return _render_tag(tag, inner_html, self.name(role, force_class))

    def name(self, role: str, force_class: bool = False) -> str:
        if not (force_class or self.chance(self.telling_names)):
            return ""
        # Inside an article, only structure distinguishes a region with an ambiguous class from a section.
        is_ambiguous = self.chance(self.vague_names) and not (
            force_class and role in _PROSE_ROLES
        )
        return f"{self.random.choice(sorted(ROLE_KEYWORDS[role]))}-{'xyz' if is_ambiguous else 'box'}"

    def topic(self, force_misleading: bool = False) -> str:
        """Return a class name for an article section: either empty or resembling boilerplate."""
        # Oversample comments, which are the hardest to distinguish from article prose.
        role = self.random.choice(
            sorted(ROLE_KEYWORDS.keys() - {"content"}) + ["comments"] * 2
        )
        return f"{min(ROLE_KEYWORDS[role])}-xyz" * (
            force_misleading or self.chance(self.misleading_names)
        )

    def card(self, inner_html: str) -> str:
        is_article = self.chance(self.own_tags * self.telling_names / 3)
        return _render_tag(
            "article" if is_article else self.random.choice(("div", "div", "li")),
            inner_html,
        )

    def wrapped(self, inner_html: str) -> str:
        return (
            self.wrapped(_render_tag("div", inner_html))
            if self.chance(0.35)
            else inner_html
        )

    def links(self, role: str) -> str:
        max_words = 2 if role == "menu" else 10
        if self.chance(0.7):
            return _render_tag(
                "ul",
                self.repeat(2, 8, lambda: _render_tag("li", self.link(1, max_words))),
            )
        return self.repeat(2, 8, lambda: self.link(1, max_words) + " | ")

    def heading(self, role: str) -> str:
        tag = self.random.choice(("h2", "h3", "div"))
        return _render_tag(tag, self.phrase(role, 4)) * self.chance(0.6)

    def line(self, role: str) -> str:
        phrase = self.phrase(
            role, self.random.choice((10, 20, 50))
        ) + "." * self.chance(0.6)
        return _render_tag("p", phrase) if self.chance(0.6) else f"{phrase} "

    def phrase(self, role: str, max_words: int = 8) -> str:
        if role in _STOCK_PHRASES and self.chance(0.3):
            return self.random.choice(_STOCK_PHRASES[role])
        return self.text(1, max_words)

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.text(min_words, max_words)}</a>'

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        return _render_tag(tag, _MAIN_TEXT_MARKER + self.text(min_words, max_words))

    def text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        words = self.words[start : start + self.random.randint(min_words, max_words)]
        return escape(" ".join(words).replace(_MAIN_TEXT_MARKER, "."))

    def some(self, probability: float, *renderers: Callable[[], str]) -> str:
        """Call each renderer with the given probability, in random order, and concatenate the output."""
        shuffled = self.random.sample(renderers, len(renderers))
        return "".join(render() for render in shuffled if self.chance(probability))

    def repeat(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability


def _render_tag(tag: str, inner_html: str, class_name: str = "") -> str:
    return (
        f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        if class_name
        else f"<{tag}>{inner_html}</{tag}>"
    )
