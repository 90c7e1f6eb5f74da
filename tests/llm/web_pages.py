"""Hand-written synthetic page templates for tests, held out from the labeller's training data."""

from random import Random


class Site:
    """Generates text for page templates and records which of it is main content."""

    def __init__(self, sentences: list[str], seed: int) -> None:
        self.sentences = sentences
        self.random = Random(seed)
        self.main = []

    def prose(self, min_sentences: int, max_sentences: int) -> str:
        return " ".join(
            self.random.choices(
                self.sentences, k=self.random.randint(min_sentences, max_sentences)
            )
        )

    def words(self, max_words: int) -> str:
        return " ".join(self.prose(3, 3).split()[: self.random.randint(1, max_words)])

    def kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        return f"<{tag}>{text}</{tag}>\n"

    def headline(self) -> str:
        return self.kept("h1", self.words(8))

    def paragraphs(self, tag: str = "p") -> str:
        return "".join(
            self.kept(tag, self.prose(1, 7)) for _ in range(self.random.randint(3, 9))
        )

    def rich_body(self) -> str:
        return (
            self.paragraphs()
            + self.kept("h2", self.words(4))
            + f"<ul>{''.join(self.kept('li', self.words(9)) for _ in range(3))}</ul>"
            + self.kept("blockquote", self.prose(1, 2))
            + self.paragraphs()
        )

    def links(self, max_words: int = 2) -> str:
        items = (f"<li><a href='/{n}'>{self.words(max_words)}</a>" for n in range(5))
        return f"<ul>{''.join(items)}</ul>"

    def several(self, template: str) -> str:
        count = self.random.randint(1, 6)
        return "".join(
            template.format(self.words(2), self.prose(1, 3)) for _ in range(count)
        )


def semantic(site: Site) -> str:
    return f"""<!doctype html><html><head><title>{site.words(5)}</title></head>
    <body class="single has-sidebar"><div id="cookieBar">{site.prose(1, 2)}<button>OK</button></div>
    <header><h1><a href="/">{site.words(2)}</a></h1><nav>{site.links()}</nav></header>
    <main><article class="post category-social"><header>{site.headline()}</header>
    {site.rich_body()}<div class="ad-slot">{site.prose(1, 1)}</div>{site.paragraphs()}</article>
    <section id="comments">{site.several("<article><h4>{}</h4><p>{}</p></article>")}
    <form><label>{site.words(2)}</label><textarea>{site.words(6)}</textarea></form></section></main>
    <aside><h3>{site.words(2)}</h3><p>{site.prose(2, 3)}</p></aside>
    <footer><p>{site.prose(1, 2)}</p></footer></body></html>"""


def named_divs(site: Site) -> str:
    comment_template = (
        "<div class='comment'><b>{}</b><div class='content'>{}</div></div>"
    )
    return f"""<body><form id="aspnetForm"><div id="header">{site.words(4)}{site.links()}</div>
    <div class="page with-sidebar">
    <div class="sidebar"><p>{site.prose(1, 3)}</p>{site.links(6)}</div>
    <div id="content"><div class="post">{site.headline()}{site.rich_body()}</div>
    <div class="comments">{site.several(comment_template)}</div></div></div>
    <div class="site-footer">{site.prose(1, 2)}</div></form></body>"""


def nameless_divs(site: Site) -> str:
    return f"""<body><div class="x1">{site.links()}</div><div class="x2">{site.prose(1, 1)}</div>
    <div class="x3"><div class="x4">{site.headline()}{site.rich_body()}</div>
    <div class="x5"><h3>{site.words(2)}</h3>{site.links(7)}</div></div>
    <div class="x6">{site.several("<div><div>{}</div><p>{}</p></div>")}</div>
    <div class="x7">&copy; {site.prose(1, 1)}</div></body>"""


def table_layout(site: Site) -> str:
    return f"""<BODY><TABLE><TR><TD colspan=2><a href="/">{site.words(3)}</a>
    <TR><TD width=100>{site.links()}<TD>{site.headline()}{site.paragraphs()}
    <TR><TD colspan=2>{site.words(8)} <a href="/a">{site.words(1)}</a></TABLE>"""


def div_paragraphs(site: Site) -> str:
    return f"""<div role="navigation">{site.links()}</div>
    <div role="main">{site.headline()}{site.paragraphs("div")}</div>
    <div role="contentinfo">{site.prose(1, 2)}</div>"""


def nameless_furniture(site: Site) -> str:
    return f"""<div>{site.links()}</div><div><p>{site.prose(1, 3)}</p></div>
    <article>{site.headline()}{site.paragraphs()}</article>
    <div>{site.several("<div><p>{} {}</p></div>")}</div><div><p>{site.prose(1, 3)}</p></div>"""


def bare_article(site: Site) -> str:
    return f"<html><body>{site.headline()}{site.rich_body()}</body></html>"


TEMPLATES = (
    semantic,
    named_divs,
    nameless_divs,
    table_layout,
    div_paragraphs,
    nameless_furniture,
    bare_article,
)
