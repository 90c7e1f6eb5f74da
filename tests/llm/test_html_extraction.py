import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import run_corpus_sql, prose, with_conflicting_columns
from tests.llm.web_pages import TEMPLATES, Site
from tests.support import to_sorted_rows
from wordprint.llm.html_blocks import parse_page
from wordprint.llm.html_extraction import extract_main_text, fit_block_labeller
from wordprint.llm.html_features import featurize_blocks
from wordprint.llm.lstm import BiLstm, SequenceBatch, train_lstm
from wordprint.llm.queries import page_texts
from wordprint.sources.tables import create_small_df

PAGES_SCHEMA = "page_id long, html string"
TAGS = "p div li td tr h1 h2 a b span x-ad svg select button article form script body".split()
TAG_TEMPLATES = ("<{}>", "</{}>", "<{} hidden>", "<{} class=ad>", "<{} x='")
MARKUP_FRAGMENTS = [
    *(template.format(tag) for tag in TAGS for template in TAG_TEMPLATES),
    *(
        "text",
        " ",
        "<br>",
        "<hr>",
        "<",
        "<!--",
        "-->",
        "<![x",
        "&#0;",
        "&#" + "9" * 5000 + ";",
    ),
]


@pytest.fixture(scope="module")
def labeller(spark):
    """Return a block labeller trained without real pages or any of the test vocabulary."""
    return fit_block_labeller(create_small_df(spark, PAGES_SCHEMA))


def collect_main_texts(spark, labeller: BiLstm, html_sources: list) -> list[str]:
    pages_df = with_conflicting_columns(
        create_small_df(spark, PAGES_SCHEMA, enumerate(html_sources)), "text n_blocks"
    )
    return [row.text for row in sorted(extract_main_text(pages_df, labeller).collect())]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>wo<b>r</b>d &amp;\n&#233;&lt;i&gt;<br>x<p>next",
            ["word & é<i> x", "next"],
        ),
        ("<title>a</title><script>'</p>'</script><style>b</style><!-- c -->d", ["d"]),
        ("<div>a<p>b</p>c</div><ul><li>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        ("<p>a<span hidden>b</span>c<p style='display: none'>d<p>e", ["ac", "e"]),
        ("<b><p>a</b>b</p></div>1 < 2", ["ab", "1 < 2"]),
        ("<noscript><p>a</p></noscript><select><option>b</select><p>c<b", ["c"]),
    ],
)
def test_parse_page_returns_visible_text_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=40).map("".join))
def test_features_are_finite_for_arbitrary_markup(source):
    page = parse_page(source)
    features = featurize_blocks([page])
    assert len(features) == len(page.blocks) and np.isfinite(features).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(rng.normal(size=param.shape) for param in BiLstm.untrained(3, 4, 2, 0))
    )
    lengths = np.array([2, 0, 5, 1])
    labels = rng.integers(2, size=8)
    batch = SequenceBatch(rng.normal(size=(8, 3)), lengths, labels, rng.random(8))

    def compute_loss() -> float:
        logits = model.logits(batch.inputs, lengths)
        return (np.logaddexp(0, logits) - labels * logits) @ batch.weights

    for param, gradient in zip(model, model.gradient(batch)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            param[index] -= 1e-7


def test_lstm_learns_long_range_dependencies_in_both_directions():
    rng = np.random.default_rng(0)

    def make_span_batch(length: int = 20) -> SequenceBatch:
        span_bounds = np.sort(rng.random((16, length)).argsort()[:, :2])
        inputs = (np.arange(length)[:, None] == span_bounds[:, None]).astype(np.float32)
        labels = (inputs[..., 0] - inputs[..., 1]).cumsum(axis=1).ravel()
        return SequenceBatch(
            inputs.reshape(-1, 2), np.full(16, length), labels, 0 * labels + 0.01
        )

    model = train_lstm(BiLstm.untrained(2, 8, 8, 0), make_span_batch, 200, 0.05)
    inputs, lengths, labels, _ = make_span_batch(40)
    assert ((model.logits(inputs, lengths) > 0) == labels).mean() > 0.99


def test_extracts_article_from_unseen_layouts(spark, labeller):
    sentences = [
        " ".join(prose(seed, 4 + seed % 15)).capitalize() + "." for seed in range(500)
    ]
    for template in TEMPLATES:
        sites = [Site(sentences, seed) for seed in range(30)]
        texts = collect_main_texts(spark, labeller, [template(site) for site in sites])
        actual = Counter(
            (index, word) for index, text in enumerate(texts) for word in text.split()
        )
        expected = Counter(
            (index, word)
            for index, site in enumerate(sites)
            for word in " ".join(site.main).split()
        )
        assert (actual & expected).total() > 0.96 * (
            actual | expected
        ).total(), template.__name__


def test_keeps_sections_regardless_of_id_or_class_and_drops_boilerplate(
    spark, labeller
):
    sentences = [
        " ".join(prose(seed, 8 + seed % 15)).capitalize() + "." for seed in range(500)
    ]
    topics = """results discussion side-effects legal-status binary-search in-popular-culture
        social-impact long-form market-share cookie-recipes related-work ad-hoc-networks
        comments-on-the-method menu-planning header-files author-contributions advertising"""
    comment_template = "<div><a href='/u'>{}</a><p>{}</p><a href='/r'>Reply</a></div>"

    def render_page(site: Site, open_tag: str, close_tag: str, has_intro: bool) -> str:
        return f"""<nav>{site.links()}</nav><article>{site.headline()}
        {site.paragraphs() if has_intro else ""}{open_tag}{site.paragraphs()}{close_tag}
        <div class="share-this-story">{site.links()}</div></article>
        <div id="discussion">{site.several(comment_template)}</div>
        <div class="comments">{site.several(comment_template)}</div>
        <div class="my-sidebar">{site.links(6)}<p>{site.prose(1, 2)}</p></div>"""

    cases = [
        (f'<section id="{topic}">', "</section>", True) for topic in topics.split()
    ]
    cases += [(f'<div class="{topic}">', "</div>", True) for topic in topics.split()]
    cases += [('<div class="entry-content share-enabled">', "</div>", False)] * 3
    sites = [Site(sentences, seed) for seed in range(len(cases))]
    texts = collect_main_texts(
        spark, labeller, [render_page(site, *case) for site, case in zip(sites, cases)]
    )
    expected_texts = (" ".join(site.main) for site in sites)
    assert [
        case
        for case, text, expected in zip(cases, texts, expected_texts)
        if text != expected
    ] == []


def test_keeps_blocks_at_decision_threshold(spark, labeller):
    zero_weight_model = BiLstm(*map(np.zeros_like, labeller))
    assert collect_main_texts(spark, zero_weight_model, ["<nav>a</nav><p>b"]) == ["a b"]


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [" ".join(prose(seed, 1 + seed % 30)) for seed in range(5000)]
    menu = "<nav><a href='/'>Home</a></nav>"
    cases = [
        (None, ""),
        ("", ""),
        (f"{menu}<footer>All rights reserved.</footer>", ""),
        ("Plain text, no markup.", "Plain text, no markup."),
        ("Plain text, no markup.", "Plain text, no markup."),
        ("<div>" * 20_000 + "Deep down.", "Deep down."),
        (
            f"{menu}<article><p>{'<p>'.join(paragraphs)}</article>{menu}",
            " ".join(paragraphs),
        ),
    ]
    assert collect_main_texts(spark, labeller, [page for page, _ in cases]) == [
        text for _, text in cases
    ]
    assert collect_main_texts(spark, labeller, []) == []


def test_extracts_articles_from_full_pages_table(spark, large_tables):
    expected = []
    for page_id, url, source in to_sorted_rows(
        run_corpus_sql(large_tables, "SELECT * FROM pages")
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    actual = [row[:4] for row in to_sorted_rows(page_texts(spark, large_tables))]
    assert len(actual) == len(expected)
    assert len({*actual} & {*expected}) > 0.995 * len(expected)
