"""Main-text extraction from web pages with a recurrent block labeller (after Leonhardt et al., 2020).

A bidirectional LSTM classifies each block of a page, using all the other blocks as context.
No manual labels are needed. It is trained on sampled pages whose markup identifies the article, and
on synthetic layouts filled with words from the same corpus.
"""

from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from wordprint.functions.arrays import lengths_to_offsets, ranges
from wordprint.llm.html_blocks import BOILERPLATE_MASK, ROLE_BITS, Page, parse_page
from wordprint.llm.html_features import (
    IN_LANDMARK,
    IS_HINTED,
    N_FEATURES,
    featurize_blocks,
    encode_tag_paths,
)
from wordprint.llm.html_layouts import generate_synthetic_page
from wordprint.llm.lstm import BiLstm, SequenceBatch, train_lstm
from wordprint.llm.tables import bounded_sample
from wordprint.llm.texts import sum_lists, with_text_features

MAX_SAMPLE_PAGES = 300
MAX_SAMPLE_PAGE_BYTES = 2**18
N_SYNTHETIC_LAYOUTS = 2_000
EMBEDDING_DIM = 48
HIDDEN_DIM = 24
N_STEPS = 900
LEARNING_RATE = 0.015
# Pages per training batch, and the maximum number of consecutive blocks taken from each page.
BATCH_PAGES = 24
BATCH_BLOCKS = 64


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = MAX_SAMPLE_PAGES,
    max_page_bytes: int = MAX_SAMPLE_PAGE_BYTES,
    seed: int = 0,
) -> BiLstm:
    """Train on a seeded sample of at most ``max_pages`` pages of at most ``max_page_bytes`` each.

    Duplicate pages count once. If the sample is empty, only synthetic layouts are used for training.
    """
    eligible_df = pages.select("html").filter(octet_length("html") <= max_page_bytes)
    sample = [
        parse_page(row.html)
        for row in bounded_sample(eligible_df, max_pages, seed).collect()
    ]
    words = [
        word for page in sample for block in page.blocks for word in block.text.split()
    ]
    layout_rng = Random(seed)
    examples = [
        generate_synthetic_page(words, layout_rng) for _ in range(N_SYNTHETIC_LAYOUTS)
    ]
    examples += [
        (page, labels)
        for page in sample
        if any(labels := _derive_labels_from_markup(page))
    ]

    features = featurize_blocks([page for page, _ in examples])
    labels = np.array(
        [label for _, page_labels in examples for label in page_labels], np.float32
    )
    lengths = np.array([len(page_labels) for _, page_labels in examples if page_labels])
    offsets = lengths_to_offsets(lengths)
    batch_rng = np.random.default_rng(seed)

    def sample_batch() -> SequenceBatch:
        page_ids = batch_rng.integers(len(lengths), size=BATCH_PAGES)
        seq_lengths = np.minimum(lengths[page_ids], BATCH_BLOCKS)
        block_ids = ranges(
            offsets[page_ids] + batch_rng.integers(lengths[page_ids] - seq_lengths + 1),
            seq_lengths,
        )
        weights = np.full(len(block_ids), 1 / len(block_ids), np.float32)
        return SequenceBatch(
            features[block_ids], seq_lengths, labels[block_ids], weights
        )

    network = BiLstm.untrained(N_FEATURES, EMBEDDING_DIM, HIDDEN_DIM, seed)
    return train_lstm(network, sample_batch, N_STEPS, LEARNING_RATE)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add ``text``, ``n_blocks`` and ``n_main_blocks`` columns, computed from each page's full ``html``.

    The text is the article and its headline, excluding menus, headers, footers, sidebars, notices,
    adverts, forms, comments, and anything a browser would not render. Its blocks are joined in
    page order with a single space; a block with probability exactly 0.5 is kept. A page that is
    null, empty or has no article yields an empty text, and empty input yields no rows. Existing
    columns with these three names are overwritten. No shuffle is required.
    """
    schema = "text string, n_blocks long, n_main_blocks long"
    return with_text_features(
        pages, "html", lambda chunk: _extract_chunk(chunk, labeller), schema
    )


def _extract_chunk(chunk: pa.Array, labeller: BiLstm) -> list:
    raw_pages = chunk.cast(pa.binary()).to_pylist()
    pages = [parse_page(raw_page.decode(errors="replace")) for raw_page in raw_pages]
    n_blocks = np.array([len(page.blocks) for page in pages])
    is_main = labeller.logits(featurize_blocks(pages), n_blocks) >= 0
    main_texts = [
        " ".join(block.text for block in compress(page.blocks, page_mask))
        for page, page_mask in zip(pages, np.split(is_main, n_blocks.cumsum()))
    ]
    return [pa.array(main_texts, pa.string()), n_blocks, sum_lists(is_main, n_blocks)]


def _derive_labels_from_markup(page: Page) -> list[bool]:
    """Label each block as main text if the markup places it in the article and outside boilerplate.

    Returns no labels if any such block is ambiguous because an element name hints at boilerplate.
    """
    # An article's header is boilerplate, except for the headline it contains.
    exempt_roles = (
        ROLE_BITS["header"] * (block.element.tag == "h1") for block in page.blocks
    )
    paths = encode_tag_paths(page)
    labels = [
        bool(path & IN_LANDMARK) and not path & BOILERPLATE_MASK & ~roles
        for path, roles in zip(paths, exempt_roles)
    ]
    return [] if any(path & IS_HINTED for path in compress(paths, labels)) else labels
