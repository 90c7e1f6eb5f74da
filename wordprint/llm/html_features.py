"""Feature vectors for HTML blocks: tag path bits, hashed words, and numeric context features."""

from collections.abc import Iterator, Sequence
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordprint.llm import texts
from wordprint.llm.html_blocks import BOILERPLATE_MASK, ROLE_BITS, Element, Page

# Tags in the same group share one feature bit.
_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dd dt",
    "td th caption",
    "pre",
    "blockquote",
    "figure figcaption",
    "div center",
    "section",
    "article",
    "main",
    "body",
)
_TAG_BITS = {
    tag: 1 << index for index, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
# Path bitmask layout: the roles and tag groups of a block's ancestors, then the block's own tag group.
_ANCESTOR_SHIFT = len(ROLE_BITS)
_OWN_TAG_SHIFT = _ANCESTOR_SHIFT + len(_TAG_GROUPS)
IN_LANDMARK = 1 << (_OWN_TAG_SHIFT + len(_TAG_GROUPS))
_IN_BOILERPLATE = IN_LANDMARK << 1
# The highest bits hold the role hints, followed by a flag that is set if any hint is present.
_HINT_SHIFT = _IN_BOILERPLATE.bit_length()
IS_HINTED = 1 << (_HINT_SHIFT + len(ROLE_BITS))

N_PATH_BITS = IS_HINTED.bit_length()
N_NUMERIC_FEATURES = 22
N_WORD_BUCKETS = 64
N_FEATURES = N_PATH_BITS + N_NUMERIC_FEATURES + N_WORD_BUCKETS


def encode_tag_paths(page: Page) -> list[int]:
    """Encode each block's path from the root as a bitmask."""
    paths = {None: 0}
    for element in page.elements:
        paths[element] = (
            paths[element.parent]
            | element.roles
            | _TAG_BITS.get(element.tag, 0) << _ANCESTOR_SHIFT
            | IN_LANDMARK * element.is_landmark
            | _IN_BOILERPLATE * bool(element.roles & BOILERPLATE_MASK)
            | element.hints << _HINT_SHIFT
            | IS_HINTED * bool(element.hints)
        )
    elements = (block.element for block in page.blocks)
    return [
        paths[element] | _TAG_BITS.get(element.tag, 0) << _OWN_TAG_SHIFT
        for element in elements
    ]


def featurize_blocks(pages: Sequence[Page]) -> np.ndarray:
    """Return a matrix with ``N_FEATURES`` columns and one row per block, in page order."""
    paths, numeric_features = [], []
    for page in pages:
        page_paths = encode_tag_paths(page)
        paths += page_paths
        numeric_features += _numeric_features(page, page_paths)
    feature_groups = [
        np.array(paths, np.int64)[:, None] >> np.arange(N_PATH_BITS) & 1,
        np.reshape(numeric_features, (len(paths), N_NUMERIC_FEATURES)),
        _hashed_word_features([block.text for page in pages for block in page.blocks]),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _hashed_word_features(block_texts: list[str]) -> np.ndarray:
    """Return each block's smoothed word frequency per hash bucket, centred on the uniform distribution."""
    words = texts.split_words(pc.ascii_lower(pa.array(block_texts, pa.string())))
    n_words = texts.list_lengths(words)
    buckets = (texts.hash_strings(words.flatten()) % N_WORD_BUCKETS).astype(np.int64)
    flat_indices = texts.parent_indices(n_words) * N_WORD_BUCKETS + buckets
    counts = np.bincount(
        flat_indices, minlength=len(block_texts) * N_WORD_BUCKETS
    ).reshape(-1, N_WORD_BUCKETS)
    return (counts - n_words[:, None] / N_WORD_BUCKETS) / (n_words[:, None] + 4)


def _numeric_features(page: Page, paths: list[int]) -> Iterator[tuple]:
    """Yield ``N_NUMERIC_FEATURES`` values per block, each scaled to roughly 0 to 1."""
    root = page.elements[0]
    is_boilerplate = {None: False}
    in_densest = {None: False}
    for element in page.elements:
        is_boilerplate[element] = is_boilerplate[element.parent] or bool(
            element.roles & BOILERPLATE_MASK
        )
    densest = max(
        page.elements,
        key=lambda element: element.n_prose * (not is_boilerplate[element]),
    )
    for element in page.elements:
        in_densest[element] = in_densest[element.parent] or element is densest
    non_boilerplate_paths = [path for path in paths if not path & BOILERPLATE_MASK]
    has_landmark = any(path & IN_LANDMARK for path in non_boilerplate_paths)
    has_content = any(path & ROLE_BITS["content"] for path in non_boilerplate_paths)

    def ancestor_features(element: Element) -> tuple:
        return (
            element.n_chars / root.n_chars,
            element.n_link_chars / element.n_chars,
            min(element.n_prose / max(densest.n_prose, 1), 1),
            element.has_headline,
            element is root,
        )

    previous_depth = 0
    for text, element, n_link_chars, common_ancestor_depth in page.blocks:
        parent = element.parent or root
        yield (
            min(log1p(len(text)) / 7, 1.2),
            n_link_chars / len(text),
            text[-1] in ".!?。",
            min(previous_depth - common_ancestor_depth, 4) / 2,
            min(element.depth - common_ancestor_depth, 4) / 2,
            len(text) / element.n_chars,
            in_densest[element],
            element is densest,
            parent is densest,
            has_landmark,
            has_content,
            root.has_headline,
            *ancestor_features(parent),
            *ancestor_features(parent.parent or root),
        )
        previous_depth = element.depth
