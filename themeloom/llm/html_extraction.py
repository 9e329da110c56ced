"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

Each block is encoded as tag path features and a hashed bag of words. A bidirectional LSTM runs
over a page's full block sequence and classifies each block as main text or boilerplate.
Class names are features rather than rules: many training pages have misleading names.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, octet_length, xxhash64

from themeloom.llm import lstm
from themeloom.llm.frames import column, sample_by_hash
from themeloom.llm.html_blocks import NAME_BUCKETS, Block, Path, split_blocks
from themeloom.llm.page_layouts import generate_example_pages
from themeloom.llm.texts import hash_strings, map_texts, split_words, sanitize_text

WORD_BUCKETS = 128

_BLOCKS_PER_STEP = 4096
# Minimum denominator for normalising hashed word counts, so one collision cannot dominate.
_MIN_WORDS = 4
_FALLBACK_PASSAGE = (
    "A page without text of its own is given this sentence to learn from. " * 10
)


@dataclass(frozen=True)
class LabellerConfig:
    """Model size and training limits for the block labeller.

    Training uses a hash-based sample of at most ``max_pages`` pages, each within ``max_page_bytes``
    and ``max_blocks``, plus ``layouts`` synthetic pages that reuse the sampled passages.
    """

    max_pages: int = 200
    max_page_bytes: int = 200_000
    max_blocks: int = 500
    layouts: int = 2000
    width: int = 24
    steps: int = 600
    seed: int = 0


def _extract_path_tokens(path: Path) -> set[str]:
    hints = (
        *(f"nearest:{h}" for h in path.nearest),
        *(f"doubt:{h}" for h in path.doubts),
    )
    return {*path.tokens, *hints, f"leaf:{path.holder}"}


def _page_context_features(page: Sequence[Block]) -> Iterator[tuple]:
    """Yield page-relative features for each block, its sibling group and its region.

    Region features distinguish a real sidebar from a wrapper with a sidebar-like name: the wrapper
    contains the page's headline or the sibling group with the most non-link text.
    """
    sizes = [len(b.text) * (1 - b.link_share) for b in page]
    family_sizes = defaultdict(float)
    for block, size in zip(page, sizes):
        family_sizes[block.family] += size
    max_family_size = max([1, *family_sizes.values()])
    unflagged_size = sum(
        size for block, size in zip(page, sizes) if not block.path.doubts
    )
    cum_sizes, cum_links, cum_headlines, cum_in_largest_family = (
        [*accumulate(values, initial=0)]
        for values in (
            sizes,
            (block.link_share for block in page),
            (block.path.holder == "h1" for block in page),
            (family_sizes[block.family] == max_family_size for block in page),
        )
    )
    total_size = max(cum_sizes[-1], 1)
    for block, size in zip(page, sizes):
        start = block.region.first
        end = block.region.end % len(cum_sizes)
        yield (
            size / max_family_size,
            family_sizes[block.family] / max_family_size,
            unflagged_size / total_size,
            (cum_sizes[end] - cum_sizes[start]) / total_size,
            (cum_links[end] - cum_links[start]) / max(end - start, 1),
            min(end - start, 6) / 3,
            cum_headlines[end] > cum_headlines[start],
            cum_in_largest_family[end] > cum_in_largest_family[start],
            end > start and page[start].path.holder in ("h2", "h3", "h4"),
        )


def _context_feature_matrix(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    return np.array(
        [row for page in pages for row in _page_context_features(page)], np.float32
    )


def _path_vectors(paths: Sequence[Path], path_tokens: dict[str, int]) -> np.ndarray:
    tokens = np.zeros((len(paths), len(path_tokens)), np.float32)
    for row, path in zip(tokens, paths):
        row[
            [
                path_tokens[token]
                for token in _extract_path_tokens(path) & path_tokens.keys()
            ]
        ] = 1
    masks = np.array([path.names for path in paths], np.uint64)
    names = (masks[:, None] >> np.arange(NAME_BUCKETS, dtype=np.uint64)) & 1
    return np.hstack(
        [tokens, names / np.maximum(names.sum(axis=1, keepdims=True), _MIN_WORDS)]
    )


def _block_vectors(
    blocks: Sequence[Block], context: np.ndarray, path_tokens: dict[str, int]
) -> np.ndarray:
    """Build one row per block from its tag path, hashed word, shape and context features."""
    texts, paths, link_densities, closed, opened, *_ = zip(*blocks)
    path_to_id = {}
    path_ids = [path_to_id.setdefault(path, len(path_to_id)) for path in paths]
    path_features = _path_vectors([*path_to_id], path_tokens)
    words = split_words(pc.ascii_lower(pa.array(texts, pa.string())))
    flat_idx = words.owner * WORD_BUCKETS + (
        hash_strings(words.values) % WORD_BUCKETS
    ).astype(int)
    counts = np.bincount(flat_idx, minlength=len(texts) * WORD_BUCKETS).reshape(
        len(texts), -1
    )
    lengths = counts.sum(axis=1)
    depth_deltas = np.minimum([closed, opened], 3) - 1
    shape = np.array(
        [np.log1p(np.minimum(lengths, 200)) / 3, link_densities, *depth_deltas]
    ).T
    word_freqs = counts / np.maximum(lengths, _MIN_WORDS)[:, None]
    return np.hstack(
        [path_features[path_ids], word_freqs, shape, context], dtype=np.float32
    )


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier: its path token-to-index vocabulary and LSTM weights."""

    path_tokens: dict[str, int]
    weights: lstm.Weights

    def is_main(self, pages: Sequence[Sequence[Block]]) -> np.ndarray:
        """Return a boolean main-text mask over the concatenated blocks of all pages."""
        blocks = list(chain.from_iterable(pages))
        context = _context_feature_matrix(pages)
        inputs = np.empty((len(blocks), self.weights.embedding.shape[1]), np.float32)
        for start in range(0, len(blocks), _BLOCKS_PER_STEP):
            rows = slice(start, start + _BLOCKS_PER_STEP)
            vectors = _block_vectors(blocks[rows], context[rows], self.path_tokens)
            inputs[rows] = lstm.embed(self.weights, vectors)
        return (
            lstm.predict_proba(self.weights, inputs, np.array([*map(len, pages)], int))
            >= 0.5
        )

    def main_texts(self, html_pages: pa.Array) -> pa.Array:
        """Return each page's main-text blocks, joined with spaces."""
        known_paths = {}
        pages = [split_blocks(page, known_paths) for page in html_pages.to_pylist()]
        predictions = iter(self.is_main(pages).tolist())
        return pa.array(
            [_join_blocks(zip(page, predictions)) for page in pages], pa.string()
        )


def _join_blocks(labelled_blocks: Iterable[tuple[Block, bool]]) -> str:
    parts, needs_space = [], False
    for block, is_main in labelled_blocks:
        needs_space |= block.spaced
        if is_main:
            parts += [" " * (needs_space and bool(parts)), block.text]
            needs_space = False
    return "".join(parts)


def _derive_labels(blocks: Sequence[Block]) -> list[float]:
    """Derive block labels from explicit annotations, falling back to landmark elements.

    Class names never decide a label: suspected boilerplate inside a landmark is unlabelled (NaN).
    """
    paths = [block.path for block in blocks]
    if any(path.label is not None for path in paths):
        return [float(bool(path.label)) for path in paths]
    landmark = "article" if any("article" in path.tokens for path in paths) else "main"
    return [
        0.0 if landmark not in p.tokens else np.nan if p.doubts else 1.0 for p in paths
    ]


def train_labeller_on_html(
    html_pages: Sequence[str], training: LabellerConfig
) -> BlockLabeller:
    """Train a labeller on the given pages and on synthetic layouts generated from them."""
    sampled_pages = [split_blocks(page) for page in html_pages]
    passages = [
        block.text for page in sampled_pages for block in page if not block.link_share
    ]
    layouts = generate_example_pages(
        passages or [_FALLBACK_PASSAGE], training.layouts, training.seed
    )
    pages = (*sampled_pages, *map(split_blocks, layouts))
    train_pages = [
        p for p in pages if len(p) <= training.max_blocks and 1 in _derive_labels(p)
    ]
    blocks = list(chain.from_iterable(train_pages))
    vocabulary = set().union(
        *map(_extract_path_tokens, {block.path for block in blocks})
    )
    path_tokens = {token: index for index, token in enumerate(sorted(vocabulary))}
    weights = lstm.fit(
        _block_vectors(blocks, _context_feature_matrix(train_pages), path_tokens),
        [*map(len, train_pages)],
        np.concatenate([*map(_derive_labels, train_pages)], dtype=np.float32),
        training.width,
        training.steps,
        training.seed,
    )
    return BlockLabeller(path_tokens, weights)


def fit_block_labeller(
    pages_df: DataFrame,
    training: LabellerConfig = LabellerConfig(),
    html_column: str = "html",
) -> BlockLabeller:
    """Train a block labeller on a sample of pages, which need not be labelled.

    Labels come from a page's ``data-main-text`` attributes if present, and otherwise from its
    ``article`` or ``main`` element. Pages with neither only supply text for the synthetic layouts.
    Null pages are ignored, and an empty input trains on synthetic layouts alone.
    """
    valid_df = (
        pages_df.select(column(html_column).alias("html"))
        .filter(octet_length("html").between(1, training.max_page_bytes))
        .withColumn("draw", xxhash64(lit(training.seed), "html"))
        .distinct()
    )
    sample_df = sample_by_hash(valid_df, training.max_pages, pages_df.count()).select(
        sanitize_text("html")
    )
    return train_labeller_on_html([page for (page,) in sample_df.collect()], training)


def extract_main_text(
    df: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space in page order. Long or malformed pages are parsed in full. A null page, or
    one without main text, yields an empty string. Duplicate rows get identical results, an empty
    input returns no rows, and existing ``text`` and ``n_chars`` columns are overwritten.
    """
    text = map_texts(column(html_column), labeller.main_texts, "string")
    return df.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )
