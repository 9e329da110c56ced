"""Tests for HTML block splitting, the LSTM, and main-text extraction from unseen pages.

All pages in this file are synthetic.
"""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal
from themeloom.llm import jobs, lstm
from themeloom.llm.html_blocks import ROLE_WORDS, split_blocks
from themeloom.llm.html_extraction import (
    LabellerConfig,
    extract_main_text,
    fit_block_labeller,
)
from themeloom.llm.page_layouts import generate_example_pages
from themeloom.runtime import create_small_df

PAGE_SCHEMA = "page_id bigint, html string"
MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("World", "Arts", "Science")
)
LAYOUTS = [
    f"<header><h1>The Daily</h1><nav><ul>{MENU}</ul></nav></header><main><article>"
    "<h1>{title}</h1><p>{first}</p><div class=ad-box>{other}</div><p>{second}</p></article>"
    "<section id=comments><article><p>{other}</p></article></section></main>"
    "<aside><p>{other}</p></aside><footer>{other}</footer>",
    f"<div id=topMenu><ul>{MENU}</ul></div><div class='cookie-notice'><p>{{other}}</p></div>"
    "<div class='row'><div class='post-body'><h2>{title}</h2><div>{first}</div><div>{second}</div>"
    "</div><div class='left sidebar'><p>{other}</p></div></div>"
    "<form><label>Your name</label><input name=n><button>Send</button></form>",
    "<article><header><h1>{title}</h1></header><p>{first}<p>{second}"
    "<div class='reader-comments'><h3>Replies</h3><p>{other}</div></article>",
    f"<table><tr><td><ul>{MENU}</ul><td><h1>{{title}}</h1><p>{{first}}<p>{{second}}</table>"
    "<div><a href=/about>About</a> | <a href=/terms>Terms</a></div>",
    f"<nav><ul>{MENU}</ul></nav><article class='post has-comments'><h1>{{title}}</h1><p>{{first}}"
    "<p>{second}</article><div class='comments has-replies'><p>{other}</div>",
    "<div class='withSidebar menu-open'><div class='entry comments-closed'><h1>{title}</h1>"
    "<p>{first}<p>{second}</div><div class=sidebar><p>{other}</div></div>",
]
MISLEADING_LAYOUTS = [
    "<main class=layout-right-sidebar><h1>{title}</h1><p>{first}<p>{second}</main>"
    "<footer>{other}</footer>",
    "<main class=layout-right-sidebar><article><h1>{title}</h1><p>{first}<p>{second}</article>"
    "<aside><p>{other}</aside></main>",
    "<article><h1>{title}</h1><p>{first}<section id=related-work><p>{second}</section></article>",
    "<article><p>{title}<section id=related-work><p>{first}<p>{second}</section></article>",
    "<form id=aspnetForm><div><h1>{title}</h1><p>{first}<p>{second}</div>"
    "<div class=footer>{other}</div></form>",
    "<form><article><h1>{title}</h1><p>{first}<p>{second}</article><footer>{other}</footer></form>",
    "<article><h1>{title}</h1><p>{first} <span class=ad>Buy our shoes</span> {second}</article>",
    "<article><h1>{title}</h1><p>{first}<div class=dfp-ad>{other}</div><p>{second}"
    "<div class=related-posts><p>{other}</div></article>",
    "".join(f"<made-up{n}>" for n in range(70))
    + "<article><h1>{title}</h1><p>{first}<p>{second}</article>",
]


@pytest.fixture(scope="module")
def labeller(spark, corpus):
    return fit_block_labeller(jobs.read_table(spark, corpus.path, "pages"))


def normalize_whitespace(text):
    return " ".join(text.split())


def article_text(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return normalize_whitespace(html.unescape(re.sub("<[^>]*>", " ", article)))


def extract_texts(spark, labeller, pages):
    pages_df = with_conflicting_columns(
        create_small_df(spark, enumerate(pages), PAGE_SCHEMA), "text n_chars"
    )
    rows = extract_main_text(pages_df, labeller).orderBy("page_id").collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>un<b>bro</b>ken\n\t line<br>two<p>next", ["unbroken line two", "next"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy;</p>", ["<p> &amp; é😀 ©"]),
        (
            "<title>t</title><SCRIPT>'</p>x'</Script >a<style>p{}</style><!-- <p>b -->c",
            ["ac"],
        ),
        ('<div title="a > b">1 < 2</div></span></table><hr>end', ["1 < 2", "end"]),
        ("<p>cut off<script>for ever", ["cut off"]),
        ("<p>cut off<a href='x", ["cut off"]),
    ],
)
def test_splits_page_into_text_blocks(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_handles_deep_nesting_and_oversized_character_reference():
    (block,) = split_blocks(
        "".join(f"<t{n}>" for n in range(20_000)) + f"&#{'9' * 5000};"
    )
    assert block.text == "\ufffd" and len(block.path.tokens) < 100


def test_paths_handle_implied_and_missing_end_tags():
    page = "<nav><ul><li><a>a</a><li>b</nav><div class=mainContent><p><b>c<p>d</div>e"
    actual = [
        (b.path.tag, b.path.nearest & {*ROLE_WORDS}, b.link_share)
        for b in split_blocks(page)
    ]
    menu = ("li", {"furniture"})
    content = ("p", {"story"}, 0)
    assert actual == [(*menu, 1), (*menu, 0), content, content, ("", set(), 0)]


def test_landmark_tag_is_detected_at_any_nesting_depth():
    (block,) = split_blocks("".join(f"<t{n}>" for n in range(500)) + "<article>text")
    assert "article" in block.path.tokens


def test_suspected_inline_boilerplate_is_split_out_with_spacing_preserved():
    page = "<p>un<span class=ad>a<span>b</span></span> c<span class=ad>d<p>e<span class=x>f</span>"
    actual = [(b.text, b.spaced, bool(b.path.doubts)) for b in split_blocks(page)]
    ad_blocks = [("a", False, True), ("b", False, True)]
    remaining_blocks = [("c", True, False), ("d", False, True), ("ef", True, False)]
    assert actual == [("un", True, False), *ad_blocks, *remaining_blocks]


@given(
    st.lists(st.sampled_from([*"<>/=\"' &#;!-ap", "<p", "</", "script", "<!--", "div"]))
)
def test_arbitrary_markup_yields_normalized_non_empty_blocks(fragments):
    assert all(
        block.text == normalize_whitespace(block.text) != ""
        for block in split_blocks("".join(fragments))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = lstm.Weights(
        *(param.astype(float) for param in lstm.init_weights(5, 3, rng))
    )
    lengths = np.array([2, 0, 5, 1])
    features = rng.normal(scale=5, size=(8, 5))
    labels = rng.integers(2, size=8)

    def compute_loss():
        probs = lstm.predict_proba(weights, lstm.embed(weights, features), lengths)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for param, grad in zip(
        weights, lstm.compute_gradients(weights, features, lengths, labels)
    ):
        for idx in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[idx], abs=1e-5
            )


def reference_direction_logits(inputs, gate_weights, gate_bias, output_weights):
    """Yield one LSTM direction's contribution to the logit at each time step."""
    hidden = cell = np.zeros(len(output_weights))
    for vector in inputs:
        *logits, candidate = np.split(
            np.append(vector, hidden) @ gate_weights + gate_bias[0], 4
        )
        input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(logits)))
        cell = forget_gate * cell + input_gate * np.tanh(candidate)
        hidden = output_gate * np.tanh(cell)
        yield hidden @ output_weights[:, 0]


def test_batched_forward_pass_matches_per_sequence_reference():
    rng = np.random.default_rng(3)
    weights = lstm.Weights(
        *(param.astype(float) for param in lstm.init_weights(5, 4, rng))
    )
    sequences = [rng.normal(size=(size, 4)) for size in (3, 0, 9, 1, 9)]
    expected = []
    forward, backward = zip(weights.gates, weights.gate_bias, weights.output)
    for inputs in sequences:
        logits = [*reference_direction_logits(inputs, *forward)], [
            *reference_direction_logits(inputs[::-1], *backward)
        ][::-1]
        expected += [
            1 / (1 + np.exp(-sum(pair) - weights.output_bias[0]))
            for pair in zip(*logits)
        ]
    actual = lstm.predict_proba(
        weights, np.vstack(sequences), np.array([*map(len, sequences)])
    )
    assert actual == pytest.approx(expected)


def test_lstm_uses_bidirectional_context():
    """Only a marked element's neighbours are positive, and only context can identify them."""
    markers = np.eye(8)[np.random.default_rng(2).integers(1, 7, size=60)]
    labels = (np.roll(markers, 1, axis=1) + np.roll(markers, -1, axis=1)).ravel()
    features = markers.reshape(-1, 1).astype(np.float32)
    lengths = np.full(60, 8)
    weights = lstm.fit(features, lengths, labels, width=8, steps=300, seed=0)
    probs = lstm.predict_proba(weights, lstm.embed(weights, features), lengths)
    assert np.array_equal(probs >= 0.5, labels == 1)


def test_job_extracts_article_text_from_every_page(spark, corpus):
    expected = []
    for page in corpus.rows("pages"):
        text = article_text(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(jobs.extract_pages(spark, corpus.path), expected)


def test_held_out_accuracy_on_unseen_layouts_and_vocabulary(labeller):
    passages = [normalize_whitespace(generate_text(seed, 80)) for seed in range(100)]
    pages = [
        split_blocks(page) for page in generate_example_pages(passages, 200, seed=99)
    ]
    labels = [bool(block.path.label) for page in pages for block in page]
    assert (labeller.is_main(pages) == labels).mean() > 0.97


def test_extracts_main_text_from_handwritten_layouts(spark, labeller):
    title, first, second, other = (
        normalize_whitespace(generate_text(size, size)) for size in (6, 70, 40, 45)
    )
    layouts = [
        *LAYOUTS,
        *(f"<nav><ul>{MENU}</ul></nav>{page}" for page in MISLEADING_LAYOUTS),
    ]
    pages = [
        page.format(title=title, first=first, second=second, other=other)
        for page in layouts
    ]
    assert extract_texts(spark, labeller, pages) == [f"{title} {first} {second}"] * len(
        layouts
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ('<article class="post tag-social">', "</article>"),
        ('<article class="post topic-advertising">', "</article>"),
        ('<div class="elementor-widget-container"><article>', "</article></div>"),
        ('<div class="elementor-widget-container">', "</div>"),
    ],
)
def test_boilerplate_class_names_do_not_drop_article_text(
    spark, corpus, labeller, start, end
):
    pages = [row["html"] for row in corpus.rows("pages")]
    retagged = [
        page.replace("<article>", start).replace("</article>", end) for page in pages
    ]
    assert extract_texts(spark, labeller, retagged) == [*map(article_text, pages)]


def test_retained_inline_element_does_not_split_word(spark, labeller):
    text = normalize_whitespace(generate_text(1, 40))
    page = f"<article><h1>Title</h1><p>{text} re<b class=search-hit>turn</b>ed {text}</article>"
    assert extract_texts(spark, labeller, [page]) == [f"Title {text} returned {text}"]


def test_handles_edge_case_duplicate_and_very_long_pages(spark, labeller):
    paragraphs = [normalize_whitespace(generate_text(seed, 20)) for seed in range(9000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>c</footer>"
    nested_page = "<article>" + "<div>" * 20_000 + f"<p>{paragraphs[0]}"
    pages = [
        None,
        "",
        "<html><script>x</script>",
        f"<nav>{MENU}</nav>",
        nested_page,
        long_page,
        long_page,
    ]
    long_text = " ".join(paragraphs)
    assert extract_texts(spark, labeller, pages) == [
        "",
        "",
        "",
        "",
        paragraphs[0],
        long_text,
        long_text,
    ]


def test_labeller_learns_from_annotated_pages_and_handles_empty_input(spark):
    template = '<h5 data-main-text="1">{}</h5><article><p>{}</article>'
    pages = [template.format(f"wanted {n}", generate_text(n, 30)) for n in range(20)]
    pages_df = create_small_df(spark, enumerate(pages), PAGE_SCHEMA)
    custom_labeller = fit_block_labeller(pages_df, LabellerConfig(layouts=1, steps=40))
    assert extract_texts(
        spark, custom_labeller, [f"<h5>wanted</h5><article><p>{generate_text(50, 30)}"]
    ) == ["wanted"]
    no_data_labeller = fit_block_labeller(
        pages_df.limit(0), LabellerConfig(layouts=20, steps=5)
    )
    assert extract_texts(spark, no_data_labeller, []) == []
