"""Tests for main text extraction. The pages here are synthetic, and some are intentionally malformed."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinlake.llm.extraction import (
    UNDECLARED,
    TokenWeights,
    find_best_region,
    extract_main_text,
    fit_token_weights,
)
from clinlake.llm.html_tokens import LINK_WORD, WORD, tokenize
from clinlake.llm.queries import page_texts, read_table
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import multiset, create_df, get_physical_plan, collect_rows

PAGES_SCHEMA = "page_id long, html string, article string"
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
CASES = {
    None: "",
    "": "",
    "<nav>only a menu</nav><script>x": "",
    "just  text, 1 < 2": "just text, 1 < 2",
    "<p>a&nbsp;\n b&amp;lt; &#x1F600;<b>c</b>d<br>e<!-- <p>no</p> -->f</p>": "a b&lt; 😀cd\nef",
    f"<nav>{MENU_HTML}<ARTICLE title='a>b'><P>Unclosed<p>menu": "Unclosed\nmenu",
    f"<form><div class=has-sidebar><main><p>Wrapped</p></main><p>{generate_text(1, 300)}</p></div></form>": "Wrapped",
    (
        f'<title>Site</title><header>Site name</header><div id="cookie-bar">{generate_text(2, 80)}</div>'
        "<article><header><h1>Title</h1></header><p>One <a href=#>link</a>.</p>"
        f'<div class="box ad"><div>{generate_text(3, 40)}</div></div><script>let s = "</p>";</script><ul><li>x<li>y</ul>'
        '<form><label>Mail</label></form><p style="display: none">hidden</p><table><tr><td>Z</table>'
        f'<section class="comments"><article>{generate_text(4, 200)}</article></section></article>'
        f"<article><a href=#>{generate_text(5, 30)}</a></article><div>{generate_text(6, 500)}</div><footer>Legal</footer>"
    ): "Title\nOne link.\nx\ny\nZ",
    f'<div id=content><div class="post tag-ads"><div>A</div><div>B</div></div><p>{generate_text(9, 50)}</p></div>': "A\nB",
    f"<div>{MENU_HTML}</div><div><p>{generate_text(7, 60)}</p><p>{generate_text(8, 60)}</p></div><div>{MENU_HTML}</div>": (
        f"{generate_text(7, 60)}\n{generate_text(8, 60)}"
    ),
}


def run_extraction(pages: list, weights: TokenWeights) -> list[str]:
    rows = collect_by_id(
        extract_main_text(
            create_df(PAGES_SCHEMA, list(enumerate(pages))), weights
        ).drop("html"),
        "page_id",
    )
    return [rows[page_id]["text"] for page_id in range(len(pages))]


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_token_weights(read_table(spark, sample_dir, "pages"))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_best_region_returns_maximum_subarray(scores):
    region_sums = [
        sum(scores[start:end])
        for start, end in itertools.combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[index] for index in find_best_region(scores)) == max(
        [0, *region_sums]
    )


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "a",
                "article",
                "nav",
                " ",
                '="',
                "<!--",
                "&#",
                "9",
                "/",
            ]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_token_text_never_exceeds_markup_length(fragments):
    assert sum(len(token.text) for token in tokenize("".join(fragments))) <= len(
        "".join(fragments)
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = page_texts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_rows(result_df) == multiset(*expected)


def test_learned_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weight > 0) == token_type.startswith((WORD, LINK_WORD))
        for (_, token_type), weight in weights.learned.items()
    )
    assert weights.learned[UNDECLARED, "li"] < -1 < weights.learned[UNDECLARED, "p"]


def test_generalizes_to_unseen_page_layouts(weights):
    assert run_extraction(list(CASES), weights) == list(CASES.values())


def test_prefers_long_body_over_short_declared_content_element(weights):
    body = generate_text(1, 2_000)
    teaser = generate_text(2, 10)
    pages = [
        f"{MENU_HTML}<main><p>{body}</p></main>{MENU_HTML}<article>{teaser}</article>",
        f"<article><p>{teaser}</p></article>{MENU_HTML}<main><div>{body}</div></main>",
        f"<div><p>{body}</p></div>{MENU_HTML * 5}<div class=post>{teaser}</div>",
        f"{MENU_HTML}<main><p>{body}</p><article>{teaser}</article><p>{body}</p></main>",
    ]
    for token_weights in (
        weights,
        TokenWeights(),
        fit_token_weights(create_df(PAGES_SCHEMA, list(enumerate(pages)))),
    ):
        assert run_extraction(pages, token_weights) == [
            body,
            body,
            body,
            f"{body}\n{teaser}\n{body}",
        ]


def test_supervised_weights_handle_layout_where_prior_weights_fail():
    def build_labelled_page(seed: int) -> tuple[int, str, str]:
        lines = [generate_text(seed, 40), "Yes", "No"]
        content = "".join(f"<dd>{line}</dd>" for line in lines)
        return (
            seed,
            f"{MENU_HTML}<dl>{content}</dl><center>{generate_text(-seed, 8)}</center>",
            "\n".join(lines),
        )

    _, held_out_html, article = build_labelled_page(99)
    learned_weights = fit_token_weights(
        create_df(
            PAGES_SCHEMA,
            [*map(build_labelled_page, range(1, 40)), (0, None, "a"), (0, "a", None)],
        ),
        "article",
    )
    assert (
        run_extraction([held_out_html], learned_weights)
        == [article]
        != run_extraction([held_out_html], TokenWeights())
    )


def test_handles_huge_deeply_nested_and_unterminated_pages_in_linear_time(weights):
    pages = [
        "<article>" + "<p>line" * 100_000,
        "<div>" * 50_000 + "deep" + "</b>" * 50_000,
        "ok" + "<a b='" * 100_000,
    ]
    assert run_extraction([*pages, "&#" + "9" * 5_000], weights) == [
        "\n".join(["line"] * 100_000),
        "deep",
        "ok",
        "�",
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_table():
    untrained_weights = fit_token_weights(create_df(PAGES_SCHEMA, []))
    pages_df = with_conflicting_columns(
        create_df(PAGES_SCHEMA, [(1, "<p>a"), (1, "<p>a"), (None, "<p>b")]),
        "text",
        "_computed",
    )
    assert collect_rows(
        extract_main_text(pages_df, untrained_weights), "page_id", "text"
    ) == multiset((1, "a"), (1, "a"), (None, "b"))
    assert (
        extract_main_text(create_df(PAGES_SCHEMA, []), untrained_weights).collect()
        == []
    )
