"""Tests for template inference and main-text extraction on synthetic sites with known articles."""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import read_rows, rows_of
from tests.llm.corpus import random_text, with_conflicting_columns, words
from tonegauge.llm import queries
from tonegauge.llm.slots import extract_page_text, extract_page_tokens
from tonegauge.llm.templates import infer_templates, extract_main_text
from tonegauge.sources.tables import create_small_dataframe

SCHEMA = "page_id long, url string, html string"
NOTICE = random_text("notice", 400)

LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1>"
    "</header><section>{body}</section><aside>{advert}</aside></article>"
    "<section id=comments>{comments}</section></main><footer>{notice}</footer>",
    "named": "<div class='has-sidebar'><div class=mainMenu>{menu}</div><div class=story>"
    "<h1>{title}</h1>{body}<div class='ad-slot'>{advert}</div></div>"
    "<div class='cookie-notice'>{notice}</div><div id='reader_comments'>{comments}</div></div>",
    "opaque": "<div class=q1>{menu}</div><div class=q2><p>{notice}</div><div class=q3>{advert}"
    "</div><div class=q4><h1>{title}</h1>{body}<p class=q5>Tell a friend</p>{comments}</div>",
    "apart": "<div><h1>{title}</h1></div><div>{advert}</div><div>{body}</div>"
    "<div>{comments}</div><div>{notice}</div>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<p>Print this page"
    "<td>{advert}</table></form>",
}


def site(layout: str, num_pages: int = 12):
    """Yield (url, html, article text) for each page of one host. Many articles share one line."""
    for n in range(num_pages):
        title, lines = random_text((layout, n), 4), [
            random_text((n, k), 30) for k in range(2 + n % 3)
        ]
        lines += ["A line that many articles have."] * (n % 4 > 0)
        comments = "".join(
            f"<div class=z1><div class=z2>{random_text((n, k), 2)}</div>"
            f"<div class=z3>{random_text((k, n, 0), 40)}</div></div>"
            for k in range(n % 5)
        )
        links = "".join(
            f"<li><a href=/{k}>{random_text((n, k), 3)}</a>" for k in range(5)
        )
        page = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{line}</p>" for line in lines),
            menu=f"<ul>{links}</ul>",
            advert=random_text(("advert", n), 12),
            notice=NOTICE,
            comments=comments,
        )
        yield f"https://{layout}.example/{n}", page, "\n".join([title, *lines])


def make_pages_df(spark, pages):
    rows = [(n, *page[:2]) for n, page in enumerate(pages)]
    return create_small_dataframe(spark, rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("plans", [None, "large_table_plans"])
def test_extracts_articles_from_every_layout(spark, request, plans):
    if plans:
        request.getfixturevalue(plans)
    pages = [page for layout in LAYOUTS for page in site(layout)]
    text_by_url = dict(
        extract_main_text(make_pages_df(spark, pages)).select("url", "text").collect()
    )
    assert text_by_url == {url: article for url, _, article in pages}


@pytest.mark.parametrize("plans", [None, "large_table_plans"])
def test_rare_layouts_on_large_host_get_separate_templates(spark, request, plans):
    if plans:
        request.getfixturevalue(plans)
    page_counts = {"semantic": 150, "opaque": 5, "apart": 12, "table": 12, "named": 2}
    pages = [
        page
        for layout, num_pages in page_counts.items()
        for page in site(layout, num_pages)
    ]
    pages = [(f"https://one.example/{n}", *page[1:]) for n, page in enumerate(pages)]
    result_df = extract_main_text(make_pages_df(spark, pages)).select("url", "text")
    assert rows_of(result_df) == sorted((url, article) for url, _, article in pages)


def test_page_with_unique_layout_falls_back_to_host_template(spark):
    (url, page, article), *other_pages = site("opaque")
    result_df = extract_main_text(
        make_pages_df(spark, [(url, page + "<div class=q9>Extra</div>"), *other_pages])
    )
    assert result_df.filter(result_df.url == url).first().text == article


def test_detecting_unlabeled_boilerplate_requires_template(spark):
    pages = list(site("opaque"))
    assert all(extract_page_text(page) != article for _, page, article in pages)
    (template,) = infer_templates(make_pages_df(spark, pages)).collect()
    (root_class,) = [
        eq_class for eq_class in template.classes if eq_class.nested_in is None
    ]
    (comment_class,) = [
        eq_class
        for eq_class in template.classes
        if eq_class.class_id in template.record_roles
    ]
    assert root_class.pages == root_class.occurrences == len(pages)
    assert {template.main_role, *template.fixed_texts} <= set(root_class.tokens)
    assert (comment_class.nested_in, len(comment_class.tokens)) == (
        root_class.class_id,
        3,
    )
    assert len(template.fixed_texts) == 2


@pytest.mark.parametrize("layout", ["opaque", "apart"])
def test_equivalence_classes_group_tokens_by_occurrence_vector(spark, layout):
    pages = list(site(layout))
    vectors, element_tokens, classes = (
        defaultdict(lambda: [0] * len(pages)),
        set(),
        defaultdict(set),
    )
    for page_index, (_, page, _) in enumerate(pages):
        for token, _, _, _, kind, occurrences, *_ in extract_page_tokens(page)[2]:
            vectors[token][page_index] = occurrences
            element_tokens |= {token} if kind != "text" else set()
    for token, vector in vectors.items():
        if len(pages) - vector.count(0) >= 4:
            classes[tuple(vector)].add(token)
    (template,) = infer_templates(make_pages_df(spark, pages)).collect()
    expected = sorted(
        sorted(tokens) for tokens in classes.values() if tokens & element_tokens
    )
    assert sorted(sorted(eq_class.tokens) for eq_class in template.classes) == expected


# Layouts in which every block is article text, except for blocks containing "gone".
WHOLE_ARTICLES = {
    "topics": "<article><h1>{0}</h1><p>{1}<section id=related-work><p>{2}</section>"
    "<h2 id=binary-search>{3}</h2><p>At <span class=share-price>{4}</span> today.</p>"
    "<div class=share-buttons>gone {5}</div><div class=related-picks><a>gone {5}</a></div>",
    "halves": "<main><div class=a><h1>{0}</h1><p>{1}</div><div class=b><p>{2}<p>{3}<p>{4}</div>"
    "<div class=c>gone</div></main><div class=d><p>gone {5}</div>",
    "undeclared": "<div class=a><h1>{0}</h1><p>{1}</div><div class=b><p>{2}<p>{3}<p>{4}</div>"
    "<div class=c>gone {5}</div>",
    "links": "<article><h1>{0}</h1><p>{1}<p>{2}<ul><li><a>{3}</a><li><a>{4}</a></ul></article>",
    "amid": "<div><ul><li><a>gone {5}</a></ul><h1>{0}</h1><ul><li><a>{1}</a></ul><p>{2}</div>",
}


def test_preserves_all_article_blocks(spark):
    def make_page_case(host, page):
        blocks = re.split("<[^>]*>", re.sub("</?span[^>]*>", "", page))
        return (
            f"//{host}.example",
            page,
            "\n".join(b for b in blocks if b and "gone" not in b),
        )

    pages = [
        make_page_case(
            host, layout.format(*(random_text((n, k), 20) for k in range(6)))
        )
        for host, layout in WHOLE_ARTICLES.items()
        for n in range(12)
    ]
    duplicate_page = "<article><h1>Copied</h1><p>First.<h2>Part</h2><blockquote>Said.</blockquote></article>"
    for host, suffix in (("copies", ""), ("near-copies", "<div>gone {}</div>")):
        unique_pages = (
            f"<article><h1>{n}</h1><p>{random_text(n, 40)}</article>" for n in range(12)
        )
        site_pages = [*unique_pages, *[duplicate_page] * 4]
        pages += [
            make_page_case(host, page + suffix.format(n))
            for n, page in enumerate(site_pages)
        ]
    text_by_id = dict(
        extract_main_text(make_pages_df(spark, pages))
        .select("page_id", "text")
        .collect()
    )
    assert text_by_id == {page_id: page[2] for page_id, page in enumerate(pages)}


def test_sample_main_text_matches_article_elements(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        blocks = (
            " ".join(words(html.unescape(part)))
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    rows = queries.main_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        (
            "<p> a \n\t b&nbsp;&amp;&#x1F600;&lt;p&gt; 1 < 2 </P>",
            "a b\u00a0&😀<p> 1 < 2",
        ),
        (
            "<p>un<b>bro</b>ken<br>next<p><a title='a > b'>link</a> on",
            "unbroken\nnext\nlink on",
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>c --><p>y",
            "y",
        ),
        ("<p>a<span hidden>b<span>c</span>d</span>e<button>f</button>", "ae"),
        (
            "<div>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table>f</div>",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<nav><a>only a menu</a></nav>", ""),
        ("<p>cut <a href='", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_extracted_text_matches_browser_rendering(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "< > / = \" ' <!-- --> <p <div </div> <td> <h1> <nav> <a> &# x".split()
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        line == line.strip(" ")
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_handles_nulls_duplicates_and_very_long_page(spark):
    long_text = random_text(0, 200_000)
    rows = [
        (1, None, None),
        (2, "nonsense", ""),
        (3, None, f"<p>{long_text}"),
        (None, "//b.example", None),
    ]
    rows += [(5, "http://copies.example/", "<h1>Same</h1><p>on every page")] * 6
    result_df = extract_main_text(
        with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, long_text),
        *[(5, "Same\non every page")] * 6,
        (None, ""),
    ]
    assert (
        rows_of(result_df.filter("host = 'extra'").select("page_id", "text"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []
