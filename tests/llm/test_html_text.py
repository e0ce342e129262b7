import html
import re

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import plans
from tallyhouse.llm.html_text import extract_main_text, extract_page_text
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, add_conflicting_columns

# The test pages are synthetic.
FIRST, SECOND, THIRD, NOISE = (generate_text(seed, 60) for seed in range(4))
LINKS = "".join(f'<li><a href="/{i}">Section number {i}</a>' for i in range(12))


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav>{NOISE}</nav>",
        f"<aside><p>{NOISE}</aside>",
        f"<footer>{NOISE}</footer>",
        f"<form><p>{NOISE}</p><input name=q><textarea></form></textarea></form>",
        f'<div class="cookie-notice"><div>{NOISE}</div><p>{NOISE}</div>',
        f"<DIV ID=adSlot>{NOISE}</DIV>",
        f'<section id="comments"><article><p>{NOISE}</p></article></section>',
        f'<div role="navigation">{NOISE}</div><p hidden>{NOISE}</p><p style="display: none">{NOISE}</p>',
        f'<script>if (a < b) write("</p>{NOISE}")</script><style>p > a {{}}</style><!-- <p>{NOISE}</p> -->',
        f"<ul>{LINKS}</ul>",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_removes_boilerplate_around_and_inside_article(furniture, wrapper):
    article = f"<{wrapper}><h1>Title</h1><p>{FIRST}</p>{furniture}<p>{SECOND}<p>The end.</{wrapper}>"
    page = f"<html><head><title>Site</title></head><body><header>{NOISE}</header>{furniture}{article}{furniture}"
    assert extract_page_text(page) == f"Title\n{FIRST}\n{SECOND}\nThe end."


def test_detects_article_from_text_distribution_without_semantic_markup():
    page = f"""<div><div><p>Welcome to our site</p></div><ul>{LINKS}</ul></div>
        <div><div><h1>Title</h1></div><div><div>{FIRST}</div><div>Short.</div></div><div><p>{SECOND}</p></div></div>
        <div><p>{generate_text(9, 15)}</p></div><div><p>Imprint</p></div>"""
    assert extract_page_text(page) == f"Title\n{FIRST}\nShort.\n{SECOND}"


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a>{aside}</div><div class=b>{article}</div><div class=c>{aside}</div>",
        "<div class=a>{aside}</div>{article}<div class=c>{aside}</div>",
        "<table><tr><td><p>{aside}<td>{article}<td>{aside}</table>",
        "<div>{article}</div><div><div><b>ann</b><p>{aside}</div><div><b>bo</b><p>{aside}</div></div>",
        "<div>{article}</div><div><article><p>{aside}</article><article><p>{aside}</article></div>",
        "<div>Site</div><div class=sidebar-left><main>{article}</main><div>{aside}</div></div>",
    ],
)
def test_excludes_unlabeled_sidebars_cells_comments_and_teasers(layout):
    article = f"<h1>Title</h1><p>{FIRST}<p>{SECOND}<table><tr><td>1<td>2</table><p>{THIRD}<ul>{LINKS}</ul><p>End.</p>"
    text = extract_page_text(layout.format(article=article, aside=generate_text(9, 20)))
    assert text == f"Title\n{FIRST}\n{SECOND}\n1\n2\n{THIRD}\nEnd."


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section>{}</section><section>{}</section><section>{}</section></main>",
        "<main><div class=a>{}</div><div class=b>{}</div><div class=c><div>{}</div></div></main>",
        "<section id=intro>{}</section><section id=body><div>{}</div></section><section id=end>{}</section>",
        "<div class=part1>{}</div><div class=part2>{}</div><div class=part3><div class=inner>{}</div></div>",
        "<div><div>{}</div><div>{}</div><div>{}</div></div>",
    ],
)
def test_keeps_sections_of_very_different_lengths(layout):
    paragraphs = [generate_text(seed, 60) for seed in range(10, 40)]
    article = layout.format(
        f"<h1>Title</h1><p>{FIRST}",
        "<p>" + "<p>".join(paragraphs),
        f"<h2>Last</h2><p>{SECOND}<p>End.",
    )
    sidebar = f"<div class=box><p>{NOISE}</div>"
    assert extract_page_text(sidebar + article + sidebar) == "\n".join(
        ["Title", FIRST, *paragraphs, "Last", SECOND, "End."]
    )


def test_extracts_article_with_br_separated_paragraphs():
    page = f"<div class=a>{generate_text(9, 20)}</div><div class=b>{FIRST}<br><br>{SECOND}</div><div class=c>Imprint</div>"
    assert extract_page_text(page) == f"{FIRST}\n{SECOND}"


def test_decodes_entities_collapses_whitespace_and_preserves_block_order():
    page = """<article><header><h1> A &amp; B </h1></header><p title="a > b">one\n  <b>t</b>wo &lt;p&gt; &amp;amp;
        &#233;&#x1F600;&nbsp;1 < 2<br>see <a href=x>this</a> too<ul><li>x<li>y</ul><table><tr><td>c<td>d</table>"""
    assert (
        extract_page_text(page)
        == "A & B\none two <p> &amp; é😀 1 < 2\nsee this too\nx\ny\nc\nd"
    )


@pytest.mark.parametrize(
    "wrapper", ["<form>", '<div class="sidebar-layout">', '<div class="has-comments">']
)
def test_keeps_article_inside_boilerplate_like_wrapper(wrapper):
    assert (
        extract_page_text(
            f"{wrapper}<nav>{NOISE}</nav><p>{FIRST}</p><div class=comments>{NOISE}</div>"
        )
        == FIRST
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<header><h1>Site</h1></header><ul>{LINKS}</ul><div class=cookies>{generate_text(9, 30)}</div>"
        )
        == ""
    )


def test_keeps_standalone_links_and_named_anchors():
    page = f"<h1><a href=/>Title</a></h1><p><a name=top>{FIRST}<p><a href=x>The source</a><p>{SECOND}"
    assert extract_page_text(page) == f"Title\n{FIRST}\nThe source\n{SECOND}"


@pytest.mark.parametrize(
    "junk",
    ["<div>" * 50_000, "</b>" * 50_000, '<a b="' * 50_000, "<!--" * 50_000, "<script>"],
)
def test_parses_malformed_html_in_linear_time(junk):
    assert extract_page_text(f"<p>{FIRST} &#{'9' * 5000};</p>{junk}") == f"{FIRST} �"


def test_returns_one_result_per_input_row(spark):
    paragraphs = [generate_text(seed, 50) for seed in range(3000)]
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "plain 😀",
        "plain 😀",
        "".join(f"<p>{text}" for text in paragraphs),
    ]
    extracted_df = extract_main_text(
        add_conflicting_columns(
            make_df(spark, "html string", zip(pages)), "text", "_computed"
        )
    )
    expected_texts = ["", "", "", "plain 😀", "plain 😀", "\n".join(paragraphs)]
    assert_rows(
        extracted_df.drop("html"),
        [(text, "mine", len(text)) for text in expected_texts],
    )
    assert_rows(extract_main_text(make_df(spark, "html string", [])), [])


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        parts = re.split(
            r"</?(?:h1|p|br)>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part.replace("<b>", "")).split())
                    for part in parts
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(plans.page_texts(spark, sample_dir), expected)
