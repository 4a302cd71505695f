import html
import random
import re
import time

import numpy as np
import pyarrow.parquet as pq

from starforge.llm import queries
from starforge.llm.main_text import extract_main_text, two_means_threshold
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, get_final_plan, make_df

# All pages below are synthetic test data.
BLOCKS = [
    "Short opening.",
    generate_text(1, 60),
    "Tiny.",
    generate_text(2, 45),
    generate_text(3, 70),
    "The end.",
]
BODY = "".join(f"<p>{block}</p>\n" for block in BLOCKS)
ARTICLE = "\n".join(["The title", *BLOCKS])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>user{n}</b><p>{generate_text(n, 90)}</p></div>" for n in range(10, 16)
)
SPLIT_BODY_TEMPLATE = BODY.replace(
    "<p>Tiny", "</{0}><div class=ad>Buy now</div><{0} class=part><p>Tiny"
)

LAYOUTS = [
    f"""<head><title>Site</title><script>x = "<p>no</p>"</script></head><header><h1>Site</h1>{LINKS}
    </header><main><article><header><h1>The  title</h1></header>{BODY}<form><p>{generate_text(9, 40)}</form>
    <section id=comments>{COMMENTS_HTML}</section></article></main><aside>{generate_text(8, 200)}</aside>""",
    f"""<body class="has-sidebar"><div class=cookieNotice>{generate_text(7, 50)}</div><div class=wrap>
    <div class=post><h1>The title</h1>{BODY}<div class=share-bar>Share</div></div>
    <div class=comment-list>{COMMENTS_HTML}</div></div><div id=footer>{generate_text(6, 30)}</div>""",
    f"""<div class=x1>{LINKS}</div><div class=x2><h1>The title</h1><div class=x3>{BODY}</div></div>
    <div class=x4><p>{generate_text(5, 20)}<p>{generate_text(4, 15)}</div>
    <div>{COMMENTS_HTML}</div><div>(c) 2020</div>""",
    f"""<form><table><tr><td>{LINKS}<td><h1>The title</h1>{"<br><br>".join(BLOCKS)}
    <tr><td>{generate_text(5, 9)}</table></form>""",
    f"{LINKS}<div>Log in</div>{LINKS}<h1>The title</h1>{BODY}{LINKS}<div>(c) 2020</div>",
    f"{LINKS}<div><h1>The title</h1><div class=part>{SPLIT_BODY_TEMPLATE.format('div')}</div></div>{LINKS}",
    f"""<div class=page-with-ads><div><h1>The title</h1>{BODY.replace("p>", "div>")}
    <p hidden>Unseen<p style="display: none">Unseen</div></div><article><p>A teaser.</article>""",
    f"<main><h1>The title</h1><p>{BLOCKS[0]}<div>{BODY.partition(chr(10))[2]}</div></main>{LINKS}",
]


def extract_texts(spark, pages):
    extracted_df = extract_main_text(make_df(spark, "html string", *zip(pages)))
    return [row.text for row in extracted_df.collect()]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_data):
    expected = []
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    extracted_df = queries.page_texts(spark, medium_data)
    assert_rows_equal(extracted_df, expected)
    assert "Exchange" not in get_final_plan(extracted_df)


def test_extracts_same_article_across_layouts(spark):
    assert extract_texts(spark, LAYOUTS) == [ARTICLE] * len(LAYOUTS)


def test_handles_html_entities_inline_markup_and_whitespace(spark):
    page = (
        "<article><p> Caf&eacute; &amp;\n\t<b>b</b>ar &lt;p&gt; &#x1F642; <a href=x>link</a>, too "
        "<!-- no --><ul><li>one<li>two</ul><table><tr><td>a<td>b</table>"
        "<pre>x  = 1 <span class=comment># set</span></pre>"
    )
    assert extract_texts(spark, [page]) == [
        "Café & bar <p> 🙂 link, too\none\ntwo\na\nb\nx = 1 # set"
    ]


def test_keeps_linked_paragraphs_and_drops_link_lists(spark):
    linked_paragraphs = "<p><a href=/report>The full report</a><p>See <a href=/data>all of the many tables</a>"
    page = f"{LINKS}<article><h1>The title</h1>{BODY}{linked_paragraphs}{LINKS}</article><p><a href=/>Home</a>"
    assert extract_texts(spark, [page]) == [
        f"{ARTICLE}\nThe full report\nSee all of the many tables"
    ]


def test_keeps_linked_list_items_and_table_cells_within_article_text(spark):
    list_html = "<ul><li>Flour<li><a href=/yeast>Yeast</a><li>Salt</ul>"
    table_html = "<table><tr><td><a href=/rye>Rye</a><td>40 minutes</table>"
    page = f"<article><h1>The title</h1>{BODY}{list_html}{table_html}{LINKS}</article>"
    assert extract_texts(spark, [page]) == [
        f"{ARTICLE}\nFlour\nYeast\nSalt\nRye\n40 minutes"
    ]


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "<p>Some more words.</p>" * 60_000
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>Only furniture</footer>", ""),
        ("No markup at all", "No markup at all"),
        ("No markup at all", "No markup at all"),
        ("</div><![odd[x]]><p>Broken <b>but<p>read</b>able", "Broken but\nreadable"),
        ("<div><p>aa<p>bb</div><div><p>cc<p>dd</div>", "aa\nbb"),
        ("<div>" * 20_000 + "deep", "deep"),
        (long_page, "\n".join(["Some more words."] * 60_000)),
    ]
    pages_df = make_df(
        spark, "html string, text string", *((page, "old") for page, _ in cases)
    )
    pages_df = add_conflicting_columns(pages_df)
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.columns
    assert_rows_equal(extracted_df.select("html", "text"), cases)
    assert extract_texts(spark, []) == []


def test_random_malformed_html_does_not_raise(spark):
    tags = "p div a b li td tr ul article main nav h1 script svg br body table form".split()
    fragments = [
        *(f"<{t}>" for t in tags),
        *(f"</{t}>" for t in tags),
        *(f"<{t}/>" for t in tags),
    ]
    fragments += [
        "<a href>",
        "<i class=ad>",
        "<p id>",
        "<",
        "&#",
        "<!",
        "<!--",
        "-->",
    ] + ["word "] * 20
    rng = random.Random(0)
    pages = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(4000)]
    pages.append(f"<p>&#{'9' * 5000};")
    assert all(text == text.strip() for text in extract_texts(spark, pages))


def test_two_means_threshold_separates_clusters():
    assert two_means_threshold(np.array([0.2, 5.0, 0.0, 4.1, 0.9, 6.0])) == 4.1
    assert two_means_threshold(np.array([2.0])) == 2.0


def test_parses_deeply_nested_or_unclosed_markup_in_linear_time(spark):
    depth = 50_000
    pages = [
        f"<article>{BODY}</article>" + "<b>" * depth + "<div>" * depth + "</b>" * depth,
        f"<main><div class=part>{BODY}</div>" + "<ul><li><a href=/>x</a>" * depth,
        BODY + "<a " * depth,
        BODY + "<!-- >" * depth,
    ]
    start_time = time.monotonic()
    assert extract_texts(spark, pages) == ["\n".join(BLOCKS)] * len(pages)
    # An implementation that is quadratic in the depth would take minutes per page.
    assert time.monotonic() - start_time < 60
