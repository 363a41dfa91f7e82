"""Test HTML extraction against the articles used to generate the pages. The sites and texts are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latebell.llm.html_extraction import infer_templates, extract_main_texts
from latebell.llm.html_pages import Page, extract_article_text
from latebell.llm.queries import page_main_texts
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns, words

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
NOTICE = (
    "By reading on you agree to every one of the terms that nobody has ever read. " * 6
)

# Tags and classes in these layouts do not separate content from boilerplate; that requires comparing pages.
LAYOUTS = {
    "named": """<div class=k1>{links}</div><div class=k2>{notice}</div><div class=k3>
        <div class=k4><h1>{title}</h1>{body}<p>Printed on recycled electrons.</p></div>
        <div class=k5><h3>Voices</h3>{comments}</div></div><div class=k6>{blurb}</div>""",
    "flat": """<div class=c1>{links}</div><div class=c2><h1>{title}</h1>{body}</div><div class=c3><p>{blurb}</div>""",
    "bare": """<div>{links}</div><div>{blurb}</div><div><h2>{title}</h2>{body}</div>
        <div>{comments}</div><div>{notice}</div>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{notice}<tr><td>{blurb}</table>""",
    "boxed": """<h1>The Daily Boxed</h1><article><h1>{title}</h1><div class=q1>{body}</div>
        <div class=q2><h3>Voices</h3>{comments}</div><ul><li>{links}</ul></article>""",
}


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(words(rng, rng.randint(min_words, max_words)))

    title, paragraphs = generate_text(3, 6), [
        generate_text(5, 60) for _ in range(rng.randint(1, 6))
    ]
    paragraphs += ["A line that some of the articles share."] * (rng.random() < 0.3)
    comments = "".join(
        f"<div><b>{generate_text(1, 1)}</b><p>{generate_text(5, 40)}</p></div>"
        for _ in range(rng.randrange(7))
    )
    boilerplate = {
        "links": "".join(f"<a href=/{word}>{word}</a> " for word in words(rng, 30)),
        "blurb": generate_text(5, 15),
    }
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    page = layout.format(
        title=title, body=body, comments=comments, notice=NOTICE, **boilerplate
    )
    return page, " ".join([title, *paragraphs])


def test_templates_separate_articles_from_unmarked_boilerplate(spark):
    rng = random.Random(6)
    samples = [
        (host, *generate_page(rng, layout))
        for host, layout in LAYOUTS.items()
        for _ in range(25)
    ]
    samples.append(
        (
            "flat",
            LAYOUTS["flat"].format(
                links="", title="", body="", blurb="a page without an article"
            ),
            "",
        )
    )
    rows = [
        (i, f"https://{host.upper() if i % 2 else host}:80/{i}", page)
        for i, (host, page, _) in enumerate(samples)
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    actual = extract_main_texts(pages, infer_templates(pages.where("page_id % 5 != 0")))
    assert_same_rows(
        actual.select("page_id", "text"),
        [(i, article) for i, (*_, article) in enumerate(samples)],
    )


def test_template_includes_only_ordered_and_nested_equivalence_classes(spark):
    def build_page(page_id: int) -> str:
        non_nested = "<ol></ol>" * (page_id in (1, 3, 5))
        optional = f"<div id=optional><p>label</p>{non_nested}</div>" * (page_id % 2)
        unordered = "".join(
            ["<div id=up></div>", "<div id=down></div>"][:: 1 if page_id % 2 else -1]
        ) * (page_id < 8)
        return f"<main>{optional}{unordered}{non_nested}<p>text {page_id}</main>"

    template = infer_templates(
        spark.createDataFrame(
            [(i, "http://a/", build_page(i)) for i in range(12)], PAGES_SCHEMA
        )
    ).collect()
    (root,) = {row.vector for row in template if row.enclosing_vector is None}
    assert sorted((row.enclosing_vector == root, row.is_text) for row in template) == [
        *[(False, False)] * 3,
        *[(True, False)] * 2,
        (True, True),
    ]


def test_query_extracts_full_article_text(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist():
        article = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, str(data_root / "sf0.01")), expected)


def test_preserves_text_of_edge_case_and_duplicate_pages(spark):
    long_text = "very long 😀 " * 200_000
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, "http://a/", "<p>same")] * 5,
        (3, "::", f"<p>{long_text}"),
    ]
    actual = extract_main_texts(
        with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    )
    texts = ["", "", *["same"] * 5, long_text.strip()]
    assert_same_rows(
        collect_rows(actual),
        [(*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)],
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("plain\n text, 1 < 2", "plain text, 1 < 2"),
        (
            "<P>un<b>bro</b>ken<br>next&nbsp;&amp;lt; &#x1F600;&eacute;<p>2</p>3",
            "unbroken next &lt; 😀é 2 3",
        ),
        ("<title>t</title><script>x='</p>'</script><style>p{}</style>kept", "kept"),
        ("<!-- <p>c --><p title='a>b'>kept<script>cut", "kept"),
        (
            "<nav>menu</nav><div class='cookie-notice'>a long notice</div><footer>end</footer>",
            "",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1></header><p>Body<footer>f</footer>",
            "Head Body",
        ),
        (
            "<article><p>a<aside>s</aside><div class=ad>x</div><p>b <span hidden>h</span><form>f</form><p>c",
            "a b c",
        ),
        (
            "<article><p>short<section id=comments><article><p>a much longer comment</article></section>",
            "short",
        ),
        (
            "<form><div class='layout sidebar-left'><h1>Head</h1><p>Body</div></form>",
            "Head Body",
        ),
        (
            "<div><h1>Head</h1><p>Lead<section><p>first</section><section><p>second</div>",
            "Head Lead first second",
        ),
        (
            "<article><p>see<p><a href=x>this</a><ul><li>1<li>2</ul><table><tr><td>3<td>4</table>",
            "see this 1 2 3 4",
        ),
        (
            "<article><pre>x = 1 <span class=comment># why</span></pre></article>",
            "x = 1 # why",
        ),
        ("<div><a href=/>only</a> <a href=/>links</a></div>", ""),
        ("<p><a href=1>a</a> | <a href=2>b</a> | <a href=3>c</a><p>Body", "Body"),
        (
            "<div>notice</div><div>the first<br><br>the second</div><div>end</div>",
            "the first the second",
        ),
        (
            "<div>one</div><div><p>two</div><div>three</div><div><ul><li>a<li>b</div><div>four",
            "one two three a b four",
        ),
        (
            "<div><h1>H</h1><div><p>a<p>b</div><div><p>c<p>d</div></div><div><p>e<p>f</div>",
            "H a b c d",
        ),
        (
            "<div class='content sidebar-left'><p>Body<div class='post comment'>remark</div></div>",
            "Body",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>kept" + "<a b" * 50_000, "kept"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_falls_back_to_markup_heuristics_without_template(markup, text):
    assert extract_article_text(Page(markup, 0), {}) == text


TAGS = "p div a h1 li td tr article main nav form svg script b br header".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<a href=x>",
    "x",
    " ",
    "<",
    "&",
    "<!--",
]


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_article_text(Page("".join(fragments), 0), {})
    assert text == " ".join(text.split())
