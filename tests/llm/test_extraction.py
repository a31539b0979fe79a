"""Tests for main-text extraction. All pages and hosts are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyvane.llm import jobs
from tallyvane.llm.extraction import extract_main_text
from tallyvane.llm.page_outline import outline
from tallyvane.sources.tables import read_table
from tests.comparing import as_tuples, assert_rows
from tests.llm.corpora import generate_prose

PAGE_SCHEMA = "page_id long, url string, html string"

BODY = generate_prose(1, 60)
CHATTER = generate_prose(2, 300)
LINKS = "".join(f'<li><a href="/{n}">Link {n}</a>' for n in range(5))
BOILERPLATE_HTML = f"""
    <header><h1><a href="/">Site</a></h1>Motto</header><nav><ul>{LINKS}</ul></nav>
    <div class="cookieNotice">We use cookies.</div><aside><p>{CHATTER}</aside>
    <form><label>Name</label><textarea><p>x</textarea><button>Send</button></form>
    <section id="comments"><article><p>{CHATTER}</article><article><p>{CHATTER}</article></section>
    <div class="ad-slot ad-7">Buy now</div><footer>&copy; Site</footer>"""

PAGES = {
    "furniture around an article": (
        f"<title>T</title><article><header><h1>Title</h1></header><p>{BODY}</article>{BOILERPLATE_HTML}",
        f"Title\n{BODY}",
    ),
    "furniture inside an article": (
        f"""<main><h1>Title</h1><p>One <span class="ad">buy</span>two</p><ul>{LINKS}</ul>
        <div class="share-bar">Share</div><p hidden>no</p><div style="display: none">no</div>
        <script>var p = "</p>";</script><style>p {{}}</style><!-- no --><p>{BODY}</p>
        <div class="post-comments"><p>{CHATTER}</div></main>""",
        f"Title\nOne two\n{BODY}",
    ),
    "meaningless class names": (
        f"""<div class="k1">Welcome</div><div class="q"><h1>Title</h1><div class="z"><p>{BODY}
        <p>End</div></div><div class="w">Small print</div>""",
        f"Title\n{BODY}\nEnd",
    ),
    "a form around the whole page": (
        f"<form><div class=menu>Home</div><div class=post><h1>Title</h1><p>{BODY}</div></form>",
        f"Title\n{BODY}",
    ),
    "misleading class names": (
        f"""<div class="main-header"><h1>Site</h1></div><article class="post comments-open">
        <h1>Title</h1><p>{BODY}</article><div id="comments"><p>{CHATTER}</div>""",
        f"Title\n{BODY}",
    ),
    "a table layout": (
        f"""<table><tr><td colspan=2>Welcome<tr><td><ul>{LINKS}</ul><td><h2>Title</h2><p>{BODY}
        <tr><td>Small print</table>""",
        f"Title\n{BODY}",
    ),
    "references and white space": (
        "<article><p> a&amp;b &lt;i&gt;\n\t&#x1D518; c&nbsp;d <b>bo</b>ld &amp;amp;</p></article>",
        "a&b <i> 𝔘 c d bold &amp;",
    ),
    "lists, tables, breaks and a linked paragraph": (
        """<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f<br>g
        <p><a href="/">h</a></p><blockquote>i</blockquote><p>a</article>""",
        "a\nb\nc\nd\ne\nf\ng\nh\ni\na",
    ),
    "unclosed and stray tags": (
        "</div><article><p><b>a<p>b</b></i>c</p></p><p>d",
        "a\nbc\nd",
    ),
    "what trips the standard parser": (
        f"a<![x]>b<![if IE]>&#{'9' * 5000};&#0065;",
        "ab�A",
    ),
    "cut off inside a tag": ("<article><p>1 < 2" + '<a href="' * 50_000, "1 < 2"),
    "no markup": ("just text", "just text"),
    "only furniture": (
        f"<article></article><nav>{LINKS}</nav><div class=ad>{BODY}</div>",
        "",
    ),
    "very deep": ("<div><b>" * 20_000 + "deep", "deep"),
}


def own_text(page: str) -> str:
    parsed = outline(page)
    _, start, block_count, _ = max(
        parsed.containers, key=lambda container: container[3]
    )
    return "\n".join(parsed.blocks[start : start + block_count])


def make_templated_page(article: str, promotion: str, class_suffix: int) -> str:
    return f"""<div class="u{class_suffix} k"><p>{article}<p>End</div>
        <div class="v"><div class="w"><p>{promotion}<p>Order</div></div>"""


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text_from_single_page(case):
    page, expected = PAGES[case]
    assert own_text(page) == expected


@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <div> </div> <a\thref=x> </a> <b> </b> <li> <td> <tr> <nav> </nav> <article>
            <button> </button> <h1> <br/> <div/> <!-- --> <![x <script> </script> </body> < & &#0;
            &#xD800; text""".split(
                " "
            )
        )
    )
)
def test_malformed_html_yields_valid_block_ranges(fragments):
    parsed = outline("".join(fragments))
    assert all(
        0 <= start <= start + n <= len(parsed.blocks)
        for _, start, n, _ in parsed.containers
    )


def test_host_consensus_overrides_page_level_selection(corpus, cluster_like):
    typical_rows = [
        (
            n,
            f"https://news.test/{n}",
            make_templated_page(generate_prose(n, 200), "Offer", n),
        )
        for n in range(30)
    ]
    misleading_page = make_templated_page("Brief", CHATTER, 77)
    other_template = f"<article>{BODY}</article>"
    rows = [
        *typical_rows,
        (100, "HTTP://user@NEWS.test:8080?x=/", misleading_page),
        (101, "https://elsewhere.test/", misleading_page),
        (102, None, misleading_page),
        (103, "https://news.test/", other_template),
        (None, "https://news.test/", None),
        (None, "https://news.test/", None),
    ]
    assert_rows(
        extract_main_text(corpus(rows, PAGE_SCHEMA)).select(
            "page_id", "text", "by_consensus"
        ),
        [
            *((n, f"{generate_prose(n, 200)}\nEnd", True) for n in range(30)),
            (100, "Brief\nEnd", True),
            (101, f"{CHATTER}\nOrder", False),
            (102, f"{CHATTER}\nOrder", False),
            (103, BODY, False),
            *[(None, "", False)] * 2,
        ],
    )


def test_consensus_applies_to_every_template_meeting_vote_threshold(
    corpus, cluster_like
):
    def make_page(template: str, article: str, promotion: str) -> str:
        return f'<div class="{template}">{make_templated_page(article, promotion, 1)}</div>'

    votes = dict(zip("cdefgh", [25, 6, 5, 4, 3, 2]))
    rows = []
    expected = []
    for page_id, (template, count) in enumerate(votes.items()):
        rows += [
            (None, "https://news.test/", make_page(template, BODY, "Offer"))
        ] * count
        # Each promotion has a unique DOM path, so none of them reaches the vote threshold.
        misleading_page = make_page(template, "Brief", CHATTER)
        rows.append((page_id, "https://news.test/", misleading_page))
        by_consensus = 10 * count >= max(votes.values())
        expected.append(
            (
                page_id,
                "Brief\nEnd" if by_consensus else f"{CHATTER}\nOrder",
                by_consensus,
            )
        )
    texts_df = extract_main_text(corpus(rows, PAGE_SCHEMA)).filter(
        "page_id IS NOT NULL"
    )
    assert_rows(texts_df.select("page_id", "text", "by_consensus"), expected)


def test_job_extracts_every_sample_article(spark, sample_dir):
    expected = []
    for page_id, url, page in as_tuples(read_table(spark, sample_dir, "pages")):
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(
        jobs.page_texts(spark, sample_dir).drop("selector", "by_consensus"), expected
    )
