import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erari.llm import queries
from erari.llm.html_extraction import (
    compute_host_consensus,
    parse_host,
    extract_main_text,
    extract_main_texts,
)
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import prose, stored_rows

# All pages in this module are synthetic.
BOILERPLATE = (
    "<header><h1>Site</h1></header><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
    "<aside><p>More to read, and much more than the article has to say</p></aside><div id=adBox>Buy</div>"
    "<form><label>Mail</label><input></form><script>var end = '</p></div>'</script><style>p { }</style>"
    "<section class='comments'><article><p>A long comment, longer than all the rest of it</p></article></section>"
    "<!-- <p>old</p> --><div hidden>Not shown</div><footer>&copy; Site</footer>"
)
BODY = prose(0, 48)
HTML_FRAGMENTS = [
    *"<>/=\"'& x",
    "<!--",
    "<p",
    "</p>",
    "<div",
    "</div>",
    "<td>",
    "<head>",
    "<a>",
    "</a>",
]
HTML_FRAGMENTS += [
    "&#",
    "&#x",
    "0" * 5000,
    "9" * 5000,
    ";",
    "<div class=ad>",
    "<p class='lead share-x'>",
    "<main>",
    "<svg>",
]


def blog_page(page_id: int, article: str, comments: str) -> str:
    """Render a blog page whose class names do not reveal which element holds the article."""
    return f"<body><div class='x'><div class='a item-{page_id}'><p>{article}</div></div><div class='y'><div><p>{comments}"


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            f"<head><title>T</title><body>{BOILERPLATE}<article><h1>Title</h1><p>Body</article>{BOILERPLATE}",
            "Title Body",
        ),
        (f"<div class=story><p>One</p>{BOILERPLATE}<p>Two</p></div>", "One Two"),
        (BOILERPLATE.replace("article>", "div>"), ""),
        (
            "<article><header><h1>Title</h1></header><p>Body<footer>Tags</footer></article>",
            "Title Body",
        ),
        (
            "<p>a&amp;b &lt;i&gt; &amp;lt; &#233;&#x41; 1 < 2</p>",
            "a&b <i> &lt; éA 1 < 2",
        ),
        (
            "<P>un<B>bro</B>ken<BR>next\n\t line<p><b>open<p> </p></i>tail",
            "unbroken next line open tail",
        ),
        (
            "<p title='a > b'>See <a href=/x/>this</a><button>Like</button>, too",
            "See this, too",
        ),
        (
            "<main><section><p>First half</section><section><p>Second half</section></main>",
            "First half Second half",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></article>",
            "a b c d e",
        ),
        (
            "<article><h1>Title</h1><div><div><div><p>A deeply nested body</article>",
            "Title A deeply nested body",
        ),
        (
            "<div><h1>Title</h1><div class=text><p>A body that is far longer",
            "Title A body that is far longer",
        ),
        (
            "<body><div><a>Home</a></div><div><p>The longest column</div><div>Legal</div>",
            "The longest column",
        ),
        (
            "<article>Teaser</article><article>The story itself</article>",
            "The story itself",
        ),
        (
            "<div class=part>The first and longer part</div><div class=part>End</div>",
            "The first and longer part End",
        ),
        (
            "<form><nav>Menu</nav><div><p>All in a form</p></div></form>",
            "All in a form",
        ),
        (
            "<div class='has-sidebar'><article><p>Still found</article></div>",
            "Still found",
        ),
        ("<p>Cut off <a href='x", "Cut off"),
        ("plain text", "plain text"),
        pytest.param(
            f"<p>&#{'7' * 5000}; &#{'0' * 5000}65 &#0; &#;",
            "\ufffd A \ufffd &#;",
            id="long references",
        ),
        (
            f"<div class='post category-social'><p>{BODY}</div><div>All rights reserved.</div>",
            BODY,
        ),
        (
            "<article class='post tag-cookies'><p>A recipe</article><div>Legal line</div>",
            "A recipe",
        ),
        (
            "<div class=content-sidebar-wrap><div>News</div><div class=sidebar><a>Many more links</a>",
            "News",
        ),
        (
            "<div class=sidebar><div><h1>Misnamed</h1><p>But all there is</div></div>",
            "Misnamed But all there is",
        ),
        (
            "<p>closed at <span class='share-price'>12.50</span> euros",
            "closed at 12.50 euros",
        ),
        (
            "<article><h2 id=social-policy>A</h2><pre>b <span class=hljs-comment># c</span></pre>",
            "A b # c",
        ),
        (
            "<article><p>Our own long work<section id=related-work><p>Theirs</section>",
            "Our own long work Theirs",
        ),
        (
            "<article><p>Our own long work<section id=related-work><p><a>Theirs</a></section>",
            "Our own long work",
        ),
        (
            "<article><p>The story goes on and on<div class=promo-summer>Buy</div>",
            "The story goes on and on",
        ),
        (
            "<article><p>Short<div class=post-comments><p>A comment that is far longer</div>",
            "Short",
        ),
        (f"<div class=lead>Lead</div><div class=text><p>{BODY}", f"Lead {BODY}"),
        (
            f"<div><p>Lead.<div><p>{BODY}</div><p>End.<div>Not this.</div>",
            f"Lead. {BODY} End.",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert extract_main_text(markup) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup_and_normalizes_whitespace(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "part", ["<div>x", "<b>x</p>", "<a x='", "<script ", "<!--", '<p a="b']
)
def test_parses_pathological_markup_in_linear_time(part):
    start_time = time.process_time()
    extract_main_text(part * 50_000)
    assert time.process_time() - start_time < 5


def test_query_extracts_each_article(spark, sample):
    expected = []
    for page_id, url, markup in stored_rows(sample, "pages", "page_id", "url", "html"):
        article = re.sub(
            "</?b>", "", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(
        queries.page_texts(spark, sample), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_prefers_host_consensus_and_falls_back_to_per_page_extraction_for_edge_cases(
    spark,
):
    misleading_page = blog_page(99, "Short news", prose(0, 200))
    long_text = prose(1, 100_000)
    cases = [
        (
            i,
            f"https://Blog.test:80/{i}",
            blog_page(i, prose(i, 80), "Nice"),
            prose(i, 80),
        )
        for i in range(9)
    ]
    cases += [
        (20, "http://me@blog.test/news", misleading_page, "Short news"),
        (21, "http://alone.test/news", misleading_page, prose(0, 200)),
        (
            22,
            "http://blog.test/other",
            "<article>Another template</article>",
            "Another template",
        ),
        (23, None, f"<p>{long_text}", long_text),
        (None, "no address", None, ""),
        *[(24, "http://blog.test/", "", "")] * 2,
    ]
    pages_df = spark.createDataFrame(
        cases, "page_id bigint, url string, html string, expected string"
    )
    result_df = extract_main_texts(
        pages_df.withColumns({name: F.lit(0) for name in ("host", "paths", "text")})
    )
    assert to_sorted_tuples(result_df, "page_id", "url", "text") == to_sorted_tuples(
        pages_df, "page_id", "url", "expected"
    )


def test_host_consensus_with_multiple_templates_matches_reference_vote(spark):
    notice = f"<div class=k><p>{prose(7, 300)}</div>"
    # Each entry is (template, article path, comments path). Notices are detectable only by their repeated text.
    templates = [
        (
            notice
            + "<div class=x><div class='a n-{no}'><p>{}</div></div><div class=y><p>{}",
            "div.x>div.a.n-0",
            "div.y",
        ),
        (
            notice
            + "<section id=s{no}><p>{}<div class=ad>Buy</div></section><div class=z><p>{}",
            "section#0",
            "div.z",
        ),
        (
            "<div class=b><p>{}<div class=c>Follow us.</div></div><aside>More</aside><div class=t>{}",
            "div.b",
            "div.t",
        ),
    ]
    rows = []
    votes_by_host = {"one.test": Counter(), "two.test": Counter()}
    for i in range(90):
        host, has_long_comments = "two.test" if i % 3 == 2 else "one.test", i % 7 == 0
        markup, article_path, comments_path = templates[i % 3]
        article = prose(100 + i, 60)
        comments = prose(200 + i, 400 if has_long_comments else 3)
        rows.append(
            (i, f"https://{host}/{i}", markup.format(article, comments, no=i), article)
        )
        votes_by_host[host][comments_path if has_long_comments else article_path] += 1
    expected = [
        (
            host,
            sorted(
                (path for path in votes if votes[path] >= 0.2 * votes.total()),
                key=lambda path: (-votes[path], path),
            ),
        )
        for host, votes in votes_by_host.items()
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, expected string"
    )
    assert (
        to_sorted_tuples(
            compute_host_consensus(
                pages_df.withColumn("host", parse_host("url")), 2, 0.2
            ),
            "host",
            "paths",
        )
        == expected
    )
    assert to_sorted_tuples(
        extract_main_texts(pages_df), "page_id", "text"
    ) == to_sorted_tuples(pages_df, "page_id", "expected")


def test_duplicate_page_content_is_not_treated_as_boilerplate(spark):
    rows = [
        (i, f"https://one.test/{i}", "<article><h1>Title</h1><div>Body</div></article>")
        for i in range(9)
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert (
        to_sorted_tuples(extract_main_texts(pages_df), "text") == [("Title Body",)] * 9
    )
