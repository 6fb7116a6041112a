"""Test main-text extraction. All pages are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from meterworks.llm.html_text import extract_text, extract_main_text, score_blocks
from tests.frames import create_df, tuples
from tests.llm.corpus import sort_rows, generate_text

FIRST = generate_text(1, 80)
SECOND = generate_text(2, 70)
CHATTER = generate_text(3, 300)
MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(9))


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            f'<title>Title</title><style>p{{}}</style><script>let a="</p><p>x"</script><header><h1>Site</h1></header>'
            f'<nav><ul>{MENU}</ul></nav><div class="cookie-notice">{CHATTER}</div><!-- <p>hidden</p> -->'
            f"<article><header><h1>Head</h1></header><p><b>{FIRST}<br><p>{SECOND}</p><div class=ad>Buy, now.</div>"
            f"<ul><li>one<li>two</ul><table><tr><td>a<td>b</table><form><p>Your name</p></form>"
            f'<section id="comments"><article><p>{CHATTER}</p></article></section></article>'
            f"<aside>{CHATTER}</aside><footer>&copy; {CHATTER}</footer>",
            f"Head\n{FIRST}\n{SECOND}\none\ntwo\na\nb",
        ),
        (
            f'<div class="a"><ul>{MENU}</ul></div><div class="b">Open daily</div><div class="c"><h2>Head</h2>'
            f'<p>{FIRST}</p><p>Short</p><p>{SECOND}</p></div><div class="d"><p>All rights reserved.</p></div>',
            f"Head\n{FIRST}\nShort\n{SECOND}",
        ),
        (
            f'<form><div class="sidebar-page"><main><p>{FIRST}</p></main></div></form>',
            FIRST,
        ),
        (
            f'<body class="has-sidebar"><div class="with-nav"><p>{FIRST}</p></div>',
            FIRST,
        ),
        (
            "<p> a\n\t b&nbsp;&amp;&#233;&#x1F600; &lt;p&gt; c<i>d</i> <a href=x>e</a></p>",
            "a b &é😀 <p> cd e",
        ),
        (
            f"<article><h1></h1><p></p></article><div class=ad>{CHATTER}</div><footer>x</footer>",
            "",
        ),
        (f"<article><p>Hi</p></article><footer>{CHATTER}</footer>", "Hi"),
        (
            f'<div id="header">{CHATTER}</div><p>We are closed, sorry.</p><article>{FIRST}</article>',
            FIRST,
        ),
        (
            f'<div id="cookieBanner">{CHATTER}</div><p>{FIRST}</p><div class="userComments">{CHATTER}</div>',
            FIRST,
        ),
        (
            f'<div class="hasSidebar"><p>{FIRST}</p><p style="DISPLAY: none">{CHATTER}</p></div>',
            FIRST,
        ),
        (
            f'<article><h1>Head</h1><p>{FIRST}</p></article><div class="x"><p>{CHATTER * 9}</p></div>',
            f"Head\n{FIRST}",
        ),
        (
            f"<article><p>{FIRST}</p><section><article><p>{CHATTER}</p></article></section></article>",
            FIRST,
        ),
        (
            f"<article><h1>Head</h1><article><p>{FIRST}</p></article></article>",
            f"Head\n{FIRST}",
        ),
        ("no markup at all", "no markup at all"),
        ("</div></p><![if x]><p>one<p>two <b", "one\ntwo"),
        ("<div>" * 5_000 + "deep", "deep"),
    ],
    ids=range(16),
)
def test_extracts_article_without_boilerplate(html, expected):
    assert extract_main_text(html) == expected


BODY = f"<h1>Head</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"Head\n{FIRST}\n{SECOND}"
COMMENTS = [generate_text(seed, 35) for seed in range(10, 22)]


@pytest.mark.parametrize(
    "html, more",
    [
        (f'<main><article class="post tag-cookies">{BODY}</article></main>', ""),
        (f'<div class="post tag-cookies">{BODY}</div>', ""),
        (f'<div class="notice">{BODY}</div><div>Open daily</div>', ""),
        (
            f"<article><h1>Read next</h1><p>{generate_text(4, 25)}</p></article><div>{BODY}</div>",
            "",
        ),
        (
            f'<article>{BODY}<section id="social-history"><p>Then.</p></section></article>',
            "\nThen.",
        ),
        (
            f'<article>{BODY}<h2 id="related-work">Work</h2><h2 id="cookies">Cookies</h2></article>',
            "\nWork\nCookies",
        ),
        (f'<div>{BODY}<h2><a href="#c">Costs</a></h2></div>', "\nCosts"),
        (
            f'<div>{BODY}<pre>x <span class="hljs-comment">a</span> <span class="comment">b</span></pre>',
            "\nx a b",
        ),
        (
            f'<div>{BODY}<a class="ad"><div>Buy</div> now</a><ins class="advert">Buy</ins><img class="ad">End',
            "\nEnd",
        ),
        (
            f"<div>{BODY}</div><div>" + "".join(f"<p>{text}</p>" for text in COMMENTS),
            "",
        ),
        (
            f"<div>{BODY}</div><ol>"
            + "".join(f"<li><div>Ann</div><p>{text}</p>" for text in COMMENTS),
            "",
        ),
        (
            f"<div>{BODY}</div>"
            + "".join(f"<div><p>{text}</p></div>" for text in COMMENTS),
            "",
        ),
        (
            f"<div><div><h1>Head</h1></div><div><p>{FIRST}</p><p>{SECOND}</p></div></div><div>Open daily</div>",
            "",
        ),
        (
            "<div><h1>Head</h1>"
            + "".join(
                f"<div><p>{text}</p></div>" for text in (FIRST, SECOND, "a", "b")
            ),
            "\na\nb",
        ),
    ],
    ids=range(14),
)
def test_markup_hints_weight_but_do_not_override_text_ratios(html, more):
    assert extract_main_text(html) == TEXT + more


def test_threshold_finds_article_without_markup_hints():
    for seed in range(200):
        rng = random.Random(seed)
        article = [
            generate_text(seed + n, rng.randrange(50, 120))
            for n in range(rng.randrange(3, 9))
        ]
        article.insert(rng.randrange(len(article)), "Short")
        comments = "".join(
            f"<div><h4>Ann</h4><p>{generate_text(n, rng.randrange(5, 60))}</p></div>"
            for n in range(12)
        )
        parts = [
            f"<ul>{MENU}</ul>",
            f"<p>{generate_text(seed, 12)}</p>",
            "<p>All rights reserved.</p>",
            comments,
        ]
        parts.append("<h2>Head</h2>" + "".join(f"<p>{text}</p>" for text in article))
        html = "<body>" + "".join(
            f"<div>{part}</div>" for part in rng.sample(parts, len(parts))
        )
        assert (
            extract_main_text(html)
            == "\n".join(["Head", *article])
            != extract_main_text(html, threshold=0)
        )


def test_scores_match_brute_force_path_smoothing():
    rng = random.Random(0)

    def generate_div(path, texts):
        texts[path] = [
            generate_text(rng.randrange(10**9), rng.randrange(3, 70))
            for _ in range(rng.randrange(4))
        ]
        children = [
            generate_div((*path, n), texts) for n in range(rng.randrange(4 - len(path)))
        ]
        return (
            "<div>"
            + "".join(f"<p>{text}</p>" for text in texts[path])
            + "".join(children)
            + "</div>"
        )

    def tree_distance(left, right):
        prefix_length = sum(
            left[:length] == right[:length]
            for length in range(1, 1 + min(len(left), len(right)))
        )
        return len(left) + len(right) - 2 * prefix_length

    for _ in range(50):
        html, ratios, scores = generate_div((), texts := {}), {}, {}
        for path, blocks in filter(lambda entry: entry[1], texts.items()):
            n_chars = len("".join(blocks))
            n_punctuation = len(re.findall("[.]", "".join(blocks))) + 1
            ratios[path] = (
                n_chars,
                n_chars / len(blocks),
                n_punctuation,
                n_punctuation / len(blocks),
            )
        for path in ratios:
            a, b, c, d = (
                max(
                    ratios[other][n] / 2 ** tree_distance(path, other)
                    for other in ratios
                )
                for n in range(4)
            )
            scores[path] = (a * b * c * d) ** 0.25
        expected = {
            text: score / max(scores.values())
            for path, score in scores.items()
            for text in texts[path]
        }
        assert dict(score_blocks(html)) == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(seed) for seed in range(3_000))
    long_page = "".join(f"<p>{line}</p>" for line in long_text.split("\n"))
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, long_page, long_text),
        (None, "<p>😀", "😀"),
        (None, "<p>😀", "😀"),
    ]
    pages = create_df(spark, "page_id BIGINT, html STRING", rows).withColumns(
        {"text": F.lit(1), "n_chars": F.lit("junk")}
    )
    expected = [(page_id, text, len(text)) for page_id, _, text in rows]
    assert tuples(extract_text(pages), "page_id", "text", "n_chars") == sort_rows(
        expected
    )
    assert tuples(extract_text(pages.limit(0))) == []
