"""Article text of web pages, and archives read back."""

import base64
import hashlib
import random
import re
import time
from collections import defaultdict

import pytest

from travelfeat.llm import html_text, warc

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body>
<header class="site-header"><a href="/">Home</a></header><nav><ul><li>Menu</li></ul></nav>
<div class="cookie-notice">We use cookies on this site</div>
<div class="content"><h1>{title}</h1><p>{first}</p><script>var x = "<p>no</p>";</script><p>Last  one
 &amp; done&#33;</p></div>
<div class="sidebar"><p>Read these other stories too</p></div>
<div class="comments"><p>A reader says something long about all of this</p></div>
<footer>Imprint</footer></body></html>"""


def test_the_article_is_kept_and_the_rest_left_out(spark):
    long = "A sentence of a very long article. " * 5_000
    pages = [(i, "http://news.example/a", PAGE.format(title=f"Title {i}", first=first))
             for i, first in enumerate(["Some <b>bold</b> text.", "x", long, "Some <b>bold</b> text."])]
    texts = ["Title 0 Some bold text. Last one & done!", "Title 1 x Last one & done!",
             f"Title 2 {long.strip()} Last one & done!", "Title 3 Some bold text. Last one & done!"]
    pages += [(10, "http://news.example/b", None), (11, None, ""), (12, "odd", "no markup at all"), (0, *pages[0][1:]),
              (13, "http://other.example", "<div class='content'><p>unclosed < sign")]
    texts += ["", "", "no markup at all", texts[0], "unclosed < sign"]
    found = html_text.extract_pages(spark.createDataFrame([(*p, "old") for p in pages],
                                                          "page_id long, url string, html string, host string"))
    assert sorted((r.page_id, r.url or "", r.text, r.n_chars) for r in found.collect()) == sorted(
        (p[0], p[1] or "", text, len(text)) for p, text in zip(pages, texts))
    assert html_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_hosts_with_several_templates_and_names_of_single_pages(spark):
    """No template has most of the pages, titles are ids, and the word list knows none of the other boxes."""
    containers = ['<div class="{0} text-box" id="{1}">', '<section class="{0} long-read" id="{1}">', '<div class="{0}"><div id="{1}">',
                  '<main id="{1}">', '<article class="{0}" id="{1}">']
    pages, texts = [], {}
    for i in range(60):
        title = "".join(chr(97 + int(d)) for d in str(1000 + i))
        # Every sixth article is shorter than the boxes around it.
        texts[i] = f"Story {title}" + " with a few more words" * (0 if i % 6 == 0 else 30)
        box = containers[i % 5].format(("city", "land", "sea")[i % 3], title)
        pages.append((i, "http://many.example/x", f"<body><div class='latest'><p>{'Other things to see here. ' * 4}</p></div>{box}"
                      f"<p>{texts[i]}</p></div></div></section></main></article><div class='hint'><p>Mind the step</p></div></body>"))
    found = html_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == texts


def test_names_that_mention_other_boxes_keep_their_article(spark):
    names = ["content with-sidebar", "post comments-open", "article-body no-comments", "entry share-enabled", "story-widget"]
    texts = [f"Story {i}" + " with some more words" * 9 for i in range(len(names))]
    pages = [(i, f"http://{i}.example", f"<div class='site-nav'>Menu of things</div><div class='{name}'><p>{text}</p></div>"
              f"<div class='user-comments'><p>{'I say so too. ' * 40}</p></div>") for i, (name, text) in enumerate(zip(names, texts))]
    found = html_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert [r.text for r in found.orderBy("page_id").collect()] == texts


def plain_outline(page):
    """Texts and containers of a page of div, article, section and p elements alone, which are all closed."""
    around, found = [], []
    for tag, text in re.findall(r"<(/?[a-z]+)[^>]*>([^<]*)", page):
        if tag.startswith("/"):
            around.pop()
        else:
            around.append(tag)
        if text:
            found.append((text, [k for k in range(len(around)) if around[k] != "p"], list(around)))
    return found


def test_containers_score_as_when_each_block_is_added_to_all_around_it():
    draw = random.Random(6)

    def element(depth):
        inner = "".join(element(depth + 1) for _ in range(draw.randrange(4))) if depth < 6 else ""
        tag = draw.choice(["div", "article", "section", "p"]) if inner else "p"
        tag = "div" if inner and tag == "p" else tag
        return f"<{tag}>{draw.choice('abc') * draw.randrange(1, 90)}{inner}</{tag}>"

    for _ in range(200):
        page = f"<body>{element(0)}</body>"
        expected = defaultdict(float)
        for text, containers, around in plain_outline(page):
            for steps, k in enumerate(reversed(containers)):
                path = ">".join(["", *(around[j] for j in containers if j <= k)][-html_text.PATH_STEPS:])
                expected[path] += len(text) * 0.7 ** steps * (1.6 if around[k] == "article" else 1)
        best = max(expected.values())
        assert html_text.score_containers(html_text.outline(page)) == pytest.approx({p: v / best for p, v in expected.items()})


@pytest.mark.parametrize("page", ["<div>" * 20_000 + "deep", "<b>" * 20_000 + "</i></p>" * 20_000 + "deep", "<p class='a b'>x</b>" * 20_000])
def test_long_nested_pages_take_no_longer_than_flat_ones(page):
    start = time.process_time()
    assert html_text.extract(page, set(), {})
    assert time.process_time() - start < 5


def test_archives_hold_equal_payloads_once(spark, tmp_path):
    pages = [(5, "http://a.example/ü?q=1 2", "same"), (3, None, "same"), (9, "http://b.example", "same"), (4, "x", None),
             (6, "y", ""), (7, "z", "Only\r\n\r\none 漢字"), (8, "long", "long " * 500_000), (1, "s", "tiny"), (2, "s", "tiny")]
    rows = spark.createDataFrame([(*p, "old") for p in pages], "page_id long, url string, html string, payload string")
    for least in (0, 5):
        folder = f"file://{tmp_path}/archives-{least}"
        warc.write_archives(rows, folder, min_bytes=least)
        expected = []
        for page, _, html in pages:
            payload = (html or "").encode()
            first = min(p for p, _, h in pages if (h or "") == (html or ""))
            revisits = page != first and len(payload) >= least
            expected.append((str(page), len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                             "revisit" if revisits else "response", str(first) if revisits else None,
                             None if revisits else payload))
        found = warc.read_archives(spark, folder).select(
            "page", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
        assert sorted(map(tuple, found), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])


def test_repeated_pages_keep_their_records_and_no_pages_make_no_archive(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (2, "a", "x"), (None, "a", "x")],
                                 "page_id long, url string, html string")
    warc.write_archives(rows, f"file://{tmp_path}/repeats")
    found = warc.read_archives(spark, f"file://{tmp_path}/repeats").collect()
    assert sorted((r.page or "", r.refers_to or "") for r in found) == [("", ""), ("1", ""), ("1", ""), ("2", "1"), ("2", "1")]
    warc.write_archives(rows.limit(0), f"file://{tmp_path}/none")
    assert warc.read_archives(spark, f"file://{tmp_path}/none").count() == 0
