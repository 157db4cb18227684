"""Page operators on small tables with odd rows."""

from __future__ import annotations

import hashlib
import time

import pytest

from landfall.llm import html_text, url_filter, warc
from landfall.llm.staging import Staging

LONG = "<p>" + "A sentence of a page that others repeat. " * 40 + "</p>"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, "https://a.example.com/1", LONG), (5, "https://b.example.com/ü x", LONG), (3, None, LONG), (5, "https://b.example.com/ü x", LONG),
        (7, "http://c.example.com", "short"), (8, "http://c.example.com", "short"), (9, "", None), (None, "x", LONG), (None, None, ""),
        (10, "http://d.example.com", "Ünï" * 600),
    ]
    return spark.createDataFrame([(*r, "kept") for r in rows], "page_id long, url string, html string, digest string").repartition(3)


def test_archives_round_trip(spark, pages):
    staging = Staging(spark, "test")
    folder = f"{staging.folder}/archives"
    manifest = warc.write_archives(pages, folder, staging, roll_bytes=600)
    got = warc.read_archives(folder, manifest, payloads=True).collect()
    assert manifest.count() > 2 and len(got) == pages.count()
    payloads = {r.payload_digest: bytes(r.payload) for r in got if r.record_type == "response"}
    for r in got:
        assert hashlib.sha1(payloads[r.payload_digest]).hexdigest() == r.payload_digest and len(payloads[r.payload_digest]) == r.payload_bytes
    long = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got if r.payload_bytes == len(LONG))
    assert long == [(0, "revisit", 5), (1, "revisit", 5), (3, "revisit", 5), (5, "response", None), (5, "revisit", 5)]
    assert all(r.record_type == "response" for r in got if r.payload_bytes < 1000)


def test_equal_input_gives_equal_archives(spark, pages):
    sizes = []
    for _ in range(2):
        staging = Staging(spark, "test")
        manifest = warc.write_archives(pages, f"{staging.folder}/archives", staging)
        sizes.append(sorted(tuple(r) for r in manifest.collect()))
    assert sizes[0] == sizes[1]
    empty = warc.write_archives(pages.limit(0), f"{staging.folder}/none", Staging(spark, "test"))
    assert warc.read_archives(f"{staging.folder}/none", empty).count() == 0


def test_main_text(spark, pages):
    # A made-up page with the parts that a site adds around an article.
    page = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Menu</a></li></ul></nav>"
        "<div class='cookie notice'><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>First\n  part,<b> bold</b><br>and&nbsp;more of it.<p>Second part"
        " ends here.</p><script>var a='<p>no</p>'</script><!-- <p>no</p> --><p>Third.</p></article><section class=comments><div class=comment><p>I like it very much indeed.</p></div></section>"
        "<aside class=sidebar><p>Most read today.</p></aside><form><p>Sign up.</p></form><footer>&copy; Us</footer>"
    )
    assert html_text.main_text(page, html_text.train()).split("\n\n") == ["A & B", "First part, bold and more of it.", "Second part ends here.", "Third."]
    got = html_text.extract_text(pages).collect()
    assert len(got) == pages.count() and all(r.n_chars == len(r.text) for r in got)
    assert all(r.text == "" for r in got if r.url == "")


def test_an_article_after_elements_without_an_end_tag():
    # Made-up pages: HTML lets authors leave </head> out, and an svg may be closed in its own tag.
    article = "<article><h1>A bridge</h1><p>The bridge stays closed until the summer, the council said.</p></article>"
    text, model = "A bridge\n\nThe bridge stays closed until the summer, the council said.", html_text.train()
    for before in (
        "<head><meta charset=utf-8><title>T</title><style>p{}</style><script>var a='<p>no</p>'</script><body>",
        "<head><title>T</title></head><body><svg class='a>b' viewBox=\"0 0 1 1\" />",
        "<body><svg/>",
        "<body><svg class=a/><text>no</text></svg>",
        "<body><svg-icon name=menu></svg-icon>",
    ):
        assert html_text.main_text(f"<!DOCTYPE html><html>{before}{article}", model) == text, before


def test_articles_without_a_container_of_their_own():
    # Made-up pages in plain layouts.
    first = "The harbour was rebuilt after the war, and for thirty years it served the fishing fleet of the whole coast."
    second = "Since then most boats have gone, and the sheds stand empty except for a small museum of nets and lamps."
    third, paragraphs = "It opens on Sundays.", "<h1>The harbour</h1><p>{}</p><p>{}</p><p>{}</p>"
    article, links = paragraphs.format(first, second, third), '<a href="/">Home</a> <a href="/n">News</a> <a href="/c">Contact</a>'
    parts, model = f"The harbour\n\n{first}\n\n{second}\n\n{third}", html_text.train()
    for page in (
        f"<body><div>{links}</div>{article}<div>Copyright 2020 by the harbour office. All rights reserved.</div></body>",
        f"<body><nav>{links}</nav>{article}<footer><p>Copyright</p></footer></body>",
        f'<body><div class="css-1x7ab"><div class="sc-k9f2">{links}</div><div class="jsx-88"><div class="q1z">{article}</div></div><div class="b7">Copyright</div></div></body>',
    ):
        assert html_text.main_text(page, model) == parts, page
    lines = f"<h1>The harbour</h1>{first}<br><br>{second}<br>{third}"
    for page in (f"<body><nav>{links}</nav><div>{lines}</div><footer><p>Copyright</p></footer></body>", f"<body>{lines}<footer><p>Copyright</p></footer></body>"):
        assert html_text.main_text(page, model) == f"The harbour\n\n{first} {second} {third}", page


def test_broken_markup_takes_time_in_proportion():
    model, start = html_text.train(), time.process_time()
    html_text.main_text("<p>A text.</p><" + "a" * 1_000_000, model)
    html_text.main_text("<div>" * 20_000 + "</span></p>" * 20_000, model)
    assert time.process_time() - start < 5


def test_url_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    urls = {
        "http://WWW.Example.org/es/x?y#z": ("www.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "https://sussex.ac.uk?porn-o": ("sussex.ac.uk", "", None, "block"),
        "https://essex.ac.uk/": ("essex.ac.uk", "/", None, "allow"),
        "https://casino.example.net/poker": ("casino.example.net", "/poker", None, "block"),
        "https://casino.example.net/casino": ("casino.example.net", "/casino", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, rules).collect()}
    assert got == dict(enumerate(urls.values()))
