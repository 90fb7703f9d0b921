import gzip
import hashlib
import time

import pytest

from tickvol.llm.extraction import extract_articles, main_text
from tickvol.llm.warc import read_chunks, write_archives, archive_round_trip

PAGES = "page_id long, url string, html string, extra int"


def test_round_trip_gives_back_every_payload_in_chunks(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 400
    rows = [(1, "http://a/ä b", long, 0), (2, None, long, 0), (3, "u", None, 0), (4, "u", "", 0),
            (5, "u", "short", 0), (6, "u", "short", 0), (None, "u", long, 0), (8, "u", "x" * 5000, 0)]
    pages = spark.createDataFrame(rows, PAGES)
    folder = str(tmp_path / "w")
    manifest = write_archives(spark, pages, folder)
    chunks = read_chunks(manifest, folder, step_bytes=700).collect()
    payloads = {}
    for c in sorted(chunks, key=lambda c: (c.record_id or "", c.chunk_no)):
        if c.record_type == "response":
            payloads[c.record_id] = payloads.get(c.record_id, b"") + bytes(c.chunk)
            assert hashlib.sha1(payloads[c.record_id]).hexdigest() == c.digest_so_far
            assert len(payloads[c.record_id]) == c.bytes_so_far
    assert payloads == {str(i): (h or "").encode() for i, _, h, _ in rows if i in (2, 3, 4, 5, 6, 8)}
    revisits = {c.record_id: (c.refers_to, c.payload_bytes) for c in chunks if c.record_type == "revisit"}
    assert revisits == {"1": ("2", len(long.encode())), None: ("2", len(long.encode()))}
    archive = next(iter((tmp_path / "w").glob("*.warc.gz")))
    assert gzip.open(archive).read(10) == b"WARC/1.1\r\n"


def test_report_of_empty_table_is_empty(spark, tmp_path):
    assert archive_round_trip(spark, spark.createDataFrame([], PAGES), str(tmp_path / "w")).count() == 0


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/x">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, you see.</div>
<article><header><h1>A  title</h1></header><p><b>First, a long &amp; winding
sentence.<br>It goes on, and on.<p>Short.</p>%s</article>
<aside>Other news.</aside><section id="comments"><p>I, a reader, disagree. Strongly, too.</p></section>
<form><button>Send</button></form><footer>&copy; us</footer></body></html>"""


def test_article_is_found_among_the_furniture():
    text = main_text(PAGE % "<p>Last&nbsp;one, with\tspaces.</p>")
    assert text == "A title\nFirst, a long & winding sentence. It goes on, and on.\nShort.\nLast one, with spaces."


def test_article_without_semantic_elements_is_found_by_its_paths():
    body = "".join(f"<p>Sentence {i}, which runs on for a while, ends here.</p>" for i in range(5))
    menu = "".join(f'<li><a href="{i}">Item {i}</a></li>' for i in range(9))
    text = main_text(f"<body><div><ul>{menu}</ul></div><div><h2>Head</h2>{body}</div><div><p>All rights</p></div></body>")
    assert text.split("\n")[0] == "Head" and len(text.split("\n")) == 6


def test_marked_wrappers_and_forms_do_not_hide_the_article():
    page = PAGE % "<p>Last one, with spaces.</p>"
    wanted = main_text(page)
    for start, end in (('<div class="has-sidebar">', "</div>"), ('<div id="no-sidebar"><form>', "</form></div>")):
        assert main_text(page.replace("<body>", "<body>" + start).replace("</body>", end + "</body>")) == wanted
    body = "".join(f"<p>Sentence {i}, which runs on for a while, ends here.</p>" for i in range(5))
    assert len(main_text(f'<body><div class="has-sidebar"><div>{body}</div></div></body>').split("\n")) == 5


def test_comments_stay_out_however_long():
    talk = "<article class='comment'><p>I, a reader, disagree. Strongly, too, and at length.</p></article>" * 9
    page = f"<div class='has-sidebar'><article><p>A short, plain text.</p></article><div class='comments'>{talk}</div></div>"
    assert main_text(page) == "A short, plain text."


def test_headings_sections_and_link_heavy_paragraphs_are_kept_without_semantic_elements():
    line = "<p>Sentence {}, which runs on for a while, ends here.</p>"
    long, short = ("".join(line.format(i) for i in n) for n in (range(7), range(7, 10)))
    menu = "<div><ul>" + '<li><a href="/">Item</a></li>' * 9 + "</ul></div>"
    linked = '<p><a href="/x">A linked sentence, nearly all of it</a>, it is.</p>'
    for left, right in (("<div>", "</div>"), ("", "")):
        text = main_text(f"<body>{menu}{left}<h1>Title</h1><div>{long}{linked}</div>{right}</body>").split("\n")
        assert text[0] == "Title" and len(text) == 9 and text[-1].startswith("A linked")
        text = main_text(f"<body>{menu}{left}<div>{long}</div><div>{short}</div>{right}</body>").split("\n")
        assert [t.split(",")[0] for t in text] == [f"Sentence {i}" for i in range(10)]


PROSE = "<p>Sentence {}, which runs on for a while, ends here.</p>"


def article(*parts):
    """An article with prose before the parts, in a page with a menu and adverts in it."""
    body = "".join(PROSE.format(i) for i in range(5)) + "".join(parts)
    related = '<div class="related-posts"><h3>More</h3><ul>' + '<li><a href="/">Other story</a></li>' * 3 + "</ul></div>"
    return f'<body><nav>Menu</nav><article>{body}{related}<div class="ad">Buy this, now.</div></article></body>'


def test_names_made_from_headings_or_by_page_builders_hide_nothing():
    sections = {
        '<h2 id="related-work">Related work</h2>': ["Related work"],
        '<h2 id="menu">The menu</h2>': ["The menu"],
        f'<section id="social-history"><h2>Social history</h2>{PROSE.format(8)}</section>': ["Social history", "Sentence 8"],
        f'<div class="elementor-widget">{PROSE.format(8)}</div><div class="elementor-widget">{PROSE.format(9)}</div>': ["Sentence 8", "Sentence 9"],
        '<div class="elementor-widget"><h3>Alone</h3></div>': ["Alone"],
    }
    for part, added in sections.items():
        found = main_text(article(part)).split("\n")
        assert [t.split(",")[0] for t in found] == [*(f"Sentence {i}" for i in range(5)), *added], part


def test_formulas_run_on_in_their_sentence():
    formula = "<p>The sum <math><mi>a</mi><mo>+</mo><mi>b</mi></math> is known, of course, to all.</p>"
    assert main_text(article(formula)).endswith("\nThe sum a+b is known, of course, to all.")


def test_all_articles_side_by_side_are_kept():
    five, two = ("".join(PROSE.format(i) for i in n) for n in (range(5), range(5, 7)))
    for page in ("<body>{}</body>", "<body><main>{}</main></body>"):
        text = main_text(page.format(f"<article>{five}</article><article>{two}</article>"))
        assert len(text.split("\n")) == 7


@pytest.mark.parametrize("tags", ["<b></i>", "<b>x<hr>", "<p><b></div>", "<li><a></ul>", "<div><h2></p>x"])
def test_a_long_page_of_badly_nested_tags_takes_seconds(tags):
    start = time.process_time()
    main_text(tags * ((1 << 20) // len(tags)) + "end")
    assert time.process_time() - start < 30


def test_odd_pages(spark):
    rows = [(1, None, None, 0), (1, None, None, 0), (2, "u", "", 0), (3, "u", "<p>" * 3000 + "deep", 0), (4, "u", "no tags", 0)]
    found = extract_articles(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [
        (1, "", 0), (1, "", 0), (2, "", 0), (3, "deep", 4), (4, "no tags", 7)
    ]
    assert extract_articles(spark.createDataFrame([], PAGES)).count() == 0
