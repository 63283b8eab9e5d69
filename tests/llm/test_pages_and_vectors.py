"""Page texts, address verdicts and near vectors on small rows that the tests make up."""

from __future__ import annotations

import numpy as np
import pytest

from retailforge.llm.embedding_dedup import link_near_vectors
from retailforge.llm.html_text import extract_main_text, main_text
from retailforge.llm.url_filter import Rule, judge_urls

PROSE = "A sentence of some length, with commas, that belongs to the article itself"


@pytest.mark.parametrize(("html", "want"), [
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{PROSE}<p>More &amp; more.</article><footer>f</footer>",
     f"Title {PROSE} More & more."),
    (f'<div class="site-sidebar"><p>{PROSE}</p></div><div id=main><h2>T</h2><p>{PROSE}</p><p>a<br>b <i>c</i>d</p></div>', f"T {PROSE} a b cd"),
    (f'<main><p>{PROSE}</p><form><p>Name</p></form><div class="comments"><p>{PROSE}, reader</p></div></main>', PROSE),
    (f"<body><script>var a = '<p>no</p>';</script><style>p{{}}</style><!-- <p>no</p> --><p>{PROSE}</p", f"{PROSE}</p"),
    (f'<div class=topnav><p>{PROSE}</p></div><div class="page with-sidebar"><div class=post><p>{PROSE}</p><div class=adbox>Buy</div>'
     f'<h2 id="share-and-comment">Share</h2><p>{PROSE}</p></div><ol class=commentlist><li>{PROSE}, reader</ol></div>', f"{PROSE} Share {PROSE}"),
    (f'<main><article><p>{PROSE}</p></article><article class="comment odd"><p>{PROSE}, reader, twice, as long</p></article></main>', PROSE),
    (f"<div><p>Before.</p><div><p>{PROSE}</p><p>{PROSE}</p></div><p>After.</p><p>Imprint</p></div>", f"Before. {PROSE} {PROSE} After."),
    ("<nav><a href=/>only</a> a menu</nav>", ""), ("plain \n text", "plain text"), ("", ""), (None, ""),
])
def test_main_text(html, want):
    assert main_text(html) == want


def test_names_do_not_hide_the_article():
    widget = '<div class="elementor-widget elementor-widget-{}"><div class="elementor-widget-container">{}</div></div>'
    built = "".join(widget.format(kind, text) for kind, text in (
        ("heading", "<h2>T</h2>"), ("text-editor", f"<p>{PROSE}</p>"), ("icon-list", "<ul><li>a<li>b</ul>"), ("text-editor", f"<p>{PROSE}</p>"),
        ("share-buttons", "<a href=/s>Share</a>")))
    assert main_text(f"<article>{built}</article>") == f"T {PROSE} a b {PROSE}"
    some = f'<p>{PROSE}</p><div class="notice"><p>Mind the gap.</p></div><p>{PROSE}</p><div class=related><h3>More</h3><a href=/m>More</a></div>'
    assert main_text(f"<article>{some}</article>") == f"{PROSE} {PROSE}"
    for name in ("notice", "promo", "banner"):
        assert main_text(f'<div><p>{PROSE}.</p><div class="{name}">One sentence, and no link.</div><p>{PROSE}.</p></div>') == f"{PROSE}. {PROSE}."
        assert main_text(f'<article><p>Lead.</p><div class="{name}"><p>{PROSE}</p></div><p>{PROSE}</p></article>') == f"Lead. {PROSE} {PROSE}"
        assert main_text(f'<div class="{name}-title"><h1>T</h1></div><article><p>{PROSE}</p></article>') == PROSE
        assert main_text(f'<article><div class="{name}"><h1>T</h1></div><p>{PROSE}</p></article>') == f"T {PROSE}"
    page = f'<div class="menu">Home</div><div class=post><h1>T</h1><p>{PROSE}</p></div><div class=comments><p>{PROSE}, {PROSE}, {PROSE}</p></div>'
    for name in ("header-fixed", "sidebar-right", "comments-open"):
        assert main_text(f'<body><div class="{name}">{page}</div></body>') == f"T {PROSE}"
    assert main_text(f"<div class=ad><p>{PROSE}</p></div><article><p>Short.</p></article>") == "Short."


@pytest.mark.parametrize("inside", [
    '<svg width="1"/>', "<svg><path d=x /><title>icon</title></svg>", "<svg><svg><text>a</text></svg><text>b</text></svg>",
    "<svg><path d=x>", "<select><option>a<option>b", "<div><select><option>a</div>", "<iframe src=x>", "<iframe src=x />",
    "<select><option>a</select>", "<SVG/><svg>a</SVG>"])
def test_embedded_elements_take_no_text_with_them(inside):
    assert main_text(f"<article><p>{PROSE}</p>{inside}<p>{PROSE}</p><svg><path d=y></svg><p>End.</p></article>") == f"{PROSE} {PROSE} End."
    assert main_text("<article><p>wo<svg/>rd <svg><a>x</a></svg>here</p></article>") == "word here"


def test_an_article_in_several_blocks_is_whole():
    row = f"<div class=row><div class=col><p>{PROSE}.</p><p>{PROSE}.</p></div></div>"
    links = "<div><ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul></div>"
    assert main_text(f"<body>{links}<div><h1>T</h1>{row * 3}<div><p>The end.</p></div></div>{links}") == " ".join(["T", *[f"{PROSE}."] * 6, "The end."])
    mixed = f"<div class=row>{links * 20}<div class=col><p>{PROSE}.</p></div></div>"
    assert main_text(f"<div>{row}{mixed}</div>") == " ".join([f"{PROSE}."] * 3)


def test_page_rows_are_kept(spark):
    pages = spark.createDataFrame([(1, None, "<p>a</p>", "x"), (1, None, "<p>a</p>", "x"), (None, "u", None, "y")], "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    assert got == [(1, None, "a"), (1, None, "a"), (None, "u", "")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_url_rules_and_hosts(spark):
    rules = [Rule("allow", "org"), Rule("block", "bad.org", "/x/"), Rule("block", "com", "/de/")]
    urls = ["http://A.Bad.org/x/1?q#f", "https://bad.org/X/1", "https://notbad.org", "ftp://q.com/de/1", "no address", None, "http://e.net?a=1"]
    rows = {r["page_id"]: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()}
    assert rows[0] == ("a.bad.org", "/x/1", "bad.org/x/", "block")
    assert rows[1] == ("bad.org", "/X/1", "org/", "allow")
    assert rows[2][:3] == ("notbad.org", "", None)
    assert rows[3] == ("q.com", "/de/1", "com/de/", "block")
    assert rows[4][:3] == rows[5][:3] == ("", "", None) and rows[6][0] == "e.net"
    assert {r[3] for r in rows.values()} <= {"allow", "block"}
    assert judge_urls(spark.createDataFrame([], "page_id int, url string"), rules).count() == 0


def test_trees_judge_by_spelling(spark):
    urls = [(i, f"http://s{i}.org/{'buy-now/777777' if i % 2 else 'essay'}/{i}") for i in range(400)]
    urls += [(1000 + i, f"http://s{i}.net/{'buy-now/777777' if i % 2 else 'essay'}/{i}") for i in range(100)]
    rules = [Rule("allow", "org"), Rule("block", "org", "/buy-now/")]
    rows = judge_urls(spark.createDataFrame(urls, "page_id int, url string"), rules).where("page_id >= 1000").collect()
    assert all((r["verdict"] == "block") == bool(r["page_id"] % 2) for r in rows)


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    base[100:180] = base[0] + 0.05 * rng.normal(size=(80, 16))
    base[200:210] = base[199]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(base.astype(np.float32))]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [float("inf")] * 16, []]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: tuple(r)[1:] for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = base.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert all(got[i][0] == near[i].sum() - 1 for i in range(300))
    assert all(got[i][1] == 0 for i in range(100, 180)) and all(got[i][1] == 199 for i in range(199, 210))
    assert all(got[1000 + i] == (0, 1000 + i, True) for i in range(len(odd)))
    assert link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
