"""Main-text extraction from made-up sites whose article texts are known."""

import random

from starmart.llm.templates import deduce_templates, extract_text

SCHEMA = "page_id long, url string, html string, TEXT string"


def site(host, n, article, rng):
    """Pages with every kind of text that must go, around ``n`` different articles."""
    rows, expected = [], {}
    for i in range(n):
        words = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "epsilon"], k=rng.randint(3, 30))) for _ in range(3)]
        body = f"<h1>{words[0]} &amp; co</h1><p>{words[1]}<b> bold</b>er<p>{words[2]}\n\t&nbsp;<br>a &lt; b"
        inner = f"<article>{body}<div class='comments'><p>first!</p></div></article>" if article else f"<div class='text'>{body}</div>"
        page = (f"<!DOCTYPE html><html><head><title>{words[0]}</title><style>p>a{{}}</style></head><body>"
                f"<script>var t='<p>no</p>';</script><nav><ul><li><a href='/x>y'>Home</a></ul></nav><!-- <p>no</p> -->"
                f"<div class='cookie-notice'>We use cookies</div><div class=links><a href=/{i}>Story {i} of many</a></div>"
                f"<div>All rights and wrongs</div>{inner}<form><label>Mail</label></form><aside>More</aside>"
                f"<footer>&copy; {host}</footer></body>")
        rows.append((len(rows), f"https://{host}/p{i}?q=//x", page, "clash"))
        expected[i] = f"{words[0]} & co\n\n{words[1]} bolder\n\n{words[2]} a < b"
    return rows, expected


def test_articles_are_found_on_both_kinds_of_sites(spark):
    rng = random.Random(9)
    for article in (True, False):
        rows, expected = site("news.example", 30, article, rng)
        found = {r.PAGE: r.TEXT for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert found == expected


def test_odd_pages(spark):
    rows = [(1, None, None, ""), (2, "x", "", ""), (3, "http://a.example", "<p>only <b>text", ""), (None, "//b.example/", "plain &#233;", ""),
            (5, "http://c.example", "<article><p>" + "long " * 50_000, ""), (5, "http://c.example", "<div <p>'broken", ""),
            (6, "http://d.example", "<!-- open", ""), (7, "http://e.example", "1 < 2 > 0 <3", "")]
    found = [(r.PAGE, r.TEXT) for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(rows)
    assert {(1, ""), (2, ""), (3, "only text"), (None, "plain é"), (5, ("long " * 50_000).strip()), (6, ""),
            (7, "1 < 2 > 0 <3")} <= set(found)
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def texts(spark, pages, host="site.example"):
    rows = [(i, f"https://{host}/{i}", page, "") for i, page in enumerate(pages)]
    return [r.TEXT for r in extract_text(spark.createDataFrame(rows, SCHEMA)).orderBy("PAGE").collect()]


def test_names_never_hide_what_holds_the_article(spark):
    assert texts(spark, [
        "<html class='nav'><body class='single-post has-sidebar widget'><article class='share'>one",
        "<article><header class='entry-header'><h1>Title</h1></header><p>two</article>",
        "<div><section id='social-security'><p>three</section></div>",
        "<div class='widget'><article><p>four</article></div><div class='sidebar'>side</div>",
        "<form id='page'><main><p>five</main></form>",
        "<article>six</article><div class='related'><article>teaser</article></div>",
    ]) == ["one", "Title\n\ntwo", "three", "four", "five", "six"]


def test_embedded_elements_end_where_they_are_closed(spark):
    assert texts(spark, [
        "<article><p>a<svg class='x'/>b<p>c<svg><text>no</text></svg>d</article>",
        "<article><button>Like<p>e<button>no</button>f<p>g</article>",
        "<article><select><p>h<object data='x'><p>i</article>",
        "<article><script src='x'/><p>j<script>no</script><title/>k<button-row>l</button-row></article>",
        "<article>m<script src=/x/>no</script>n<style>no",
        "<nav class='x'/><p>o",
    ]) == ["ab\n\ncd", "Like\n\nef\n\ng", "h\n\ni", "jkl", "mn", "o"]


def test_template_survives_pages_without_it(spark):
    page = "<body><div>Our motto</div><div class='text'><p>Story {0}<p>More {0}</div><div>Made with care</div>"
    pages = [page.format(i) for i in range(20)] + [None, "", "<p>Error 500", "<div>"]
    assert texts(spark, pages) == [f"Story {i}\n\nMore {i}" for i in range(20)] + ["", "", "Error 500", ""]


def test_classes_nest_in_the_containers_of_one_section(spark):
    shop = "<div class='shop'><p>Ships in two days<p>Item {0}<p>Returns are free</div>"
    blog = "<div class='blog'><p>Entry {0}{1}</div>"
    pages = [shop.format(i) for i in range(10)] + [blog.format(i, "<p>Summary" if i % 3 else "") for i in range(30)]
    # A text that shares its pages with no other token is no part of a template.
    assert texts(spark, pages) == [f"Item {i}" for i in range(10)] + [
        f"Entry {i}" + ("\n\nSummary" if i % 3 else "") for i in range(30)]


def test_only_repeated_containers_are_link_lists(spark):
    source = "<ul><li><a href='x'>Source {0}</a></ul>"
    article = [f"<article><p>Text {i}{source.format(i)}</article>" for i in range(10)]
    assert texts(spark, article) == [f"Text {i}\n\nSource {i}" for i in range(10)]
    assert texts(spark, [f"<div><p>One{source.format(1)}</div>"]) == ["One\n\nSource 1"]
    mixed = [f"<div><p>Text {i}</div>" + (source.format(i) if i else "<ul><li>Plain</ul>") for i in range(20)]
    assert texts(spark, mixed) == ["Text 0\n\nPlain"] + [f"Text {i}" for i in range(1, 20)]


def test_page_specific_ids_share_a_template_however_it_is_joined(spark):
    page = "<body class='post-{0}'><div id='post-{0}' class='post-{0}'><p>Our motto<p>Story {0}</div>"
    rows = spark.createDataFrame([(i, "//a.example", page.format(i), "") for i in range(20)], SCHEMA)
    for most in (0, 100):
        found = extract_text(rows, broadcast_tokens=most).orderBy("PAGE").collect()
        assert [r.TEXT for r in found] == [f"Story {i}" for i in range(20)]
    hosts = rows.selectExpr("'a' HOST", "html HTML", "page_id KEY")
    assert deduce_templates(hosts).count() == 1


def test_repeated_headings_of_articles_stay_and_compound_names_go(spark):
    # Twelve made-up pages of one site.
    page = ("<body><div class='top-bar'>Menu</div><article><h2>Summary</h2><p>Story {0} begins.</p><h2>Details</h2><p>Story {0} ends.</p>"
            "<section id='social-security'><p>Pensions {0}.</p></section><ul class='comment-list'><li>Nice {0}</li></ul>"
            "<div class='comments-area'>Reply {0}</div><div id='cookie-notice'>We use cookies</div><div class='ad-slot ad-slot-3'>Buy {0}</div>"
            "</article></body>")
    rows = [(i, "http://site.example/x", page.format(i)) for i in range(12)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.PAGE: r.TEXT for r in found.collect()} == {
        i: f"Summary\n\nStory {i} begins.\n\nDetails\n\nStory {i} ends.\n\nPensions {i}." for i in range(12)}


def test_a_site_without_telling_names_is_cleaned_by_its_template(spark):
    page = ("<body><div class='a'><p>All topics</p><p>Contact us</p></div><div class='b'><p>Text {0} is long.</p><p>It ends {0}.</p></div>"
            "<div class='c'><p>Made by us</p></div></body>")
    rows = [(i, "http://plain.example/x", page.format(i)) for i in range(12)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.TEXT for r in found.collect()} == {f"Text {i} is long.\n\nIt ends {i}." for i in range(12)}
