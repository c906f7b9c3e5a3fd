"""Main text of pages."""

import time

from starmart.llm.html_text import common_lines, extract_main_text, main_text, page_lines

FRAME = "<div>All rights kept by the site</div>"
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>%s<h2>Title &amp; more</h2>
<p>One <b>bold</b>
 word<br>next<p>caf&eacute; &lt;tag&gt; 1 < 2</p><div id="comments"><div><p>Nice!</p></div></div>%s</body></html>"""


def test_frame_elements_leave():
    assert page_lines(PAGE % ("", "")) == ["Title & more", "One bold word", "next", "café <tag> 1 < 2"]
    assert page_lines("") == [] and page_lines("<script>unclosed <p>x") == []
    assert page_lines("<article>a<aside>b<p>c</aside>d</article>e") == ["\x01a", "\x01d", "e"]


def test_frames_end_where_their_end_tags_are_left_out():
    assert page_lines('<p class="notice">Cookies<p>Text<p>more') == ["Text", "more"]
    assert page_lines('<ul><li class="ad">Buy<li>one<ul><li>two</ul><li>three</ul>') == ["one", "two", "three"]
    assert page_lines('<table><tr><td class="menu">Home<td>Text<tr><td>more</table>') == ["Text", "more"]
    assert page_lines('<div><div class="ad">Buy<article>Text</article></div>') == ["Buy", "\x01Text"]
    assert page_lines('<section><div class="ad">Buy<p>Text</section><p>more') == ["Buy", "Text", "more"]
    assert page_lines('<head><title>T</title><body>Text <span class="ad">Buy</span> more') == ["Text more"]


def test_stray_quotes_neither_swallow_text_nor_leak_markup():
    assert page_lines("<p><img alt='it's here'>One</p><p>Second it's fine</p><p>Third</p>") == ["One", "Second it's fine", "Third"]
    assert page_lines('<p title="5" wide">Text<p title="a > b" id=\'x>y\'>more') == ["Text", "more"]


def test_unclosed_tags_take_linear_time():
    began = time.process_time()
    for broken in ("<a ", "<!", '<a x="', "<a x='\" ", "</", "<a ="):
        page_lines(broken * 100_000)
    assert time.process_time() - began < 20


def test_labels_of_page_wrappers_are_no_frames():
    for label in ('class="content has-sidebar"', 'id="page" class="site no-header"', 'class="search-result-article"'):
        assert page_lines(f"<div {label}><p>Text</div>") == ["Text"]
    for label in ('class="box cookie-banner"', 'id="site_footer"', "class=ad"):
        assert page_lines(f"<div {label}><p>Frame</div>Text") == ["Text"]


def test_shared_lines_leave(spark):
    own = [f"<p>Text of page {k}, which is its own and longer than the frame of the site</p>" for k in range(6)]
    rows = [(k, f"https://site.example/a/{k}", FRAME + own[k]) for k in range(6)]
    rows += [(9, "https://other.example/a/1", FRAME), (10, None, None), (11, "", ""), (10, None, None)]
    rows += [(12, "http://x.example/1", f"<article><p>Shared</p></article>{FRAME}"), (13, "http://x.example/2", f"<article><p>Shared</p><p>{'more ' * 40}</p></article>{FRAME}")]
    pages = spark.createDataFrame(rows, "k long, u string, h string").repartition(3)
    found = {r["id"]: r["text"] for r in extract_main_text(pages, "k", "u", "h").collect()}
    assert all(found[k] == own[k][3:-4] for k in range(6))
    assert found[9] == "All rights kept by the site" and found[10] == found[11] == ""
    assert found[13].startswith("Shared more") and "rights" not in found[13]
    assert extract_main_text(pages.limit(0), "k", "u", "h").count() == 0


def test_alignment():
    assert common_lines(list("abcdef"), list("xbdaef")) == {1, 3, 4, 5}
    assert common_lines(list("axbxc"), list("axxbc")) in ({0, 1, 3, 4}, {0, 1, 2, 4})
    assert common_lines(["a"] * 3000, ["a"] * 2000) == set(range(2000))
    assert main_text(["a", "b"], [["a", "b"]]) == "a b"  # copies of one page
    assert main_text(["a", "b"], [["a", "b"], ["a", "c"]]) == "b"


def test_short_articles_in_large_frames_lose_the_frame():
    menu = [f"Section {k}" for k in range(30)]
    item, other = "This item has just one line of its own, which is short", "Another item"
    assert main_text([*menu, item], [[*menu, other]]) == item


def test_results_do_not_depend_on_partitions(spark):
    menu = "".join(f"<div>Part {k}</div>" for k in range(5))
    rows = [(k, f"https://site.example/{k % 7}/{k}", f"{menu}<p>Text {k // 3} that three pages of the site share in full</p>") for k in range(60)]
    rows += [(100 + k, f"https://b.example/{k}", f"{menu}<p>One text of which there are just copies</p>") for k in range(30)]
    rows += [(200, "https://b.example/x", f"{menu}<p>And one other text that differs from all of them</p>")]
    pages = spark.createDataFrame(rows, "k long, u string, h string")
    before, results = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in (1, 3, 20):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        results.append({r["id"]: r["text"] for r in extract_main_text(pages.repartition(n), "k", "u", "h").collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2] and len(results[0]) == len(rows)
    assert results[0][4] == "Text 1 that three pages of the site share in full"
    assert results[0][100] == results[0][129] == "One text of which there are just copies"


def test_large_hosts_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("starmart.llm.html_text.PART_PAGES", 10)
    rows = [(k, f"https://site.example/{k}", f"{FRAME}<p>Text of page {k}, longer than the frame of its site is</p>") for k in range(90)]
    pages = spark.createDataFrame(rows, "k long, u string, h string")
    found = extract_main_text(pages, "k", "u", "h").collect()
    assert len(found) == 90 and sum(r["text"].startswith("Text") for r in found) >= 88


def test_cuts_of_large_hosts_change_no_text(spark, monkeypatch):
    """Neighbours in path order share a section's frame, and copies fill whole parts."""
    rows = []
    for k in range(120):
        section = f"<p>Frame of section {k // 4}, which only its four pages have</p>"
        text = f"Text {k} is the page's own and far longer than the frame of the section that it is in, as articles are"
        rows.append((k, f"https://site.example/{k // 4:03}/{k}", f"{section}<p>{'The same text on many pages' if 40 <= k < 75 else text}</p>"))
    rows += [(200 + k, f"https://site.example/015/copy/{k}", f"{FRAME}<p>Copies that fill more than one part of their host</p>") for k in range(35)]
    pages, texts = spark.createDataFrame(rows, "k long, u string, h string"), []
    for size in (1_000, 10, 3):
        monkeypatch.setattr("starmart.llm.html_text.PART_PAGES", size)
        found = extract_main_text(pages, "k", "u", "h").collect()
        assert len(found) == len(rows)
        texts.append({r["id"]: r["text"] for r in found})
    assert texts[0] == texts[1] == texts[2]
    assert all(texts[2][k].startswith("Text") for k in range(40))
