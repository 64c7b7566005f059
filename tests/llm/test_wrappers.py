"""Articles from small sites whose pages, made up here, are known in full."""

from sitecost.llm import wrappers

SCHEMA = "page_id bigint, url string, html string, text string"


def extract(spark, pages):
    rows = [(i, url, page, None) for i, (url, page) in enumerate(pages)]
    got = {r.page_id: r for r in wrappers.main_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    assert all(r.n_chars == len(r.text) and r.url == rows[i][1] for i, r in got.items())
    return [got[i].text for i in range(len(rows))]


def test_article_element_without_what_surrounds_it(spark):
    page = (
        '<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body>'
        '<header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice">We use cookies</div>'
        '<article class="post category-search tag-social"><h1>Title {0}</h1><p><b>First\n &eacute; &lt;b&gt; {0}<br><p>Second&nbsp; part<!-- <p>no</p> --></p><ul><li>one<li>two</ul>'
        '<div class="ad">Buy</div><section id="comments"><article class="comment"><p>I agree</p></article></section></article>'
        '<aside><p>Beside</p></aside><form><p>Mail</p></form><footer>&copy; site</footer></body></html>'
    )
    pages = [("http://a.example/%d" % i, page.format(i)) for i in range(3)]
    assert extract(spark, pages) == [f"Title {i}\nFirst é <b> {i}\nSecond part\none\ntwo" for i in range(3)]


def test_site_without_article_element_is_told_by_its_wrapper(spark):
    page = (
        '<html><body><div class="x1"><div class="x2">Same words on every page of this site</div><div class="x3">'
        "<h2>Head {0}</h2><p>Long text number {0} that differs from page to page and goes on for a while.</p>{1}"
        '<p>More of it, {0} times over, so that it outweighs the rest.</p></div><div class="x4"><a href="/{0}">Link {0}</a></div></div></body></html>'
    )
    extra = ["", "<blockquote>Quoted</blockquote>"]
    pages = [("https://B.example:80/%d?x" % i, page.format(i, extra[i % 2])) for i in range(8)]
    for i, text in enumerate(extract(spark, pages)):
        lines = [f"Head {i}", f"Long text number {i} that differs from page to page and goes on for a while.", "Quoted", f"More of it, {i} times over, so that it outweighs the rest."]
        assert text == "\n".join(line for line in lines if line != "Quoted" or i % 2)


def test_alignment_gives_optional_and_repeated_groups():
    one = wrappers.page_wrapper("<div><h1>A</h1><p>x</p></div>")
    two = wrappers.page_wrapper("<div><h1>A</h1><p>y</p><p>z</p><table><tr><td>1</table></div>")
    assert wrappers.expression(wrappers.align(one, two)) == (
        "<div><h1>text</h1>(<p>#</p>)+(<table><tr><td>text</td></tr></table>)?</div>"
    )


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "<p>deep</p>" + "</div>" * 5000
    pages = [(None, None), ("x", ""), ("http://c.example/", "no tags &amp; all"), ("http://d.example/", "<p>open <a href='x>text"), ("http://e.example", deep)]
    texts = extract(spark, pages + pages[2:3])
    assert texts[:3] == ["", "", "no tags & all"] and texts[4] == "deep" and texts[5] == texts[2]
    assert wrappers.main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
