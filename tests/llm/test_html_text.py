"""Main text of small pages, made up for the test."""

import pytest

from cardlake.llm.html_text import main_text, page_blocks

ARTICLE = """<!DOCTYPE html><head><title>T &am</title></head><body><header>Site</header><nav><ul><li><a href="/x">Menu</a></ul></nav>
<!-- ad --><div class="ad">Buy</div><script>var t="</article>";</script><article><header><h1>Fish &amp; <b>chips</b></h1></header>
<p>One<br>two&nbsp;<i>th</i>ree<p title="a>b">Four &lt;5
<div class="cookie-notice">Accept<div>now</div></div><p>Six</p><form>Name</form><section id="comments"><article>Nice!</article></section>
<footer>By me</footer><p>End</p></article><aside>More</aside><footer>&copy; Site</footer>"""


def test_marked_article():
    assert page_blocks(ARTICLE) == (True, ["Fish & chips", "One two three", "Four <5", "Six", "End"])


@pytest.mark.parametrize("page", [
    "<head><title>T</title><meta charset=utf-8><body><article>{}</article>",  # the end of the head may be left out
    "<article class='overflow-hidden'>{}</article>",
    "<article aria-hidden=false data-id='menu'>{}</article>",
    "<article title='The hidden valley'>{}</article>",
    "<button><article>{}</article><button>Like</button>",
    "<article><svg viewBox='0 0 1 1'>{}</article>",
    "<article><span class='share'><span>a</span> <b>b</b></span>{}",
    "<article>{}<div hidden>x</div><div aria-hidden='true'>y</div><div style='color:red; display: none'>z</div></article>",
])
def test_article_survives_loose_markup(page):
    assert page_blocks(page.format("<p>First words<p>Last words"))[1] == ["First words", "Last words"]


def test_long_and_repeated_pages(spark):
    html = f"<article>{'<p>word</p>' * 200_000}</article>"
    rows = main_text(spark.createDataFrame([(1, "u", html), (1, "u", html), (2, None, "<button>" * 20_000 + "end")], "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], len(r["text"])) for r in rows) == [(1, 999_999), (1, 999_999), (2, 3)]


def test_unmarked_pages_lose_what_the_host_repeats(spark):
    page = lambda k: (k, f"http://a.example/{k}", f"<div>Welcome to our site, the best place for all your daily news</div>"
                      f"<div>Story {k} tells of {k} ships</div><div>Contact</div>")
    rows = [page(k) for k in range(12)] + [(20, "http://b.example/", "<div>Contact</div>"), (21, None, None), (22, "x", ""), (23, None, ARTICLE)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{k: f"Story {k} tells of {k} ships" for k in range(12)}, 20: "Contact", 21: "", 22: "",
                   23: "Fish & chips One two three Four <5 Six End"}


def test_marked_articles_lose_notices_that_the_host_repeats(spark):
    """A notice that most pages mark as one goes where a page does not; copied articles, shared titles and quotes stay."""
    notice = "Sign up to our letter and never miss a story again"
    quote = "To be or not to be that is the question"
    title = "The long and winding story of the three old ships"
    page = lambda k, text, around="": (k, f"http://a.example/{k}", f"<div class='newsletter'>{around}</div><article>{text}</article>")
    rows = [page(k, f"<p>Story {k}</p>", f"<p>{notice}</p><p>{title}</p>") for k in (*range(6), *range(20, 26))]
    rows += [page(k, f"<p>Story {k}</p><p>{notice}</p><p>{quote}</p><p>He said: {notice}</p>") for k in range(6, 12)]
    rows += [page(k, f"<h1>{title}</h1><p>Copied text</p>") for k in range(12, 16)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{k: f"Story {k}" for k in (*range(6), *range(20, 26))}, **{k: f"Story {k} {quote} He said: {notice}" for k in range(6, 12)},
                   **{k: f"{title} Copied text" for k in range(12, 16)}}


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
