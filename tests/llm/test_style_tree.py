import random
from collections import Counter

import pytest

from spindlecast.llm.style_tree import extract_main_text
from tests.llm.support import collect_by_id, generate_words, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
SINGLE_PAGES = {
    None: "",
    "": "",
    "plain  1 < 2 &amp;amp; &#x1F600;\ttext": "plain 1 < 2 &amp; 😀 text",
    '<title>T</title><script>a="</p>"</script><!-- <p>x -->'
    '<P title="a>b">One <b>bo</b>ld<br>two<p>three': "One bold\ntwo\nthree",
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><style>p{}": "a\nb\nc\nd",
    "<header>Site</header><nav>Home</nav><article><header><h1>Title</h1></header><p>Body <a href=x>link</a></p>"
    "<div class='share-bar'>Share</div><form>Mail</form></article>"
    "<div class=x>Tip</div><footer>End</footer>": "Title\nBody link",
    "<div class='wrap has-sidebar'><p>Kept</p><div id=comments><article>Nice</article></div><p hidden>No</p>"
    "<ul><li><a href=/>Home</a></ul><div class='cookie notice'>OK?</div></div>": "Kept",
    "<div>" * 5000 + "deep": "deep",
    "<p>long text" * 20_000: "\n".join(["long text"] * 20_000),
}


def generate_site_pages(rng, host, n_pages):
    """Yield (url, html, article text) for pages with no semantic markup to identify the main content."""
    menu, legal, tip = (" ".join(generate_words(rng, size)) for size in (10, 600, 80))
    for page_number in range(n_pages):
        lines = [
            " ".join(generate_words(rng, rng.randint(3, 30)))
            for _ in range(rng.randint(2, 5))
        ]
        body = f"<h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}</p><div>Seen {page_number} times</div>"
        sidebar = f"<p>{tip}</p><h4>{' '.join(generate_words(rng, 2))}</h4>"
        html = f"<div><div>{menu}</div><div>{body}</div><div>{sidebar}</div><div>{legal}</div></div>"
        yield f"https://{host}/{page_number}", html, "\n".join(lines)


def test_removes_site_templates_using_entropy_only(spark):
    rng = random.Random(1)
    pages = [
        *generate_site_pages(rng, "big.example", 150),
        *generate_site_pages(rng, "user@Small.example:80", 8),
    ]
    pages += [pages[0]] * 40
    rows = [(index, url, html) for index, (url, html, _) in enumerate(pages)]
    actual = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA), trust_markup=False),
        "page_id",
    )
    assert [actual[index].text for index in range(len(pages))] == [
        article for *_, article in pages
    ]


def generate_article(rng, n_paragraphs):
    return [" ".join(generate_words(rng, size)) for size in (6, *[40] * n_paragraphs)]


def make_article_page(rng, lines, tag="article", extra=""):
    """Build a page with a unique menu and advert, and an unmarked boilerplate line after the article text."""
    menu, advert = (" ".join(generate_words(rng, 8)) for _ in range(2))
    body = f"<h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}</p><div>Thank you for reading</div>"
    return f"<nav>{menu}</nav>{extra}<{tag}>{body}</{tag}><div class=ad>{advert}</div>"


def extract_site_texts(spark, pages):
    rows = [
        (index, f"https://one.example/{index}", html)
        for index, html in enumerate(pages)
    ]
    extracted = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id"
    )
    return [extracted[index].text.split("\n") for index in range(len(rows))]


@pytest.mark.parametrize(("n_others", "n_copies"), [(200, 100), (5, 300)])
def test_preserves_articles_when_long_page_is_duplicated(spark, n_others, n_copies):
    rng = random.Random(2)
    articles = [generate_article(rng, 2) for _ in range(n_others)] + [
        generate_article(rng, 150)
    ] * n_copies
    pages = [make_article_page(rng, lines) for lines in articles[:-1]]
    pages.append(
        make_article_page(rng, articles[-1], extra="<aside>Only on this copy</aside>")
    )
    assert extract_site_texts(spark, pages) == articles


def test_preserves_articles_when_one_third_of_pages_are_near_duplicates(spark):
    rng = random.Random(3)
    shared = generate_article(rng, 150)
    articles = [generate_article(rng, 2) for _ in range(200)] + [
        shared + generate_article(rng, 0) for _ in range(100)
    ]
    assert (
        extract_site_texts(spark, [make_article_page(rng, lines) for lines in articles])
        == articles
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_unique_articles_when_most_pages_are_near_duplicates(spark, tag):
    rng = random.Random(4)
    shared = generate_article(rng, 20)
    articles = [generate_article(rng, 2) for _ in range(5)] + [
        shared + generate_article(rng, 0) for _ in range(200)
    ]
    pages = [
        make_article_page(rng, [" ".join(generate_words(rng, 6)), *lines], tag)
        for lines in articles
    ]
    assert [lines[1:] for lines in extract_site_texts(spark, pages)[:5]] == articles[:5]


def test_removes_boilerplate_at_any_nesting_depth(spark):
    body = "<nav>Home</nav><article><h1>Title</h1>Lead<p>Body</p><div class=ad>Buy</div>End</article><footer>Legal"
    rows = [
        (depth, f"http://host{depth}.example", "<div>" * depth + body)
        for depth in (0, 61, 62, 63, 64, 70, 5000)
    ]
    actual = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()
    assert [row.text for row in actual] == ["Title\nLead\nBody\nEnd"] * len(rows)


def test_removes_template_from_deeply_nested_pages(spark):
    rng = random.Random(5)
    articles = [generate_article(rng, 2) for _ in range(30)]
    assert (
        extract_site_texts(
            spark,
            [
                "<div>" * 100 + make_article_page(rng, lines, "div")
                for lines in articles
            ],
        )
        == articles
    )


def test_handles_single_page_sites_and_edge_case_rows(spark):
    rows = [
        (index, f"http://host{index}.example", html)
        for index, html in enumerate(SINGLE_PAGES)
    ]
    duplicates = [(None, None, "<nav>Home</nav><h1>Same</h1><p>Everywhere")] * 9
    pages = with_clashing_columns(
        spark.createDataFrame(rows + duplicates, PAGE_SCHEMA), "text", "host", "layout"
    )
    expected = Counter(
        (index, text, len(text)) for index, text in enumerate(SINGLE_PAGES.values())
    )
    actual = Counter(
        (row.page_id, row.text, row.n_chars)
        for row in extract_main_text(pages).collect()
    )
    assert actual == {**expected, (None, "Same\nEverywhere", 15): 9}


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).count() == 0
