"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import html
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pageweave.llm.extraction import extract_main_text
from pageweave.llm.markup import FURNITURE, MAIN, parse_page
from pageweave.llm.page_index import PageIndex, build_index
from pageweave.llm.queries import main_texts
from pageweave.llm.story import KEPT, RepeatRule, classify_blocks
from tests.llm.support import random_text, collect_sorted, read_table_rows
from tests.support.compare import physical_plan

STORY = random_text(60, "story")
SEQUEL = random_text(50, "sequel")
REMARK = random_text(25, "remark")
PAGES_SCHEMA = "page_id long, url string, html string, text int"


def extract_texts(spark, pages, **options):
    pages_df = spark.createDataFrame(
        [(i, *page, 0) for i, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row["text"]
        for row in collect_sorted(extract_main_text(pages_df, **options), "page_id")
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<P>a<b>b</b> &amp;lt;&#233;\n c<br>d<p>e < f", ["ab &lt;é c", "d", "e < f"]),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><!-- <p>x --><p title="a>b">c',
            ["c"],
        ),
        ("<div class='top-ad'><div>x</div>y</div>a</span></div>b", ["a", "b"]),
        ("<p class=notice>x<p>a <span hidden>y<span>z</span>z</span>b", ["a b"]),
        (
            "<header>x</header><article><header>a</header><article>x</article>b",
            ["a", "b"],
        ),
        (
            "<form><main>a</main>x</form><div class='has-sidebar shadow'>b<style>x",
            ["a", "b"],
        ),
    ],
)
def test_parses_blocks_from_malformed_html(page, texts):
    def is_boilerplate(node_id):
        parent, role, boilerplate_level, _ = nodes[node_id]
        return (
            node_id
            and role != MAIN
            and (boilerplate_level >= FURNITURE or is_boilerplate(parent))
        )

    blocks, nodes = parse_page(page)
    assert [block.text for block in blocks if not is_boilerplate(block.node)] == texts


LAYOUTS = [
    ('<article class="post comments-open"><p>{a}<p>{b}</article>', "{a} {b}"),
    (
        '<div class="layout-with-sidebar"><article>{a}</article><aside>{x}</aside></div>',
        "{a}",
    ),
    ('<div class="sidebar"><p>{a}<p>{b}</div><div>Imprint</div>', "{a} {b}"),
    (
        "<h1>Site</h1><form><article><p>{a}<p>{b}</article><footer>{x}</footer></form>",
        "{a} {b}",
    ),
    ("<form><div><p>{a}<p>{b}</div><div>{x}</div></form>", "{a} {b}"),
    ('<article><p>{a}<section id="related-work"><p>{b}</section></article>', "{a} {b}"),
    ('<div><p>{a}<section id="social-history"><p>{b}</section></div>', "{a} {b}"),
    (
        '<article><p>{a}<section id="cookies">{b}</section><section id="comments">{x}',
        "{a} {b}",
    ),
    (
        '<article><p>{a} <code>f(<span class="comment">/**/</span>)</code></article>',
        "{a} f(/**/)",
    ),
    ("<main><p>{a}<p>{b}</main><article>Read next: other</article>", "{a} {b}"),
    ("<main><h1>{b}</h1><div><p>{a}</div><article>{x}</article></main>", "{b} {a}"),
    ("<div><p>{a}<p>{b}</div><div>{x}</div><div><p>{x}</div>", "{a} {b}"),
    ("<h1>{b}</h1><p>{a}</p><div>{x}</div>", "{b} {a}"),
    ("<div><h1>{b}</h1><p>{a}</div><div><p>{x} {x} {x} {x} {x} {x}</div>", "{b} {a}"),
    (
        '<article>{a}</article><div class="comments"><article>{x} {x} {x} {x}</article></div>',
        "{a}",
    ),
    (
        '<article><p>{a}</p><span class="ad">{x}</span><p>{b}<div class="share-bar">{x}',
        "{a} {b}",
    ),
    (
        "<article>{a}</article><aside>{x}</aside><article>{b}</article><article>More",
        "{a} {b}",
    ),
    (
        '<div class="text"><p>{a}</div><div class="text"><p>{b}</div><div><p>{x}</div>',
        "{a} {b}",
    ),
    (
        "<table><tr><td><a href=1>{x}</a><td><p>{a}<table><tr><td>{b}</table></table>",
        "{a} {b}",
    ),
    ('<div class="ad">{x}</div><article></article>', ""),
]


@pytest.mark.parametrize(("layout", "expected"), LAYOUTS)
def test_extracts_main_text_from_single_page(layout, expected):
    texts = {"a": STORY, "b": SEQUEL, "x": REMARK}
    page = parse_page(f"<nav>Home</nav>{layout.format(**texts)}")
    page_counts = [1] * len(page.blocks)
    labels = classify_blocks(page, page_counts, page_counts, 1, RepeatRule())
    kept_texts = [
        block.text for block, label in zip(page.blocks, labels) if label == KEPT
    ]
    assert " ".join(kept_texts) == expected.format(**texts)


def test_removes_boilerplate_across_layouts_and_host_sizes(spark):
    pages, expected = [], []
    for host, (layout, expected_template) in enumerate(filter(all, LAYOUTS)):
        for i in range(6):
            texts = {
                "a": random_text(60, f"a{i}"),
                "b": random_text(50, f"b{i}"),
                "x": random_text(25, f"x{i}"),
            }
            pages.append(
                (f"//{host}.example", f"<div>{REMARK}</div>{layout.format(**texts)}")
            )
            expected.append(expected_template.format(**texts))
    for host_size in (1, 2, 3, 4, 5, 6):
        for i in range(host_size):
            # The repeated paragraph makes up 90% of the article.
            pages.append(
                (
                    f"//of{host_size}.example",
                    f"<article><p>{random_text(7, i)}<p>{STORY}</article>",
                )
            )
            expected.append(
                random_text(7, i) if host_size > 1 else f"{random_text(7, i)} {STORY}"
            )
    assert extract_texts(spark, pages) == expected


def test_block_page_frequencies_match_brute_force():
    rng = random.Random(0)
    rule = RepeatRule(tokens=3, coverage=1)
    random_words = lambda: " ".join(rng.choices("abcd", k=rng.randint(1, 6)))
    pages = [
        parse_page("".join(f"<p>{random_words()}" for _ in range(n % 4)))
        for n in range(20)
    ]
    token_streams = [
        [t for b in page.blocks for t in ("<", *b.text.split(), ">")] for page in pages
    ]
    texts = [re.sub("^<(.*)>$", r"[\1]", "".join(stream)) for stream in token_streams]
    expected = []
    for text in texts:
        page_freqs = [
            sum(text[i : i + 3] in other for other in texts)
            for i in range(len(text) - 2)
        ]
        for block in re.finditer("[a-d]+", text):
            expected.append(
                min(
                    max(page_freqs[max(0, i - 2) : i + 1]) for i in range(*block.span())
                )
            )
    index = PageIndex(
        build_index(pages, np.zeros(len(pages), np.int64), rule.tokens), rule.tokens
    )
    counts = index.page_counts(np.arange(len(pages)))
    assert sum(index.block_spreads(counts, rule.coverage), []) == expected
    assert index.pages() == pages and index.host_sizes(counts) == [len(pages)] * len(
        pages
    )


@pytest.mark.parametrize("options", [{}, {"slice_bytes": 40_000}])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, options):
    quote = random_text(20, "quoted")
    articles = [
        [random_text(6, i), random_text(60, -i - 1), quote if i < 9 else f"No. {i}"]
        for i in range(90)
    ]
    articles[1] = articles[0]

    def make_page(i, paragraphs):
        body = "".join(
            f"<p>{text}</p>" for text in [*paragraphs, random_text(12, "subscribe")]
        )
        boilerplate = [
            random_text(9, "menu"),
            random_text(8, f"advert {i % 2}"),
            f"{random_text(15, 'footer')} {i}",
        ]
        return "".join(
            f"<div>{part}</div>" for part in (*boilerplate[:2], body, boilerplate[2])
        )

    urls = ["https://WWW.site.example:8080/a", "http://site.example?b"]
    pages = [
        (urls[i % 2], make_page(i, paragraphs)) for i, paragraphs in enumerate(articles)
    ]
    other_host_page = ("https://other.example/", f"<div>{random_text(9, 'menu')}</div>")
    expected = [*map(" ".join, articles), random_text(9, "menu")]
    assert extract_texts(spark, [*pages, other_host_page], **options) == expected


@pytest.mark.parametrize("passes", [1, 3])
def test_splitting_host_into_slices_does_not_change_result(spark, passes):
    def make_page(i, menu="Home"):
        # Each teaser appears on only two pages, which rarely end up in the same slice.
        parts = (
            random_text(10, f"teaser {i % 20}"),
            random_text(60, i),
            random_text(10, f"caption {i}"),
        )
        return f"<nav>{menu}</nav>" + "".join(f"<div>{part}</div>" for part in parts)

    pages = [
        *map(make_page, range(40)),
        *(make_page(0, f"Menu {i}") for i in range(30)),
        None,
        "",
        "<p>x",
    ]
    rows = [(i, "//site.example", page, 0) for i, page in enumerate(pages)]
    rows += [(100 + i, f"//blank.example/{'x' * 500}", None, 0) for i in range(10)]
    pages_df = spark.createDataFrame([rows[0], *rows], PAGES_SCHEMA)
    sliced_rows = collect_sorted(
        extract_main_text(pages_df, slice_bytes=2000, passes=passes), "page_id"
    )
    assert sliced_rows == collect_sorted(extract_main_text(pages_df), "page_id")
    texts = [
        f"{random_text(60, i)} {random_text(10, f'caption {i}')}"
        for i in [0, *range(40), *[0] * 30]
    ]
    assert [row["text"] for row in sliced_rows] == [*texts, "", "", "x", *[""] * 10]


@pytest.mark.parametrize("options", [{}, {"slice_bytes": 2000}])
def test_removes_section_level_boilerplate(spark, options):
    notice = random_text(12, "notice")
    quote = random_text(12, "quoted")

    def make_page(section, i, shared_text):
        return (
            f"//site.example/{section}/{i}",
            f"<article><p>{random_text(60, i)}<p>{shared_text}</article>",
        )

    # The notice appears on 8 of the host's 40 pages. The quote appears on 12: 6 of 10 in one
    # section, which could be coincidence, and 6 of 22 in another, one of them heavily duplicated.
    pages = [make_page(f"en/sport/{i % 2}", i, notice) for i in range(8)]
    expected = [random_text(60, i) for i in range(8)]
    for i in [*range(8, 40), *[20] * 50]:
        shared_text = quote if 12 <= i < 24 else f"No. {i}"
        pages.append(make_page("en/arts" if i < 18 else "en/news", i, shared_text))
        expected.append(f"{random_text(60, i)} {shared_text}")
    assert extract_texts(spark, pages, **options) == expected


def test_near_duplicate_pages_keep_article_text(spark):
    texts = [f"{random_text(80, 0)} edition {i}" for i in range(8)]
    pages = [
        ("//a.example", f"<nav>Home</nav><article><p>{text}</article>")
        for text in texts
    ]
    assert extract_texts(spark, pages) == texts


def test_handles_edge_case_pages(spark):
    long_text = random_text(200_000, 0)
    page_with_comment = (
        "<article>Story</article><div>Nice one</div><article>Next</article>"
    )
    pages = [(None, None), ("x", ""), ("y", "<nav>only a menu</nav>")]
    pages += [("", f"<p>{long_text}"), ("z", page_with_comment)]
    assert extract_texts(spark, pages) == ["", "", "", long_text, "Story"]
    assert extract_texts(spark, []) == []


def test_preserves_string_ids_and_shuffles_only_counts(spark):
    pages_df = spark.range(1).selectExpr(
        "'a' AS page_id", "'//a.example' AS url", "'<p>é' AS html"
    )
    result = extract_main_text(pages_df)
    assert (
        physical_plan(result).count("Exchange") == 1 and not spark.catalog.listTables()
    )
    assert [tuple(row) for row in result.collect()] == [
        ("a", "//a.example", "é", 1, 0, 0)
    ]


def extract_article_text(page):
    article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())


def test_extracts_article_from_every_dataset_page(spark, medium_dir):
    expected = {
        page["page_id"]: extract_article_text(page)
        for page in read_table_rows(medium_dir, "pages")
    }
    actual = collect_sorted(main_texts(spark, medium_dir), "page_id")
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in actual)


def test_repeat_detection_extracts_dataset_articles_without_semantic_markup(
    spark, large_dir, tmp_path
):
    pages = read_table_rows(large_dir, "pages")
    articles_by_ad = defaultdict(dict)
    for page in pages:
        ad = re.search('<div class="ad">(.*?)</div>', page["html"], re.DOTALL)[1]
        articles_by_ad[page["url"].split("/")[2], ad][page["page_id"]] = (
            extract_article_text(page)
        )
        page["html"] = re.sub(
            r"<(/?)(?:nav|div|article|footer)\b[^>]*>", r"<\1div>", page["html"]
        )
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    # An ad shown with only one article is unique text, indistinguishable from a lead paragraph.
    repeated_ad_groups = [
        articles
        for articles in articles_by_ad.values()
        if len(set(articles.values())) > 1
    ]
    expected = {pair for articles in repeated_ad_groups for pair in articles.items()}

    def count_correct(result):
        return len(
            expected.intersection(
                map(tuple, result.select("page_id", "text").collect())
            )
        )

    assert (
        count_correct(main_texts(spark, str(tmp_path)))
        == len(expected)
        > len(pages) / 2
    )
    disabled_rule = RepeatRule(pages=len(pages) + 1)
    assert (
        count_correct(
            extract_main_text(spark.read.parquet(str(tmp_path)), disabled_rule)
        )
        == 0
    )
