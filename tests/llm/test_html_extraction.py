"""Tests for main-text extraction, using synthetic sites with known article text."""

import re
from collections import Counter
from html import unescape
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from campusmeter.llm import html_extraction
from campusmeter.llm.html_article import BlockRepetition, select_article_blocks
from campusmeter.llm.html_blocks import LINKS, split_blocks
from campusmeter.llm.html_extraction import BoilerplateConfig, extract_main_text
from campusmeter.llm.queries import main_texts, read_corpus
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_rows,
    generate_text,
    connect_sample_tables,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows, get_sample_source

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<P>&amp;lt; &#65;&#x42; &copy &nope; 1 < 2&nbsp;</P>",
            ["&lt; AB © &nope; 1 < 2"],
        ),
        (
            "<title>t</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c --><p>a",
            ["a"],
        ),
        ("<p title='a > b' lang=it's>a</div></b><td>b<script>never closed", ["a", "b"]),
        (
            "<nav><ul><li>m<li>n</nav><p>a<button>b</button> c<div class='top-ad'><div>x</div>y</div>z",
            ["a c", "z"],
        ),
        (
            "<div class='has-sidebar'><p>a<p hidden>b<p>c</div><p><a href=/>Home</a> | <a href=/x>More</a>",
            ["a", "c"],
        ),
        (
            "<header>h</header><article><header><h1>t</h1></header><section id=comments><article>r",
            ["t"],
        ),
        ("<p>&#" + "9" * 5000 + ";<a href='cut off", ["\ufffd"]),
    ],
    ids=lambda value: str(value)[:24],
)
def test_split_blocks_handles_malformed_html(html, texts):
    assert [
        block.text
        for block in split_blocks(html)
        if not block.furniture and block.kind != LINKS
    ] == texts


def build_plain_page(paragraphs: list[str], side_blocks: list[str]) -> str:
    """Build a page with no semantic tags or class names that identify boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        "".join(f"<div class='x'>{text}</div>" for text in side_blocks)
        + f"<div class='y'>{body}</div>"
    )


@pytest.mark.parametrize("part_bytes", [1, 1 << 30])
def test_detects_boilerplate_by_repetition_regardless_of_partitioning(
    spark, part_bytes
):
    rows, expected = [], []
    for page_id in range(200):
        # Five pages are duplicates, and a third quote the same passage. Only one of two rare notices reaches 10% of pages.
        article = [
            generate_text(max(page_id, 4), 80),
            *[generate_text("quoted", 20)] * (page_id % 3 == 0),
            generate_text(-max(page_id, 4), 30),
        ]
        at_threshold = [generate_text("rare", 8)] * (page_id < 20)
        below_threshold = [generate_text("too rare", 8)] * (page_id > 180)
        side_blocks = [
            generate_text(f"advert {page_id % 4}", 7),
            f"{generate_text('served', 12)} {page_id}",
            *at_threshold,
            *below_threshold,
        ]
        rows.append(
            (
                page_id,
                f"http://Big.example/{page_id}",
                build_plain_page([*article, generate_text("plea", 9)], side_blocks),
            )
        )
        expected.append((page_id, "\n".join([*below_threshold, *article])))
    other_host_blocks = [generate_text("advert 1", 7), generate_text("own", 40)]
    rows.append(
        (
            200,
            "http://small.example/",
            build_plain_page(other_host_blocks[1:], other_host_blocks[:1]),
        )
    )
    extracted_df = extract_main_text(
        create_dataframe(spark, PAGES_SCHEMA, rows),
        BoilerplateConfig(percent=10),
        part_bytes=part_bytes,
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        *expected,
        (200, "\n".join(other_host_blocks)),
    ]


@pytest.mark.parametrize("part_bytes", [1, 1 << 30])
def test_notice_on_two_pages_of_large_host_is_boilerplate(spark, part_bytes):
    articles = [generate_text(page_id, 30) for page_id in range(1000)]
    # One notice appears on two pages and another on just one. The teaser is an excerpt from a body-only page.
    shared_notice = generate_text("notice", 8)
    unique_notice = generate_text("lone", 8)
    teaser = " ".join(articles[500].split()[5:15])
    # A notice longer than the article must not be misclassified as the article body.
    side_blocks = {
        0: [shared_notice],
        1: [shared_notice],
        2: [unique_notice],
        3: [teaser],
    } | dict.fromkeys(range(4, 9), [generate_text("long", 60)])
    rows = [
        (n, f"http://big.example/{n}", build_plain_page([text], side_blocks.get(n, [])))
        for n, text in enumerate(articles)
    ]
    rows.append(
        (
            1000,
            "http://small.example/",
            build_plain_page([articles[0]], [unique_notice]),
        )
    )
    expected = [(n, text, int(n in side_blocks)) for n, text in enumerate(articles)] + [
        (1000, f"{unique_notice}\n{articles[0]}", 0)
    ]
    expected[2] = (2, f"{unique_notice}\n{articles[2]}", 0)
    extracted_df = extract_main_text(
        create_dataframe(spark, PAGES_SCHEMA, rows), part_bytes=part_bytes
    )
    assert (
        collect_sorted_rows(extracted_df, "page_id", "text", "n_repeated") == expected
    )


def test_separates_short_article_from_long_boilerplate_and_unmarked_comments(spark):
    def build_page(page_id: int) -> str:
        headings = f"<h1>{generate_text('site', 2)}</h1><div><h1>{generate_text(page_id, 3)}</h1></div>"
        comments = f"<div class='z'><h3>Responses</h3><div><p>{generate_text(-page_id, 9)}</div></div>"
        return (
            headings
            + build_plain_page(
                [generate_text(100 + page_id, 12)], [generate_text("about us", 35)]
            )
            + comments
        )

    pages_df = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "http://a.example/", build_page(page_id))
            for page_id in range(1, 7)
        ],
    )
    expected = [
        (page_id, f"{generate_text(page_id, 3)}\n{generate_text(100 + page_id, 12)}")
        for page_id in range(1, 7)
    ]
    assert (
        collect_sorted_rows(extract_main_text(pages_df), "page_id", "text") == expected
    )


# Layout placeholders: T = title, L = lead, B = body, C = comment, X = teaser.
LAYOUTS = [
    "<div class='content-sidebar-wrap'><article><h1>T</h1><p>L<p>B</article><div class=sidebar>C</div></div>",
    "<form><div><h1>T</h1><p>L<p>B</div><div id=comments><p>C<p>C</div></form>",
    "<form><div class='content-sidebar-wrap'><div><h1>T</h1></div><div class=a>L</div><div class=b>B</div></form>",
    "<article class='post comments-open'><h1>T</h1><p>L<p>B<ol class='comment-list'><li>C</ol></article>",
    "<article><h1>T</h1><div class=widget><p>L<p>B<div class='user-comments'>C</div></div></article>",
    "<article><h2 id='related-work'>T</h2><section id='social-history'>L</section><p>B</article>",
    "<div><h1>T</h1><p>L<p>B</div><article>X</article>",
    "<article><h1>T</h1><p>L<p>B</article><section id=comments><article>C C</article></section>",
    "<main><header>X</header><ul><li><a href=/>X</a></ul><h1>T</h1><div>L</div><aside>X</aside><p>B</main>X",
    "<main><article><h1>T</h1><p>L<p>B</article><div class=responses><p>C<p>C<p>C</div></main>",
    "<div><a href=/>X</a></div><div><h1><a href=/t>T</a></h1><p><a href=/l>L</a><p>B</div>",
    "<header><h1>X</h1><p>X</header><div class='sidebar-wrap'><article><h1>T</h1><p>L<p>B</article></div><aside>C",
    "<div><h1>T</h1><p>L</div><div class=ad>X</div><div><p>B</div>",
    "<article><h1>T</h1><p>L<div class=widget><p>B</div><div class='ad-banner'>X</div></article>",
    "<main hidden>C</main><main><h1>T</h1><p>L<p>B<div class='share-us'>Tell all your friends</div></main>",
]


@pytest.mark.parametrize("pages_per_host", [1, 3])
def test_extracts_body_regardless_of_wrapper_markup(spark, pages_per_host):
    rows, expected = [], []
    for page_id, layout in enumerate(LAYOUTS * pages_per_host):
        texts = {
            name: generate_text((page_id, name), n_words)
            for name, n_words in dict(T=4, L=12, B=50, C=90, X=9).items()
        }
        html = re.sub("[TLBCX]", lambda match: texts[match[0]], layout)
        rows.append(
            (
                page_id,
                f"http://{page_id % len(LAYOUTS)}",
                f"<nav>Home</nav>{html}<footer>{generate_text('legal', 25)}",
            )
        )
        expected.append((page_id, "\n".join(texts[name] for name in "TLB")))
    assert (
        collect_sorted_rows(
            extract_main_text(create_dataframe(spark, PAGES_SCHEMA, rows)),
            "page_id",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_title_and_lead_of_duplicate_pages_and_shared_quotes(spark, tag):
    rows, expected = [], []
    for page_id in range(50):
        title, lead, body = (
            generate_text((max(page_id, 1), n_words), n_words)
            for n_words in (6, 15, 60)
        )
        quote = generate_text("quote", 20) * (page_id in (7, 8))
        article = f"<{tag}><div><h1>{title}</h1></div><p class=lead>{lead}<p>{body}<blockquote class=quote>{quote}"
        rows.append(
            (
                page_id,
                f"http://a.example/{page_id}",
                f"<div>{generate_text('motto', 7)}</div>{article}",
            )
        )
        expected.append((page_id, "\n".join(filter(None, [title, lead, body, quote]))))
    assert (
        collect_sorted_rows(
            extract_main_text(create_dataframe(spark, PAGES_SCHEMA, rows)),
            "page_id",
            "text",
        )
        == expected
    )


def reference_extraction(rows: list[tuple]) -> list[tuple]:
    """Extract main text by brute force, using the per-host page frequency of every five-token shingle."""
    pages = []
    for page_id, host, html in rows:
        blocks = split_blocks(html)
        tokens = [
            token
            for block in blocks
            for token in (block.slot, *block.text.split(), block.slot)
        ]
        pages.append(
            (
                page_id,
                host,
                blocks,
                [
                    (host, *tokens[start : start + 5])
                    for start in range(len(tokens) - 4)
                ],
            )
        )
    shingle_counts = Counter(
        shingle for *_, shingles in pages for shingle in set(shingles)
    )
    pages_per_host = Counter(row[1] for row in rows)
    extracted = []
    for page_id, host, blocks, shingles in pages:
        repetitions, offset = [], 1
        for block in blocks:
            positions = range(offset, offset + len(block.text.split()))
            page_counts = [
                max(
                    map(shingle_counts.get, shingles[max(pos - 4, 0) : pos + 1]),
                    default=1,
                )
                for pos in positions
            ]
            block_frequency = max(
                count
                for count in page_counts
                if 100 * sum(other >= count for other in page_counts)
                >= 80 * len(page_counts)
            )
            repetitions.append(
                BlockRepetition(
                    len(page_counts),
                    sum(1 / count for count in page_counts),
                    block_frequency,
                )
            )
            offset += len(page_counts) + 2
        selected_indices, n_repeated = select_article_blocks(
            blocks, repetitions, 2, max(5, ceil(pages_per_host[host] * 80 / 100))
        )
        extracted.append(
            (
                page_id,
                "\n".join(blocks[i].text for i in selected_indices),
                len(blocks),
                n_repeated,
            )
        )
    return extracted


@pytest.mark.parametrize("part_bytes", [3000, 1 << 30])
def test_extraction_matches_reference_on_random_hosts(spark, part_bytes):
    rng = Random(7)
    phrase_pool = [generate_text(i, rng.randint(1, 9)) for i in range(60)]
    tags = [
        "<p>",
        "<p>",
        "<div>",
        "</div>",
        "<div class=a>",
        "<h1>",
        "</h1>",
        "<article>",
        "</article>",
        "<aside>",
    ]

    def generate_block() -> str:
        phrases = (
            phrase_pool[min(int(rng.expovariate(0.1)), 59)]
            for _ in range(rng.randint(1, 3))
        )
        return f"{rng.choice(tags)}{' '.join(phrases)} {generate_text(rng.random(), rng.choice([0, 0, 1, 8]))}"

    def generate_page() -> str:
        boilerplate = f"<p>{generate_text('plea', 9)}" * (rng.random() < 0.9)
        return "".join(generate_block() for _ in range(rng.randint(0, 8))) + boilerplate

    rows = [
        (page_id, f"http://{int(rng.paretovariate(1))}", generate_page())
        for page_id in range(400)
    ]
    extracted_df = extract_main_text(
        create_dataframe(spark, PAGES_SCHEMA, rows), part_bytes=part_bytes
    )
    assert collect_sorted_rows(
        extracted_df, "page_id", "text", "n_blocks", "n_repeated"
    ) == reference_extraction(rows)


def test_identical_pages_are_partitioned_without_skew_and_each_parsed_once(
    spark, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    captured_dfs = []
    original_parsed_parts = html_extraction._parsed_parts
    monkeypatch.setattr(
        html_extraction,
        "split_blocks",
        lambda html: parse_count.add(1) or split_blocks(html),
    )
    monkeypatch.setattr(
        html_extraction,
        "_parsed_parts",
        lambda *args: captured_dfs.append(original_parsed_parts(*args))
        or captured_dfs[0],
    )
    text = generate_text("mirrored", 40)
    pages_df = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [(1, "http://a.example/", f"<nav>Home</nav><div>{text}</div>")] * 10_000,
    )
    assert (
        collect_sorted_rows(extract_main_text(pages_df, part_bytes=100_000), "text")
        == [(text,)] * 10_000
    )
    assert parse_count.value == 10_000
    assert (
        max(collect_sorted_rows(captured_dfs[0].groupBy("part").count(), "count"))[0]
        < 300
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text("long", 160_000)
    duplicate_text = generate_text("copied", 30)
    rows = [
        (1, None, None),
        (2, "http://a.example", ""),
        (None, "no host", f"<p>{long_text}"),
        (3, None, "just text"),
    ]
    rows += [
        (
            4,
            "http://b.example/",
            f"<nav>menu</nav>out<article>{duplicate_text}</article>",
        )
    ] * 6
    extracted_df = extract_main_text(
        with_conflicting_columns(
            create_dataframe(spark, PAGES_SCHEMA, rows), "host", "Text"
        )
    )
    expected = sort_rows(
        [
            (1, ""),
            (2, ""),
            (None, long_text),
            (3, "just text"),
            *[(4, duplicate_text)] * 6,
        ]
    )
    assert collect_sorted_rows(extracted_df, "page_id", "text") == expected
    assert extracted_df.columns == [
        "page_id",
        "url",
        *CONFLICTING_COLUMNS,
        "host",
        "text",
        "n_blocks",
        "n_repeated",
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_dataframe(spark, PAGES_SCHEMA, [])).collect() == []


def sample_articles() -> list[tuple]:
    expected = []
    for page_id, url, html in (
        connect_sample_tables("sf0.01").sql("FROM pages ORDER BY page_id").fetchall()
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    return expected


def test_extracts_sample_articles_in_full(spark):
    extracted_df = main_texts(spark, get_sample_source("sf0.01"))
    assert (
        collect_sorted_rows(extracted_df, "page_id", "url", "text", "n_chars")
        == sample_articles()
    )


def test_extracts_sample_articles_without_semantic_tags(spark):
    pages_df = read_corpus(spark, get_sample_source("sf0.01"), "pages")
    plain_html = F.regexp_replace(
        F.regexp_replace("html", "(</?)(article|nav|footer)>", "$1div>"),
        ' class="ad"',
        "",
    )
    extracted = collect_sorted_rows(
        extract_main_text(pages_df.withColumn("html", plain_html)),
        "page_id",
        "url",
        "text",
        "length(text)",
    )
    text_pairs = [
        (actual[2], expected[2])
        for actual, expected in zip(extracted, sample_articles(), strict=True)
    ]
    # A footer unlike any other on the same host is indistinguishable from a final paragraph.
    assert all(actual.split("\n©")[0] == expected for actual, expected in text_pairs)
    assert sum(actual == expected for actual, expected in text_pairs) > 0.96 * len(
        text_pairs
    )
