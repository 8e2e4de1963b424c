"""Tests for main text extraction from HTML. The pages defined here are synthetic."""

from __future__ import annotations

import html
import random
import re
import time
from collections import Counter

import pytest

from gustline.llm import main_text
from gustline.llm.jobs import page_articles
from gustline.llm.main_text import Page, extract_main_text
from gustline.llm.tables import read_table
from tests.llm.corpus import collect_by_id, generate_text, table


def extract_single_page_text(page_html: str) -> str:
    page = Page(page_html)
    return page.text_under(page.vote)


def make_non_semantic_page(class_suffix: int, article: str, comment: str) -> str:
    """Build a page whose class names give no hint of where the main content is."""
    return (
        '<body><div class="x"><a href="/">Home</a> <a href="/a">About</a></div>'
        f'<div class="y{class_suffix}"><p>{article}</p></div><div class="z"><p>{comment}</p></div></body>'
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp; b&nbsp;&#233;&#x21;\n\t c</p>", "a & b é! c"),
        (
            "<article><h1>Head</h1><p>o<b>n</b>e<br>two<p><b>three<p>four",
            "Head one two three four",
        ),
        (
            '<title>T</title><script>x="</p><p>no"</script><style>p{}</style><!-- c --><p>y',
            "y",
        ),
        (
            "<nav>menu menu menu</nav><main><p>story</p></main><footer>a long line</footer>",
            "story",
        ),
        (
            '<article><p>a</p><div class="ad-slot">buy</div><form>Name</form><p>b</article>',
            "a b",
        ),
        (
            '<article><p>short</p></article><div id="comments"><p>much longer remark</div>',
            "short",
        ),
        (
            "<article><header><h1>Head</h1><p>By me</p></header><p>body</p></article>",
            "Head body",
        ),
        (
            '<div class="has-sidebar"><p>kept<p hidden>no<p style="display: none">no</div>',
            "kept",
        ),
        (
            '<form><div class="content"><p>all in a form</p></div></form>',
            "all in a form",
        ),
        (
            '<p title="a > b">1 < 2 <a href=x>link</a> end</span></div>',
            "1 < 2 link end",
        ),
        ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>", "one two a b"),
        ("<nav>only a menu</nav>", ""),
        ("<p>&#" + "9" * 5000 + ";x", "�x"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("plain text", "plain text"),
        (
            '<div><h1>Head</h1><div>Lead</div><div class="text">a story',
            "Head Lead a story",
        ),
    ],
    ids=range(16),
)
def test_extracts_text_from_single_page(page, text):
    assert extract_single_page_text(page) == text


STORY = generate_text(1, 40)
OTHER = generate_text(2, 25)
LINKS = (
    '<li><a href="/">Home</a><li><a href="/a">About</a><li><a href="/c">Contact us</a>'
)
LAYOUTS = [
    (
        f'<div class="col main">{STORY}</div><div class="col sidebar">{OTHER}</div>',
        STORY,
    ),
    (
        f'<div class="col">{STORY}</div><div class="col comments">{OTHER * 9}</div>',
        STORY,
    ),
    (
        f'<div role="navigation">Go</div><div>{STORY}</div><div role="contentinfo">©</div>',
        STORY,
    ),
    (f"<div><ul>{LINKS}</ul><h1>Head</h1><p>{STORY}</div>", f"Head {STORY}"),
    (f"<div><a href=/>Home</a> | <a href=/a>About</a><p>{STORY}</div>", STORY),
    (
        f"<div><p>{STORY}<p><a href=x>{OTHER}</a><p><a href=y>Map</a>",
        f"{STORY} {OTHER} Map",
    ),
    (
        f'<form id="aspnetForm"><ul>{LINKS}</ul><div><p>{STORY}</div></form>© 2024',
        STORY,
    ),
    (
        f'<div class="layout sidebar-right"><div>{STORY}</div><aside>{OTHER}</aside></div>',
        STORY,
    ),
    (
        f'<form><div class="page sidebar-left"><div class="nav">Go</div><p>{STORY}',
        STORY,
    ),
    (f"<header>Site<nav>Go</nav><article>{STORY}</article>", STORY),
    (f"<div><p>Short news.</p></div><form><p>{STORY}</p></form>", "Short news."),
    (f'<div id="comments"><div class="text"><p>{STORY}</div></div>', ""),
    (
        f'<div><section class="a">{OTHER}</section><section class="b">{STORY}',
        f"{OTHER} {STORY}",
    ),
    (
        f'<article>{STORY}<div id="related-work">A</div><h2 id="social-impact">B',
        f"{STORY} A B",
    ),
    (f'<article>{STORY}<div class="related-posts">A</div><p class="x-ad">B', STORY),
    (
        f'<article><div class="entry-header"><h1>Head</h1>By me</div>{STORY}',
        f"Head {STORY}",
    ),
    (
        f'<article>{STORY}<pre>x <span class="token comment"># y</span></pre>',
        f"{STORY} x # y",
    ),
    (f'<article><p>{STORY} <span class="hljs-comment"># y</span>', f"{STORY} # y"),
    (
        f"<p>Enable scripts.</p><form><div><h2>Head</h2><p>{STORY}</div></form>",
        f"Head {STORY}",
    ),
    (
        f'<div class="sidebar-right"><div><p>{STORY}</div><aside>{OTHER}</aside></div>',
        STORY,
    ),
    (
        f'<div class="post"><header><h1>Head</h1></header><div><div>{STORY}',
        f"Head {STORY}",
    ),
    (f"<article><h2>Head</h2><p>Lead.<div><div><div>{STORY}", f"Head Lead. {STORY}"),
    (
        f"<article>{STORY}<table><td><a href=a>A</a><td><a href=b>B</a></table>",
        f"{STORY} A B",
    ),
    (f'<article class="post author-comment">{STORY}</article><p>{OTHER}', STORY),
    (f'<article>{OTHER}</article><article class="comment">{STORY}</article>', OTHER),
]


def test_extracts_only_article_from_common_layouts(spark, tmp_path):
    rows = [(n, f"https://h{n}.example/", page) for n, (page, _) in enumerate(LAYOUTS)]
    table(spark, "pages", rows * 2).write.parquet(str(tmp_path / "pages.parquet"))
    result = collect_by_id(page_articles(spark, str(tmp_path)))
    assert {n: row.text for n, row in result.items()} == dict(
        enumerate(t for _, t in LAYOUTS)
    )


def test_ignores_teasers_on_host_with_multiple_templates(spark):
    teaser = '<div class="box">Teaser</div>'
    templates = ['<div class="box">{}</div>'] * 40 + [teaser + "<article>{}</article>"]
    templates += [teaser + f'<div class="{name}">{{}}</div>' for name in "aabcd"]
    rows = [
        (n, "https://a.example/", template.format(generate_text(n, 50)))
        for n, template in enumerate(templates)
    ]
    result = collect_by_id(extract_main_text(table(spark, "pages", rows)))
    assert [result[n].text for n, _, _ in rows] == [
        generate_text(n, 50) for n, _, _ in rows
    ]


def test_distinguishes_dom_paths_by_distant_ancestors():
    nested = "<div>" * 30 + "{}" + "</div>" * 31
    assert (
        extract_single_page_text(
            f'<div class="a">{nested.format(STORY)}<div class="b">{nested.format("no")}'
        )
        == STORY
    )


@pytest.mark.parametrize("tag", ["div", "ul", "form"])
def test_runtime_scales_with_page_size_not_nesting_depth(tag):
    def measure_cpu_time(num_blocks: int) -> float:
        start_time = time.process_time()
        assert "word" in extract_single_page_text(f"<{tag}>word" * num_blocks)
        return time.process_time() - start_time

    assert measure_cpu_time(100_000) < 40 * measure_cpu_time(10_000)


def test_path_voting_matches_reference(spark):
    rng, rows = random.Random(4), []
    for page_id in range(300):
        class_names = rng.sample(["a", "b", "c", "text", f"x{'y' * (page_id % 90)}"], 3)
        divs = (
            f'<div class="{name}">{generate_text(page_id, rng.randint(1, 60))}</div>'
            for name in class_names
        )
        rows.append((page_id, f"https://h{page_id % 3}.example/", "".join(divs)))
    pages = [(page_id, url, Page(page)) for page_id, url, page in rows]
    votes = Counter((url, page.vote) for _, url, page in pages)
    page_counts = Counter((url, path) for _, url, page in pages for path in page.scores)

    def select_path(url: str, page: Page) -> int:
        vote_share = {
            path: votes[url, path] / page_counts[url, path] for path in page.scores
        }
        alternative = max(
            set(vote_share) - {page.vote},
            key=lambda p: (vote_share[p], page.scores[p], p),
        )
        is_weak_vote = votes[url, page.vote] == 1 and not page.is_marked
        penalty = (
            2
            if is_weak_vote and 10 * page.scores[alternative] >= page.scores[page.vote]
            else 1
        )
        return (
            alternative
            if vote_share[alternative] > vote_share[page.vote] / penalty
            else page.vote
        )

    result = collect_by_id(extract_main_text(table(spark, "pages", rows)))
    assert 30 < sum(select_path(url, page) != page.vote for _, url, page in pages) < 270
    assert all(
        result[page_id].path == page.spell(select_path(url, page))
        for page_id, url, page in pages
    )


@pytest.mark.parametrize("broadcast_pages", [0, 100])
def test_host_majority_overrides_misleading_page(spark, monkeypatch, broadcast_pages):
    monkeypatch.setattr(main_text, "MAX_BROADCAST_PAGES", broadcast_pages)
    misleading = make_non_semantic_page(9, "brief news", generate_text(9, 200))
    rows = [
        (
            i,
            f"https://A.example/{i}",
            make_non_semantic_page(i, generate_text(i, 80), "nice"),
        )
        for i in range(3)
    ]
    rows += [
        (3, "http://me@a.example:80?x", misleading),
        (4, "http://b.example/", misleading),
    ]
    rows += [(5, "https://a.example/other", "<section><p>another design</p></section>")]
    pages_df = table(spark, "pages", rows)
    result = collect_by_id(extract_main_text(pages_df))
    assert [result[i].text for i in range(3)] == [
        generate_text(i, 80) for i in range(3)
    ]
    assert (result[3].text, result[3].path) == ("brief news", "div.y#")
    assert (result[4].text, result[5].text) == (generate_text(9, 200), "another design")


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, "<p>no url"),
        (2, "::", None),
        (3, "u", ""),
        (None, "u", f"<p>{long_text}"),
    ]
    result_df = extract_main_text(table(spark, "pages", [*rows, rows[0]]))
    assert sorted(row.text for row in result_df.collect()) == sorted(
        2 * ["", "no url"] + [long_text]
    )
    assert extract_main_text(table(spark, "pages", [])).count() == 0


def test_job_extracts_exact_articles_from_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = collect_by_id(page_articles(spark, data_dir))
    for page in read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (result[page.page_id].text, result[page.page_id].n_chars) == (
            text,
            len(text),
        )
