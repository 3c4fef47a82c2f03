"""Tests for main text extraction on synthetic sites, with and without semantic markup."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cytotally.llm.host_repeats import (
    count_intervals,
    max_covering_counts,
    pack_sorted,
    build_suffix_array,
    unpack_sorted,
    word_codes,
)
from cytotally.llm.html_blocks import parse_blocks
from cytotally.llm.html_extraction import extract_main_text
from tests.llm.corpora import sort_rows, make_pages_df, make_random_text
from tests.support import collect_sorted_rows

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain &amp; simple": "plain & simple",
    "<p>a<b>b</b>\n\t c&nbsp;&#x1F600;&lt;p&gt;<p>d<br>e<li>f": "ab c 😀<p>\nd\ne\nf",
    "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c --><p>x": "x",
    "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f": "x",
    "<div class='top-ad'>a</div><div class=download>x</div><div id=userComments>c</div>": "x",
    "<p hidden>a</p><p style='display: none'>b</p><p>x<span class=ad>c</span><button>d": "x",
    "<pre><span class=comment># x</span></pre>": "# x",
    "<p>out<article><header><h1>t</h1></header><p>x<footer>f</footer></article>out": "t\nx",
    "<h1>t</h1><article>x</article><div class=comments><article>a long comment</article>": "t\nx",
    "<form><div class=has-sidebar><h1>title</h1><p>x</p><div class=sidebar>s</div>": "title\nx",
    "<article class='post has-comments'>x</article><div class=comments>a long comment</div>": "x",
    "<div>out</div><main><p>see <a>a</a> link</p><p><a>only a link</a></p></main>": "see a link",
    "<div class=a><h1>t</h1><p>the long story</p></div><div class=b>reply": "t\nthe long story",
    "<section><h1>t</h1><p>the long story</p></section><section><p>end": "t\nthe long story\nend",
    "</div></p><table><tr><td>a<td>b<tr><td>c</table><![if x]><![oops": "a\nb\nc",
    "<p>closed at <span class=share-price>41.20</span> today": "closed at 41.20 today",
    "<p><a class=ad>a</a> see <a class=related-link>it</a> too <i class=share>s": "see it too",
    "<article><p>the story<h2 id=social-security>a</h2><h2 id=cookies>b</h2><p>c<section "
    "id=related-work>d": "the story\na\nb\nc\nd",
    "<div class=content-sidebar-wrap><h2>t</h2><p>story</p><aside>s</aside></div>": "t\nstory",
    "<nav>n</nav><div class=main-sidebar-wrap><h2>t</h2><p>story</p></div>": "t\nstory",
    "<p>x</p><div class=comments><h2>Comments</h2>a long comment</div>": "x",
    "<article><h1>t</h1><p>the story</p><article>a reply</article></article>": "t\nthe story",
    "<article><h1>t</h1><p>by x</p><article>the story</article></article>": "t\nby x\nthe story",
    "<div><h1>t</h1><p>the long story</p></div><p>see<article>more</article>": "t\nthe long story",
    "<article class=social><h1>t</h1>x</article><div class=comments>a long comment</div>": "t\nx",
    "<div class=sidebar-left><main>x</main></div><div class=comments>a long comment</div>": "x",
    "<div class=ad>" * 20_000 + "deep": "",
    "<article><h1>t</h1><article>entry</article><article>entry 2</article>": "t\nentry\nentry 2",
    "<article><p>a longer story</p><div class=related-reading>see <a>that</a>": "a longer story",
    "<article><h1>t</h1><p>x</p><div class=vendor-comments>a long comment</div>": "t\nx",
    "<div class=cookie-law-info>c</div><h1>t</h1><p>the story": "t\nthe story",
    "<P Title='a>b' data-x=\"class=ad\">x<BR/>y<script src='s'/><SCRIPT>z</Script >": "x\ny",
    "<!-->a < b &#0000000065; &#" + "9" * 5_000 + ";": "a < b A \ufffd",
    "x" + '<a title=">" ' * 50_000: "x",
    "<div>" * 20_000 + "deep": "deep",
    "<p>" + "long " * 200_000: " ".join(["long"] * 200_000),
}


def test_suffix_array_is_sorted_and_intervals_count_distinct_pages():
    rng = np.random.default_rng(0)
    tokens = rng.integers(3, size=700)
    page_ids = np.sort(rng.integers(9, size=700))
    prefixes = [tuple(tokens[i : i + 5]) for i in range(700)]
    assert [prefixes[i] for i in build_suffix_array(tokens, 5)[0]] == sorted(prefixes)

    pages_by_prefix = defaultdict(set)
    for prefix, page_id in zip(prefixes, page_ids, strict=True):
        pages_by_prefix[prefix].add(page_id)
    counts = [len(pages_by_prefix[prefix]) for prefix in prefixes]
    expected = [max(counts[max(0, i - 4) : i + 1]) for i in range(700)]
    assert max_covering_counts(np.array(counts), 5).tolist() == expected
    actual = zip(*count_intervals(tokens, page_ids, 5), strict=True)
    assert [(prefixes[i], n) for i, n in actual] == sorted(
        set(zip(prefixes, counts, strict=True))
    )


@given(st.lists(st.text("aé\0", max_size=20)))
def test_word_codes_are_one_to_one(words):
    codes = word_codes("".join(f"{word} " for word in ["", *words]).encode()).tolist()
    assert codes[0] == 0
    assert (
        len(set(zip(["", *words], codes, strict=True)))
        == len({"", *words})
        == len(set(codes))
    )


@given(st.sets(st.integers(0, 2**62)))
def test_packed_fingerprints_round_trip(values):
    assert unpack_sorted(
        pack_sorted(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & &# x p h1 nav main article a script".split()
        )
    )
)
def test_malformed_html_yields_one_metadata_entry_per_block(fragments):
    page = parse_blocks("".join(fragments))
    n_blocks = len(page["text"].splitlines())
    assert len(page["paths"]) == len(page["kinds"]) == len(page["rings"]) == n_blocks


def test_extracts_single_page_from_markup_alone(spark):
    rows = [
        (n, f"https://site{n}.example/", html)
        for n, html in enumerate(SINGLE_PAGE_CASES)
    ]
    actual = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == list(enumerate(SINGLE_PAGE_CASES.values()))


def test_removes_repeated_boilerplate_without_markup_hints(spark, as_if_large):
    rng, rows, expected = random.Random(0), [], []
    quote = make_random_text(rng, 30)
    for url, n_pages in (
        ("http://Big.example:80/", 150),
        ("//small.example?x", 6),
        (None, 2),
    ):
        header, footer, ads = (
            make_random_text(rng, 12),
            make_random_text(rng, 15),
            [make_random_text(rng, 9) for _ in range(3)],
        )
        for n in range(n_pages):
            article = [make_random_text(rng, rng.randint(20, 60)) for _ in range(3)] + [
                quote
            ] * (n % 5 == 4)
            ad_html = f"<div class=k>{ads[n % 3]}</div>" * (n_pages > 2)
            blocks = [
                f"<div>{text}</div>" for text in (header, "Home", *article, footer)
            ]
            rows.append((len(rows), url, "".join([*blocks[:3], ad_html, *blocks[3:]])))
            expected.append((len(expected), "\n".join(article), 3 + bool(ad_html), 0))
    result_df = extract_main_text(make_pages_df(spark, rows), part_pages=40)
    assert collect_sorted_rows(result_df.drop("url")) == expected


def test_removes_unlabelled_comments_even_if_longer_than_article(spark):
    rng = random.Random(2)
    articles = [(make_random_text(rng, 5), make_random_text(rng, 80)) for _ in range(5)]
    rows = [
        (
            n,
            "http://a.example/",
            f"<div class=u><h1>{title}</h1>{text}</div><div class=v>{reply}",
        )
        for n, (title, text) in enumerate(articles)
        for reply in [make_random_text(rng, 20 if n else 500)]
    ]
    actual = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == list(enumerate(map("\n".join, articles)))


def test_preserves_article_text_on_duplicate_pages(spark):
    rng = random.Random(1)
    first = make_random_text(rng, 60)
    second = make_random_text(rng, 40)
    texts = {1: second, 2: second, None: f"{second} edited"}
    rows = [
        (n, "http://a.example/", f"<p>{first}<p>{text}") for n, text in texts.items()
    ]
    result_df = extract_main_text(make_pages_df(spark, [*rows, rows[0]]))
    assert collect_sorted_rows(result_df, "page_id", "text") == sort_rows(
        (n, f"{first}\n{texts[n]}") for n in (1, 1, 2, None)
    )


def test_removes_rare_boilerplate_regardless_of_host_partitioning(spark):
    rng, rows, expected = random.Random(3), [], []
    notice, promo, quote = (make_random_text(rng, 15) for _ in range(3))
    for n in range(60):
        article = [make_random_text(rng, 40)] + [quote] * (n < 7)
        body_html = f"<p>{article[0]}</p>" + f"<blockquote>{quote}</blockquote>" * (
            n < 7
        )
        body_html += f"<div class=k>{promo}</div>" * (n % 8 == 0)
        plain_html = f"<p>{article[0]}</p>" + f"<div class=k>{notice}</div>" * (
            n % 25 == 0
        )
        rows += [
            (n, "//a.example", f"<article>{body_html}"),
            (100 + n, "//b.example", plain_html),
        ]
        expected += [(n, "\n".join(article)), (100 + n, article[0])]
    # Duplicate rows and other hosts must not push the quote to the 8-page boilerplate threshold.
    rows += [rows[0], (200, "//c.example", f"<article><blockquote>{quote}")]
    expected += [expected[0], (200, quote)]
    for partition_options in ({"part_pages": 2}, {"part_bytes": 3_000}, {}):
        result_df = extract_main_text(make_pages_df(spark, rows), **partition_options)
        assert collect_sorted_rows(result_df, "page_id", "text") == sort_rows(expected)


def test_superficially_similar_pages_are_not_treated_as_duplicates(spark):
    rng, rows, expected = random.Random(4), [], []
    disclaimer = make_random_text(rng, 90)
    intro = make_random_text(rng, 12)
    footer = make_random_text(rng, 15)
    for n in range(5):
        for url, article, template in (
            ("//a.example", make_random_text(rng, 30), disclaimer),
            ("//b.example", f"{intro} {make_random_text(rng, 50)}", footer),
        ):
            html = f"<title>News</title><h1>Today</h1><p>{article}</p><div>{template}</div>"
            rows.append((n, url, html))
            expected.append((n, url, article))
    actual = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows)), "page_id", "url", "text"
    )
    assert [
        (n, url, text.removeprefix("Today\n")) for n, url, text in actual
    ] == expected


@pytest.fixture(scope="module")
def versioned_sites(spark):
    """Map each synthetic host to its expected and extracted page texts."""
    rng, sites = random.Random(5), defaultdict(list)

    def add_page(host, layout, blocks):
        article_html = "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        html = f"<title>{make_random_text(rng, 4)}</title>" + layout.format(
            story=article_html, own=make_random_text(rng, 25)
        )
        sites[host].append((html, "\n".join(text for _, text in blocks)))

    def make_article():
        tags = ["p", "p", "blockquote", "p"]
        return [
            ("h1", make_random_text(rng, 9)),
            *((tag, make_random_text(rng, rng.randint(30, 50))) for tag in tags),
        ]

    layouts = {
        "article": "<article>{story}</article><div class=comments>{own}</div>",
        "main": "<div>{own}</div><main>{story}</main>",
        "div": "<div class=a>{story}</div><div class=b>{own}</div>",
        "bare": "<nav>{own}</nav>{story}",
    }
    for name, layout in layouts.items():
        blocks, extra_blocks = make_article(), [
            ("p", make_random_text(rng, 25)),
            ("p", make_random_text(rng, 25)),
        ]
        for n_urls in (2, 7, 8, 50):
            for _ in range(n_urls):
                add_page(f"{name}-on-{n_urls}", layout, blocks)
        for version in (blocks, blocks + extra_blocks[:1]):
            add_page(f"{name}-updated", layout, version)
        for version in (
            blocks,
            blocks + extra_blocks[:1],
            blocks[:2] + blocks[3:] + extra_blocks,
        ):
            add_page(f"{name}-rewritten", layout, version)
        # Without markup hints, shared text covering less than half a page counts as boilerplate.
        for version in (
            blocks,
            [*blocks, ("p", make_random_text(rng, 80 if name == "bare" else 400))],
        ):
            add_page(f"{name}-grown", layout, version)

    template = f"<div class=t>{make_random_text(rng, 15)}</div>{{story}}<div class=u>{make_random_text(rng, 20)}</div>"
    for blocks in [make_article()] * 20 + [make_article() for _ in range(3)]:
        add_page("among-others", template + "<nav>{own}</nav>", blocks)

    rows = [
        (n, f"//{host}", html)
        for host in sites
        for n, (html, _) in enumerate(sites[host])
    ]
    actual = collect_sorted_rows(
        extract_main_text(make_pages_df(spark, rows), part_pages=9),
        "page_id",
        "url",
        "text",
    )
    return {
        host: (
            [text for _, text in pages],
            [text for _, url, text in actual if url == f"//{host}"],
        )
        for host, pages in sites.items()
    }


@pytest.mark.parametrize(
    "case", ["on-2", "on-7", "on-8", "on-50", "updated", "rewritten", "grown"]
)
@pytest.mark.parametrize("frame", ["article", "main", "div", "bare"])
def test_preserves_article_text_in_all_versions(versioned_sites, frame, case):
    expected, actual = versioned_sites[f"{frame}-{case}"]
    assert actual == expected


def test_detects_boilerplate_around_duplicated_article_from_other_articles(
    versioned_sites,
):
    expected, actual = versioned_sites["among-others"]
    assert actual == expected


def remove_boilerplate_reference(site):
    """Remove boilerplate by counting pages per 8-gram, assuming one version of each article."""
    streams = [[w for _, text in page for w in ["", *text.split()]] for page in site]
    page_ngrams = [
        [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)] for tokens in streams
    ]
    page_counts = Counter(ngram for ngrams in page_ngrams for ngram in set(ngrams))
    blocks, path_scores = [], Counter()
    for page_idx, (page, stream, ngrams) in enumerate(
        zip(site, streams, page_ngrams, strict=True)
    ):
        covering_ngrams = (
            ngrams[max(0, i - 7) : i + 1] for i, word in enumerate(stream) if word
        )
        counts = (
            max(map(page_counts.get, word_ngrams)) for word_ngrams in covering_ngrams
        )
        for path, text in page:
            frequencies = sorted(next(counts) for _ in text.split())
            path_scores[path] += sum(1 if n > 1 else -1 for n in frequencies)
            blocks.append(
                (page_idx, path, text, frequencies[(len(frequencies) - 1) // 2])
            )
    content_blocks = [[] for _ in site]
    for page_idx, path, text, n in blocks:
        if n < 2 or path_scores[path] <= 0 and 2 * n <= len(site):
            content_blocks[page_idx].append(text)
    return ["\n".join(texts) for texts in content_blocks]


def test_extraction_matches_per_host_reference_on_random_sites(spark, as_if_large):
    rng, rows, expected = random.Random(6), [], []
    for host in range(6):
        snippets = [
            make_random_text(rng, rng.randint(3, 14))
            for _ in range(rng.choice([3, 40]))
        ]
        site = [
            [("story", make_random_text(rng, 90))] for _ in range(rng.randint(2, 25))
        ]
        for page in site:
            for path in rng.choices(["story", "a", "b", "c"], k=4):
                text = f"{rng.choice(snippets)} {make_random_text(rng, rng.choice([0, 0, 3, 12]))}".strip()
                page.insert(rng.randint(0, len(page)), (path, text))
        for page in site:
            html = "".join(f"<p class={path}>{text}" for path, text in page)
            rows.append((len(rows), f"//host{host}.example", html))
        expected += remove_boilerplate_reference(site)
    rng.shuffle(rows)
    result_df = extract_main_text(make_pages_df(spark, rows), part_pages=4)
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(expected)
    )
