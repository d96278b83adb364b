import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from methylmend.llm import joins
from methylmend.llm.html_extraction import extract_main_text
from methylmend.llm.html_page import Page
from tests.llm.corpus import prose
from tests.support import get_explain_plan, rows

# All pages in these tests are synthetic.
PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = " ".join(prose(0, 60).split())


def extract_single_page_text(html: str) -> str:
    page = Page(html)
    return page.text_of([page.best()])


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><h1> A </h1><p><b>c\n d<br><p>e<i>f</i>&#33;</article>g",
            "A\nc d\nef!",
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script>a<!-- b -->c",
            "ac",
        ),
        ("<p>&amp;lt; 1 < 2 &nosuch; &copy", "&lt; 1 < 2 &nosuch; ©"),
        ("<ul><li>a<li>b</ul><table><tr><th>c<th>d</table>", "a\nb\nc\nd"),
        (
            "<header>site</header><article><header>lead</header>a<footer>b</footer>",
            "lead\na",
        ),
        (
            "<article>a<div class='adSlot'>b</div><form>c</form><p hidden>d<p>e</article>",
            "a\ne",
        ),
        (
            f"<article>a<div id=comments><article>{LONG_TEXT}</article></div></article>",
            "a",
        ),
        (
            f"<div class=cookie-notice>{LONG_TEXT}</div><div role=banner>b</div><div>a</div>",
            "a",
        ),
        ("<div><a>x</a> <a>y</a> <a>z</a></div><p>see <a>this</a></p>", "see this"),
        (
            "<article><h2 id=related>a</h2><pre><i class=comment>b</i></pre></article>",
            "a\nb",
        ),
        (
            f"<form><div class=sidebar-layout><div><h1>a</h1>{LONG_TEXT}</div></div></form>",
            f"a\n{LONG_TEXT}",
        ),
        (
            "<div class=menu-open><main>a</main></div><div class='has-ads tag-social'></div>",
            "a",
        ),
        (
            f"<div class=post><h1>a</h1><div class=text>{LONG_TEXT}</div></div><div>b</div>",
            f"a\n{LONG_TEXT}",
        ),
        ("<b><div class=content>a</b> b</div></span></div>", "a b"),
        ("<p>It rose to <span class=share>9</span> today.", "It rose to 9 today."),
        (
            "<article>a<section id=related-work>b</section><div id=social-policy>c",
            "a\nb\nc",
        ),
        (
            "<article>a<div class=cookie-recipe>b</div><p class=foot-note>c</article>",
            "a\nb\nc",
        ),
        (
            "<article>a<ul class=related-reading><li>1 <a>other story</a></ul></article>",
            "a",
        ),
        (
            f"<article>a<div class=js-comments>b</div><div class={'comment-' * 20}>c</div>",
            "a",
        ),
        (
            "<div class=content-sidebar-wrap><article><h2>a</h2>bb</article></div><p>c",
            "a\nbb",
        ),
        ("<form><h2>a</h2><p>b</form>", "a\nb"),
        ("<nav><a>home</a><article><h1>a</h1><p>b</article>", "a\nb"),
        (
            "<div class=layout-sidebar><div><h1>a</h1>b</div><div class=widget>c</div>",
            "a\nb",
        ),
        (f"<header><h1>site</h1><p>motto</header><div>{LONG_TEXT}</div>", LONG_TEXT),
        (
            f"<div>a</div><div id=comments><h2>b</h2><article>{LONG_TEXT}</article></div>",
            "a",
        ),
        (f"<div>a</div><aside><h2>b</h2>{LONG_TEXT}</aside>", "a"),
        ("<div class=ad>a</div><article></article>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@pytest.mark.parametrize(
    "story",
    [
        f"<h2>News</h2><p>{LONG_TEXT}",
        f"<div class=k4><h2>News</h2></div><div class=k5><p>{LONG_TEXT}</div>",
        f"<div><h2>News</h2></div><div>{LONG_TEXT}</div>",
    ],
    ids=["flat", "nested", "unnamed"],
)
def test_headline_identifies_article_with_opaque_class_names(story):
    comments = f"<div class=k6><p>{LONG_TEXT[:150]}</div>" * 5
    page = f"<div class=k1><h1>Me</h1></div><div class=k2>{story}</div><div class=k3>{comments}"
    assert (
        extract_single_page_text(f"<title>Me: News</title><div class=k0>{page}")
        == f"News\n{LONG_TEXT}"
    )


def test_dom_paths_omit_page_specific_details():
    first = Page("<div id=page><div class='post post-7 tag-cats col-8'>a").best()
    second = Page("<p><div id=page><b><div class='col-8 post-123 post'>a").best()
    assert first.path == second.path == "body/div.page/div.col-8.post.post-#"
    assert first.path_key == second.path_key


FRAGMENTS = (
    "< > </ <! <![ ]]> <!-- --> <? & &# ; = ' / p a div td tr li h1 form script class x"
)


@settings(max_examples=500)
@given(st.lists(st.sampled_from([*FRAGMENTS.split(), " ", "\x00", "9" * 5000])))
def test_handles_malformed_html(fragments):
    assert "  " not in extract_single_page_text("".join(fragments))


@pytest.mark.parametrize("max_listed_paths", [32, 1])
def test_host_consensus_overrides_misleading_pages(frame, max_listed_paths):
    def build_story_page(text: str, aside: str = "aside") -> str:
        return f"<div class=k1><p>{text}</p></div><div class=k2><p>{aside}</p></div>"

    def build_recipe_page(text: str) -> str:
        return f"<table><tr><td class=k3>{text}</td></tr></table>"

    misleading_html = build_story_page("short", aside=LONG_TEXT)
    cases = [
        (
            "http://a.test/",
            build_story_page(f"{LONG_TEXT} {i}"),
            f"{LONG_TEXT} {i}",
            True,
        )
        for i in range(4)
    ]
    cases += [("http://a.test/", build_recipe_page(LONG_TEXT), LONG_TEXT, True)] * 2
    cases += [("http://c.test/", build_recipe_page(LONG_TEXT), LONG_TEXT, True)] * 2
    cases += [
        ("https://A.test/short", misleading_html, "short", True),
        ("http://a.test/empty", build_story_page(""), "", True),
        ("http://a.test/other", "<section>own</section>", "own", False),
        ("http://a.test/null", None, "", False),
        ("http://b.test/", misleading_html, LONG_TEXT, False),
        (None, misleading_html, LONG_TEXT, False),
        (
            None,
            build_story_page("word " * 200_000),
            " ".join(["word"] * 200_000),
            False,
        ),
    ]
    input_rows = [
        (i or None, url, html, "x") for i, (url, html, *_) in enumerate(cases)
    ]
    pages = frame(input_rows, f"{PAGES_SCHEMA}, guide string")
    extracted = extract_main_text(pages, max_listed_paths=max_listed_paths)
    expected = [
        (i or None, url, text, by_consensus)
        for i, (url, _, text, by_consensus) in enumerate(cases)
    ]
    assert rows(extracted.drop("path")) == expected


def test_consensus_applies_to_every_template_of_a_host(frame):
    def build_page(template: int, text: str, aside: str) -> str:
        return f"<div class=t{template}><p>{text}</p></div><div class=u{template}><p>{aside}"

    stories = [(LONG_TEXT, "aside"), (LONG_TEXT, "aside"), ("short", LONG_TEXT)]
    cases = [
        (build_page(template, *story), story[0])
        for template in range(50)
        for story in stories
    ]
    pages = frame(
        [(i, "http://a.test/", html) for i, (html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    actual = rows(extract_main_text(pages), "page_id", "text", "by_consensus")
    assert actual == [(i, text, True) for i, (_, text) in enumerate(cases)]


def test_host_consensus_overrides_boilerplate_class_name(frame):
    def build_page(story: str) -> str:
        return f"<div class=sidebar><div class=k1>{story}</div></div><p>A closing line"

    stories = [f"<h2>News</h2>{LONG_TEXT}"] * 2 + ["short"]
    pages = frame(
        [(i, "http://a.test/", build_page(story)) for i, story in enumerate(stories)],
        PAGES_SCHEMA,
    )
    assert extract_single_page_text(build_page("short")) == "A closing line"
    assert rows(extract_main_text(pages), "page_id", "text")[2] == (2, "short")


@pytest.mark.parametrize("max_listed_paths", [32, 1])
def test_consensus_matches_reference_vote_count(frame, max_listed_paths):
    """Each page has a subset of five sections; single-page extraction selects the longest."""
    rng, pages = random.Random(4), []
    for host in rng.choices("abcdef", [30, 10, 5, 3, 2, 1], k=150):
        lengths = rng.sample(range(1, 99), rng.randint(1, 3))
        pages.append(
            (host, {k: "x" * n for k, n in zip(rng.sample(range(5), 3), lengths)})
        )
    page_counts = Counter((host, k) for host, sections in pages for k in sections)
    votes = Counter((host, max(sections, key=sections.get)) for host, sections in pages)
    expected, input_rows = [], []
    for i, (host, sections) in enumerate(pages):
        ranked = sorted(
            (-votes[host, k] / page_counts[host, k], -votes[host, k], k)
            for k in sections
        )
        winners = [k for share, n_votes, k in ranked if -share >= 0.5 and -n_votes >= 2]
        expected.append(
            (i, sections[winners[0]] if winners else max(sections.values()))
        )
        html = "".join(
            f"<article class=k{k}>{text}</article>" for k, text in sections.items()
        )
        input_rows.append((i, f"http://{host}.test/", html))
    result = extract_main_text(
        frame(input_rows, PAGES_SCHEMA), max_listed_paths=max_listed_paths
    )
    assert rows(result, "page_id", "text") == expected


def test_empty_input_returns_no_rows(frame):
    assert rows(extract_main_text(frame([], PAGES_SCHEMA))) == []


def test_large_host_causes_no_skew_when_another_exceeds_path_limit(
    frame, conf, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    layouts = [("large", "story")] * 3000 + [
        ("crowded", "story"),
        ("crowded", "essay"),
    ] * 4
    pages = [
        (
            page_id,
            f"https://{host}.example/{page_id}",
            f"<div class={css_class}><p>{LONG_TEXT}<p>{LONG_TEXT}</div>",
        )
        for page_id, (host, css_class) in enumerate(layouts)
    ]
    result = extract_main_text(frame(pages, PAGES_SCHEMA), max_listed_paths=1)
    assert "sha1" in get_explain_plan(result)
    result = result.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(result) == len(pages) and result.by_consensus.all()
    assert result.task.value_counts().max() < len(pages) / 5
