import re
from functools import reduce
from html import unescape
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from itemlake.llm import queries
from itemlake.llm.article import main_text
from itemlake.llm.html_extraction import extract_main_text, infer_wrappers
from itemlake.llm.html_tokens import parse
from itemlake.llm.wrapper_match import match_page
from itemlake.llm.wrappers import Wrapper
from tests.llm.corpus import (
    pages,
    random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

LAYOUTS = {
    "semantic": """<header><h1>The Daily</h1><nav>{menu}</nav></header><div class=cookie-notice>{fixed}</div>
        <main><article><header><h1>{title}</h1></header>{start}<div class="ad-slot">{advert}</div>{rest}
        <footer>{fixed}</footer></article><section id=comments>{comments}</section></main><aside>{advert}</aside>
        <form><label>Mail</label><input value=">"></form><footer>{fixed}</footer>""",
    "named": """<form id=page><div class="wrap has-sidebar"><div id=menu>{menu}</div><div class=post><h1>{title}</h1>
        <div class=entry>{start}{rest}</div><div class=shareBar>{fixed}</div></div><div class=sidebar>{advert}</div>
        <ol class=comment-list>{comments}</ol></div></form>""",
    "obscure": """<div class=k1>{menu}</div><div class=k2><div class=k3><h1>{title}</h1>{start}
        <div class=k4>{fixed}</div>{rest}<ul>{menu}</ul></div><div class=k5>{comments}</div></div>
        <div class=k6>{advert}</div><div class=k7>{fixed}</div>""",
    "tables": """<table><tr><td>{menu}<td><h1>{title}</h1>{start}{rest}<td>{advert}</table><div>{fixed}</div>""",
    "split": """<h1>The Daily</h1><div>{menu}</div><div class=top><h1>{title}</h1></div>
        <div class=story>{start}{rest}</div>""",
    "headline outside": "<main><h1>{title}</h1><article>{start}{rest}</article><div class=k5>{comments}</div></main>",
}

# Layouts with misleading or uninformative tag, class and id names.
MISLEADING_LAYOUTS = {
    "body named discussion": """<div class=ad>{advert}</div>
        <article><h1>{title}</h1><section id=discussion>{start}{rest}</section></article>""",
    "chapters": """<article><section id=binary-search><h2>{title}</h2>{start}</section>
        <section id=related-work>{rest}</section></article><div class=related>{advert}</div>""",
    "chapter after the text": "<article><h1>{title}</h1>{start}<section id=discussion>{rest}</section></article>",
    "article with a slug": """<div class=k1>{menu}</div><article id=social-security-reform><h2>{title}</h2>{start}{rest}
        </article><div class=k2>{advert}</div>""",
    "shareable body": """<div>{menu}</div><h1>{title}</h1><div class="entry-content share-enabled">{start}{rest}</div>
        <div class=share>{advert}</div>""",
    "page builder": """<div class=post><h1>{title}</h1><div class=elementor-widget>
        <div class=elementor-widget-container>{start}{rest}</div></div></div><div class=widget>{advert}</div>""",
    "body named sidebar": "<h1>{title}</h1><div class=sidebar-right>{start}{rest}</div><div class=k1>{fixed}</div>",
    "teaser": """<div><article><h1>{advert}</h1><p>{advert}</article></div>
        <div class=content><h2>{title}</h2>{start}{rest}</div>""",
    "rows": """<div class=row><div class=k1><h1>{title}</h1>{start}{rest}</div><div class=k2>{advert}</div></div>
        <div class=row>{comments}</div>""",
    "rows of columns": """<div class=row><div class=col><h1>{title}</h1>{start}{rest}</div><div class=col>{advert}</div>
        </div><div class=row><div class=col>{comments}</div></div>""",
    "thread in the article": """<article><h1>{title}</h1>{start}{rest}
        <div id=disqus_thread>{comments}</div></article>""",
    "comments in the article": "<article><h1>{title}</h1>{start}{rest}{comments}</article>",
    "lead": """<div class=post><div class=k1><h1>{title}</h1></div><div class=k2>{start}</div>
        <div class=k3>{rest}</div><div class=k4>{advert}</div></div>""",
    "only ids": "<div id=top>{fixed}</div><div id=story><h2>{title}</h2>{start}{rest}</div><div id=end>{advert}</div>",
}


def make_page_and_text(layout, seed):
    title = random_text(seed, 5)
    paragraphs = [random_text(100 * seed + i, 40) for i in range(2 + seed % 4)]
    html = (LAYOUTS | MISLEADING_LAYOUTS)[layout].format(
        title=title,
        start=f"<p>{paragraphs[0]}",
        rest="".join(f"<p>{text}</p>" for text in paragraphs[1:]),
        menu="".join(
            f'<li><a href="/{i}">{random_text(seed + i, 2)}</a>' for i in range(4)
        ),
        comments="".join(
            f"<div class=k8><p>{random_text(-seed - i, 45)}</p></div>"
            for i in range(seed % 7)
        ),
        advert=random_text(-100 * seed, 12),
        fixed="The same words stand on every page of this site. " * 30,
    )
    return html, "\n\n".join([title, *paragraphs])


def extract_texts(spark, htmls, urls=None, wrappers=None):
    return [
        row.text
        for row in extract_main_text(pages(spark, htmls, urls), wrappers)
        .orderBy("page_id")
        .collect()
    ]


def make_slug(seed):
    return "story-" + "".join(chr(ord("a") + int(digit)) for digit in f"9{seed}")


def induce_wrapper(htmls):
    return reduce(Wrapper.absorb, map(parse, htmls), Wrapper())


def extract_texts_locally(htmls):
    terms = induce_wrapper(htmls).resolved_terms()
    return [main_text(match_page(parse(html), terms)) for html in htmls]


def test_mismatches_become_slots_optional_parts_and_repeated_groups(spark):
    htmls = [
        "<h1>Books</h1><h2>Sale</h2><dl><dt>A<dd>1</dl>",
        "<h1>Books</h1><dl><dt>B<dd>2<dt>C<dd>3</dl>",
    ]
    (wrapper,) = infer_wrappers(pages(spark, htmls).repartition(2)).collect()
    assert (
        wrapper.pattern
        == "<h1>#constant</h1>(<h2>#constant</h2>)?<dl>((<dt>#slot</dt>)?(<dd>#slot</dd>)?)+</dl>"
    )


@given(
    st.lists(
        st.lists(st.sampled_from(["h1", "h2", "h3", "h4", "p"]), max_size=6),
        min_size=2,
        max_size=6,
    )
)
def test_merged_wrapper_matches_all_input_pages(tag_sequences):
    htmls = ["".join(f"<{tag}>x</{tag}>" for tag in tags) for tags in tag_sequences]
    wrapper = Wrapper.from_json(induce_wrapper(htmls[::2]).to_json()).merge(
        induce_wrapper(htmls[1::2])
    )
    assert all(
        re.fullmatch(wrapper.pattern().replace("#constant", "x"), html)
        for html in htmls
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, layout):
    htmls, texts = zip(*(make_page_and_text(layout, seed) for seed in range(1, 13)))
    assert extract_texts(spark, htmls) == list(texts)


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
@pytest.mark.parametrize("renamed", [False, True])
def test_wrapper_finds_article_regardless_of_class_and_id_names(layout, renamed):
    htmls, texts = zip(*(make_page_and_text(layout, seed) for seed in range(1, 21)))
    if renamed:
        htmls = [
            re.sub(
                r'(class|id)=("[^"]*"|[\w-]+)',
                lambda match: f"{match[1]}={match[2][::-1]}",
                h,
            )
            for h in htmls
        ]
    assert extract_texts_locally(htmls) == list(texts)


def test_single_page_is_insufficient_to_detect_template_or_single_comment():
    for layout in ("obscure", "thread in the article"):
        html, text = make_page_and_text(layout, 8)
        assert extract_texts_locally([html]) != [text]


def test_keeps_citation_links_and_drops_boilerplate_links():
    htmls, texts = [], []
    for seed in range(20):
        blocks, citations = [random_text(seed, 5), random_text(100 + seed, 60)], [
            random_text(1000 + 10 * seed + i, 6) for i in range(3)
        ]
        links = "".join(
            f"<li><a href=/{i}>{text}</a>" for i, text in enumerate(citations)
        )
        menu = "<ul><li><a href=/>Home</a><li><a href=/top>Top</a></ul>"
        htmls.append(
            f"<article><h1>{blocks[0]}</h1>{menu}<p>{blocks[1]}<ol>{links}</ol></article>"
        )
        texts.append("\n\n".join(blocks + citations))
    assert extract_texts_locally(htmls) == texts


@pytest.mark.parametrize("layout", ["semantic", "obscure", "split", "rows"])
@pytest.mark.parametrize("depth", [10, 101, 3000])
def test_extraction_is_independent_of_unclosed_div_depth(layout, depth):
    htmls, texts = zip(*(make_page_and_text(layout, seed) for seed in range(1, 6)))
    assert extract_texts_locally(["<div>" * depth + html for html in htmls]) == list(
        texts
    )


def test_page_specific_ids_add_no_wrapper_terms():
    def count_terms(n_pages):
        divs = "<div class=k1>a</div><div class=k1>b</div>"
        return len(
            induce_wrapper(
                f"<section id={make_slug(seed)}><p>c</section>{divs}"
                for seed in range(n_pages)
            ).terms
        )

    assert count_terms(500) == count_terms(1)


def test_article_includes_repeated_siblings_of_highest_scoring_container(spark):
    articles = [
        (random_text(seed, 20), random_text(10 + seed, 60), random_text(20 + seed, 20))
        for seed in range(4)
    ]
    htmls = [
        "<div class=t>{}</div><div class=q>{}</div><div class=t>{}</div>".format(*parts)
        for parts in articles
    ]
    assert extract_texts(spark, htmls) == ["\n\n".join(parts) for parts in articles]


def test_handles_single_page_hosts_duplicate_pages_and_mixed_layouts(spark):
    cases = [
        ("semantic", 1, "one"),
        ("named", 2, "two"),
        ("split", 3, "three"),
        *[("semantic", 3, "copies")] * 4,
    ]
    cases += [
        (layout, seed, "mixed")
        for layout in ("semantic", "named", "tables")
        for seed in range(4, 9)
    ]
    htmls, texts = zip(*(make_page_and_text(layout, seed) for layout, seed, _ in cases))
    assert extract_texts(
        spark, htmls, [f"http://{host}.example/" for *_, host in cases]
    ) == list(texts)


def test_modifier_classes_do_not_mark_article_as_boilerplate(spark):
    class_names = [
        "page has-sidebar",
        "content with_ads",
        "no-comments",
        "post category-social tag-search",
    ]
    boilerplate = '<div class="sidebar has-title">Links</div><div class=top-category-menu>More</div>'
    htmls = [
        f'<div class="{name}"><h2>Title</h2><p>Story.</p>{boilerplate}</div>'
        for name in class_names
    ]
    htmls.append(
        "<article><h2>Title</h2><p>Story.</p><div class=category-menu>More</div></article>"
    )
    assert extract_texts(
        spark, htmls, [f"host{i}.example" for i in range(len(htmls))]
    ) == ["Title\n\nStory."] * len(htmls)


def test_excludes_media_fallback_text(spark):
    html = "<p>Watch <video controls><source src=a>Your browser cannot play this.</video>it.</p><audio>No.</audio>"
    assert extract_texts(spark, [html]) == ["Watch it."]


def test_template_only_page_yields_empty_text(spark):
    stories = [random_text(1, 30), random_text(2, 30), random_text(3, 30), ""]
    assert (
        extract_texts(
            spark,
            [
                f"<div class=a>{story}</div><div class=b>Imprint</div>"
                for story in stories
            ],
        )
        == stories
    )


def test_stored_wrappers_extract_new_pages_with_unseen_elements(spark):
    wrappers = infer_wrappers(
        pages(spark, [make_page_and_text("obscure", seed)[0] for seed in range(1, 9)])
    )
    html, text = make_page_and_text("obscure", 20)
    html = html.replace("<ul>", "<blockquote><p>New.</p></blockquote><ul>")
    assert extract_texts(spark, [html], wrappers=wrappers) == [f"{text}\n\nNew."]


def test_wrapper_json_round_trip_preserves_all_terms():
    wrapper = induce_wrapper(
        ["".join(f"<div class={make_slug(seed)}>x</div>" for seed in range(3000))]
    )
    restored = Wrapper.from_json(wrapper.to_json())
    assert (
        len(restored.terms) == 1 + 2 * 3000 and restored.pattern() == wrapper.pattern()
    )


@pytest.mark.parametrize("n_pages, stored", [(50, False), (5000, False), (1000, True)])
def test_extraction_with_page_specific_ids_is_independent_of_host_size(
    spark, n_pages, stored
):
    layout = "<div class=content><section id={}><h1>{}</h1><p>{}</p><p>{}</p></section></div><div class=k6>{}</div>"
    articles = [
        (
            random_text(3 * seed, 5),
            random_text(3 * seed + 1, 40),
            random_text(3 * seed + 2, 40),
        )
        for seed in range(n_pages)
    ]
    htmls = [
        layout.format(make_slug(seed), *parts, random_text(10**6 + seed, 8))
        for seed, parts in enumerate(articles)
    ]
    texts = extract_texts(
        spark, htmls, wrappers=infer_wrappers(pages(spark, htmls)) if stored else None
    )
    assert (
        sum(
            text == "\n\n".join(parts)
            for text, parts in zip(texts, articles, strict=True)
        )
        == n_pages
    )


@pytest.mark.parametrize("shared_terms", [0, 10**6])
def test_distributed_term_aggregation_matches_local_extraction(spark, shared_terms):
    rng = Random(5)

    def generate_html(depth):
        if not depth or rng.random() < 0.25:
            text = rng.choice(
                [
                    "Fixed words",
                    f"<a href=/>{random_text(1, 3)}</a>",
                    "x" * rng.randint(1, 5000),
                ]
            )
            return "<{0}>{1}</{0}>".format(
                rng.choice(["p", "p", "p", "h2", "h1"]), text
            )
        tag = rng.choice(
            [
                "div class=a",
                "div class=b",
                "div class=c",
                "div",
                "section",
                "ul",
                "header",
                "nav",
            ]
        )
        return f"<{tag}>{''.join(generate_html(depth - 1) for _ in range(rng.randint(1, 4)))}</{tag.split()[0]}>"

    sites = [
        [generate_html(3) + generate_html(2) + generate_html(1) for _ in range(1 + i)]
        for i in range(30)
    ]
    expected = [text for htmls in sites for text in extract_texts_locally(htmls)]
    for layout in MISLEADING_LAYOUTS:
        htmls, texts = zip(*(make_page_and_text(layout, seed) for seed in range(1, 21)))
        sites, expected = [*sites, htmls], [*expected, *texts]
    hosts = [f"host{i}.example" for i, htmls in enumerate(sites) for _ in htmls]
    pages_df = pages(
        spark, [html for htmls in sites for html in htmls], hosts
    ).repartition(5)
    extracted_df = extract_main_text(pages_df, shared_terms=shared_terms).orderBy(
        "page_id"
    )
    assert [row.text for row in extracted_df.collect()] == expected


def test_handles_malformed_and_edge_case_html(spark):
    cases = {
        None: "",
        "": "",
        "just  text,\n1 < 2": "just text, 1 < 2",
        "<P>a&amp;b &lt;i&gt; &#233;&#x41;<BR>c<b>d</P><p> </p><p>e": "a&b <i> éA cd\n\ne",
        '<script>t = "</p>";</script><!-- <p>no</p> --><p title="a>b">yes<style>p {}</style></p><p hidden>no': "yes",
        "<p>one <span class=ad>buy <span>it</span></span>two</div></p><p>cut <a href=": "one two\n\ncut",
        "<nav>only</nav><header><h1>furniture</h1></header>": "",
        f"&#{'9' * 5000};": "\ufffd",
        f"&#{'0' * 5000}65;": "A",
        "<h2 id=related-work>Related work</h2><aside><h1>no</h1></aside>": "Related work",
        "<div>" * 3000 + "deep": "deep",
        "<article>" + "<p>long</p>" * 100_000: "\n\n".join(["long"] * 100_000),
    }
    assert extract_texts(
        spark, list(cases), [f"host{i}.example" for i in range(len(cases))]
    ) == list(cases.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    pages_df = pages(spark, ["<p>a"] * 3, [None, None, "::"], [1, 1, None])
    pages_df = with_conflicting_columns(pages_df).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS wrapper"
    )
    assert to_sorted_tuples(extract_main_text(pages_df)) == [
        (1, None, "a"),
        (1, None, "a"),
        (None, "::", "a"),
    ]
    assert extract_texts(spark, []) == []


def test_report_returns_text_blocks_of_each_article_element(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.sub(
            "<b>|<br>",
            "",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block).split())
                    for block in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.page_texts(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
