"""Test main text extraction on synthetic page layouts, and message passing against brute force."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pytest import approx

from coilyard.functions.records import create_local_df
from coilyard.llm import jobs, main_text
from coilyard.sources.tables import read_table
from tests.llm.support import collect_sorted, generate_text
from tests.support import (
    read_rows,
    collect_sorted_tuples,
    get_shared_data_dir,
    write_tables,
)

A = generate_text(1, 70)
B = generate_text(2, 45)
C = generate_text(3, 25)
NOISE = generate_text(4, 14)
TALK = generate_text(5, 150)
PARAGRAPHS = f"<h1>Title</h1><p>{A}<p>Yes.<p>{B} <a href='/x'>a link</a></p><ul><li>one<li>two</ul><p>{C}</p>"
ARTICLE = f"Title {A} Yes. {B} a link one two {C}"
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)
COMMENTS = f"<div class='comment'><b>Ann</b><p>{TALK}</p></div>" * 3

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{LINKS}</nav></header><div class='cookie-notice'>{NOISE}</div><main><article>"
        f"{PARAGRAPHS}<div class=ad>{NOISE}</div><section id=comments>{COMMENTS}</section></article></main>"
        f"<aside><p>{TALK}</aside><form><label>Mail</label><button>Go</button></form><footer>{NOISE}</footer>",
        ARTICLE,
    ),
    "named": (
        f"<div id=topNav>{LINKS}</div><div class='page has-sidebar'><div class=post-body>{PARAGRAPHS}</div>"
        f"<div class=sidebar><p>{TALK}</div>{COMMENTS}</div><div id=footer>{NOISE}</div>",
        ARTICLE,
    ),
    "nameless": (
        f"<div class=x1>{LINKS}</div><div class=x2>{NOISE}</div><div class=x3><div class=x4>{PARAGRAPHS}{LINKS}</div>"
        f"<div class=x5><h3>More</h3>{LINKS}<p>{NOISE}</div>"
        f"<div class=x6>{f'<div><p>{C} {NOISE}</div>' * 6}</div></div>"
        f"<div class=x7>{NOISE}</div>",
        ARTICLE,
    ),
    "table": (
        f"<table><tr><td>{LINKS}<td>{A}<br><br>{B}<td>{NOISE}<tr><td>{NOISE}</table>",
        f"{A} {B}",
    ),
    "page-wide form": (
        f"<form><div class=menu>{LINKS}</div><div>{PARAGRAPHS}</div></form>",
        ARTICLE,
    ),
    "sections": (
        f"<div>{LINKS}</div><div><h1>Title</h1><section><p>{A}</section><section><h2>Next</h2><p>{C}</section></div>",
        f"Title {A} Next {C}",
    ),
    "divs as paragraphs": (
        f"<div>{LINKS}</div><div><div>{A}</div><div>{B}</div><div>Yes.</div><div>{C}</div></div><div>{NOISE}</div>",
        f"{A} {B} Yes. {C}",
    ),
    "flat": (
        f"<body><div>{NOISE}</div>{PARAGRAPHS}<div><p>{C}<p>{NOISE}</div><div>{NOISE}</div>",
        ARTICLE,
    ),
    "advert among paragraphs": (
        f"<div>{LINKS}</div><div><p>{A}</p><div>{NOISE}</div><p>{B}</div>",
        f"{A} {B}",
    ),
    "headed comments": (
        f"<div><p>{C}</div><div><h3>3 Comments</h3><p>{TALK}<p>{TALK}<p>{A}</div>",
        C,
    ),
    "teasers": (
        f"<div><h1>Title</h1><p>{C}</div><div>{f'<article><p>{NOISE}</article>' * 4}</div>",
        f"Title {C}",
    ),
    "short article": (
        f"<div class=ad>{TALK}</div><article><p>Brief.</article><div><p>{NOISE}</div>",
        "Brief.",
    ),
    "headers of the article": (
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By Ann</header><p>{A}</p>"
        f"<section><div class=section-header><h2>Next</h2></div><p>{B}</section>"
        "<table><tr class=header><th>a<tr><td>b</table></article>",
        f"Title {A} Next {B} a b",
    ),
    "topics in names": (
        f"<article class='post tag-social category-search'>{PARAGRAPHS}</article><aside>{f'<p>{TALK}' * 3}</aside>",
        ARTICLE,
    ),
    "parts in names": (
        f"<div class='layout with-sidebar'><div class='post has-comments'>{PARAGRAPHS}</div></div>{COMMENTS}",
        ARTICLE,
    ),
    "names run together": (
        f"<div id=cookiebar><p>{NOISE}</div><div>{PARAGRAPHS}<div class=adbox><p>{NOISE}</div></div>"
        f"<div id=usercomments>{f'<p>{TALK}' * 4}</div>",
        ARTICLE,
    ),
    "a commentary": (
        f"<div>{LINKS}</div><div class=commentary><p>{A}<p>{B}</div>",
        f"{A} {B}",
    ),
    "a manual": (
        f"<main><h2 id=search-methods>Search methods</h2><p>{A}<span aria-hidden=true>icon</span>"
        "<pre><code>x = 1 <span class=hljs-comment># why</span></code></pre></main>",
        f"Search methods {A} x = 1 # why",
    ),
    "references": (
        "<title>No</title><script>'</p>'</script><style>p{}</style><!-- <p>no --><article><p title='a>b'> caf&eacute;"
        "&#32;&amp;amp;\n&lt;b&gt; un<b>broken</b><span hidden>no</span></p><pre>a\n  b</pre><table><tr><td>c<td>d",
        "café &amp; <b> unbroken a b c d",
    ),
    "conditional comments": (
        '<head><!--[if lt IE 9]><script src="shiv.js"></script><![endif]--><!--[if !IE]><!--><meta><!--<![endif]-->'
        f"</head><article><![if !IE]>{PARAGRAPHS}<![endif]></article>",
        ARTICLE,
    ),
    "sections named like furniture": (
        f"<article><h1>Title</h1><p>{A}</p><section id=discussion><h2>Discussion</h2><p>{B}</section>"
        f"<section id=related-work><p>{C}</section><div id=side-effects><h2>Harms</h2><p>{B}</div>"
        f"<section id=cookies><h2>Cookies</h2><p>{C}</section><h2 id=search>Search</h2><p>{C}</p></article>",
        f"Title {A} Discussion {B} {C} Harms {B} Cookies {C} Search {C}",
    ),
    "furniture of running text": (
        f"<main><article>{PARAGRAPHS}<div class=related><p>{C}</div><div id=comments><h2>Kommentare</h2><p>{TALK}</div>"
        f"<div class=ad><p>{B}</div><div id=discussion>{COMMENTS}</div></article><div id=side><p>{TALK}</div></main>",
        ARTICLE,
    ),
    "bare text": ("just text", "just text"),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", ""),
    "broken": (f"</div></p><![odd]><p>{A}</b>&#{'9' * 5000};</i><p", A),
    "deep": ("<div>" * 3000 + A, A),
    "very long": (f"<article>{f'<p>{C}' * 5000}</article>", " ".join([C] * 5000)),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict:
    labelled_df = main_text.label_by_markup(
        read_table(spark, get_shared_data_dir("sf0.001"), "pages")
    )
    pages_df = create_local_df(
        spark,
        [(name, page) for name, (page, _) in LAYOUTS.items()],
        "name string, html string",
    )
    result_df = main_text.extract_main_text(
        pages_df, main_text.fit_content_model(labelled_df)
    )
    return dict(result_df.select("name", "text").collect())


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(extracted, name):
    assert extracted[name].split(" ") == LAYOUTS[name][1].split(" ")


def test_marginals_match_brute_force():
    parent = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    rng = np.random.default_rng(0)
    unary, coupling = rng.normal(0, 2, (2, len(parent)))
    labels = np.array(list(product([0, 1], repeat=len(parent))))
    matches_parent = (labels == labels[:, parent]) & (parent >= 0)
    weights = np.exp(labels @ unary + matches_parent @ coupling)
    marginals = main_text.sum_product(
        unary, coupling, parent, [np.array(level) for level in ([1, 2, 7], [3, 4], [5])]
    )
    assert marginals[0] == approx(weights @ labels / weights.sum()) and marginals[
        1
    ] == approx(weights @ matches_parent / weights.sum())


def test_model_learns_from_labelled_pages(spark):
    def make_page(seed: int) -> tuple[str, str]:
        first = generate_text(seed, 30)
        second = generate_text(seed + 50, 60)
        return (
            f"<div><h2>Heading {seed}</h2><p>{first}<h2>Next</h2><p>{second}<h2>End</h2></div>",
            f"{first} {second}",
        )

    train_df = create_local_df(
        spark,
        [*map(make_page, range(12)), (None, "x"), ("x", None)],
        "html string, main_text string",
    )
    held_out_df = create_local_df(
        spark, [(make_page(20)[0], 1)] * 2, "html string, text int"
    )
    assert (
        "Heading"
        in main_text.extract_main_text(held_out_df, main_text.ContentModel())
        .first()
        .text
    )
    result_df = main_text.extract_main_text(
        held_out_df, main_text.fit_content_model(train_df)
    )
    assert collect_sorted_tuples(result_df.select("text")) == [make_page(20)[1:]] * 2


def test_learns_unknown_class_and_id_names_and_generalises_to_new_layouts(
    spark, tmp_path
):
    def make_page(seed: int, template: str) -> tuple[str, str]:
        first, advert, second, comment = (
            generate_text(4 * seed + i, 40) for i in range(4)
        )
        body = f"<p>{first}</p><div class=werbung><p>{advert}</div><p>{second}</p><div id=leserpost><p>{comment}</div>"
        return template.format(body), f"{first} {second}"

    labelled = [
        make_page(seed, f"<div>{LINKS}</div><div>{{}}</div>") for seed in range(12)
    ]
    create_local_df(spark, labelled, "html string, main_text string").write.parquet(
        f"{tmp_path}/labelled"
    )
    held_out = [
        make_page(50, "<article>{}</article>"),
        make_page(51, f"<table><tr><td>{LINKS}<td>{{}}</table>"),
    ]
    data_dir = write_tables(
        tmp_path,
        pages=[
            {"page_id": i, "html": page_html}
            for i, (page_html, _) in enumerate(held_out)
        ],
    )
    baseline_df = main_text.extract_main_text(
        read_table(spark, data_dir, "pages"), main_text.ContentModel()
    )
    result_df = jobs.page_texts(spark, data_dir, labelled_pages=f"{tmp_path}/labelled")
    assert [row.text for row in collect_sorted(result_df, "page_id")] == [
        text for _, text in held_out
    ]
    assert not {row.text for row in baseline_df.collect()} & {
        text for _, text in held_out
    }


def test_drops_text_at_decision_threshold(spark):
    zero_weight_model = main_text.ContentModel((0.0,) * len(main_text.PRIORS))
    result = main_text.extract_main_text(
        create_local_df(spark, [(PARAGRAPHS,)], "html string"), zero_weight_model
    ).first()
    assert (result.text, result.confidence) == ("", 0.5)


def test_extracts_articles_from_shared_dataset_with_few_training_pages(spark):
    pages = sorted(
        read_rows(get_shared_data_dir("sf0.01"), "pages"),
        key=lambda page: page["page_id"],
    )
    result = collect_sorted(
        jobs.page_texts(spark, get_shared_data_dir("sf0.01"), training_pages=20),
        "page_id",
    )
    for row, page in zip(result, pages, strict=True):
        article = re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        assert (row.url, row.text, row.n_chars) == (page["url"], text, len(text))
