"""Test main text extraction on handwritten pages and on layouts that the model was not trained on."""

import random
from itertools import product

import numpy as np
import pytest

from listpulse.frames import create_literal_df
from listpulse.llm.html.dom import DomForest
from listpulse.llm.html.extraction import (
    decode,
    fit_extractor,
    get_selected_text,
    generate_synthetic_pages,
)
from listpulse.llm.html.layouts import Layout
from tests.compare import assert_rows_equal
from tests.llm.corpora import generate_prose, with_conflicting_columns

RNG = random.Random(0)
A, B, C, NOISE = (" ".join(generate_prose(RNG, 4).split()) for _ in range(4))
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a?x=1>2'>World</a><li><a href=/b>Sport</a></ul>"

# The pages and their reader comments are synthetic test data.
PAGES = {
    f"<nav>{MENU}</nav><div class=ad>{NOISE}</div><article><h1>Fish &amp; chips</h1><p><b>{A}<br><p>un<i>bro</i>ken"
    f"\n\t&#233;</p></article><footer>{NOISE}": f"Fish & chips {A} unbroken é",
    f"<header><h1><a href=/>Site</a></h1>{MENU}</header><div id=cookieNotice>{NOISE}<button>OK</button></div><main>"
    f"<article><header><h1>Title</h1></header><p>{A}<aside>{NOISE}</aside><h2>Part</h2><p>{B}<ul><li>one<li>two</ul>"
    f"<form><p>{NOISE}<input></form></article><section id=comments><h3>Replies</h3>"
    f"{f'<article><p>{NOISE}</p></article>' * 6}</section></main>": f"Title {A} Part {B} one two",
    f"<div class='page has-sidebar'><div class=menu>{MENU}</div><div class=post><h1>Title</h1><div class=text><p>{A}"
    f"</p><div class=sponsored><p>{NOISE}</p></div><p>{B} <a href=x>a link</a>.</p></div></div><div class=sidebar>"
    f"<p>{NOISE}</p></div><div class=footer>{NOISE}</div></div>": f"Title {A} {B} a link.",
    f"<div class=x1>{MENU}</div><div class=x2><h1>Title</h1><p>{A}<p>{B}<p>{C}</div><div class=x3><h3>More</h3>{MENU}"
    "</div><div class=x4>&copy; Somebody</div>": f"Title {A} {B} {C}",
    f"<table><tr><td>{MENU}<td><h1>Title</h1>{A}<br><br>{B}<br><br>{C}</table>": f"Title {A} {B} {C}",
    f"<div class=cookiebar><p>{NOISE}</div><div class='commentary has-comments'><header><h2>Title</h2></header><p>{A}"
    f"<div class=adslot>{NOISE}</div><p>{B}</div><ol class=commentlist><li><p>{NOISE}</ol>": f"Title {A} {B}",
    f"<p>{A}</p>": A,
    "Just some text.": "Just some text.",
    f"<nav>{MENU}</nav><footer>{NOISE}</footer>": "",
    f"<article>{f'<p>{A}</p>' * 6000}</article>": " ".join([A] * 6000),
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def extractor(spark):
    source_df = create_literal_df(
        spark, [(f"<p>{generate_prose(RNG, 60)}",), (None,)], "html string"
    )
    return fit_extractor(generate_synthetic_pages(source_df))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            '<title>t</title><script>var a = "</p><p>";</script>a<!-- <p>b --><style>p {}</style>c',
            "ac",
        ),
        ("a<p>b<p>c</p>d<hr>e</p>f", "a b c d e f"),
        ("<b>a<p>b</b>c</p>", "a bc"),
        ("a<span class=text>b</span> <span class=text>c</span>d", "ab cd"),
        (
            "<div hidden>a<p>b</div><select><option>c</select><i style='display: none'>d</i><svg/>e",
            "e",
        ),
        (
            "1 < 2 &lt;b&gt; &amp;amp; &am &#x1F642;&nbsp;x<a href='unclosed",
            "1 < 2 <b> &amp; &am 🙂 x",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<!--" * 20_000, "deep"),
        ("&#" + "1" * 5000 + ";", "�"),
    ],
    ids=range(8),
)
def test_extracts_visible_text(html, text):
    forest = DomForest.parse([html])
    assert get_selected_text(forest, forest.depths > 0) == [text]


def test_decode_finds_highest_scoring_consistent_selection():
    forest = DomForest.parse(["<div><p>a<p>b</div><div>c<ul><li>d</ul></div>"])
    selections = [
        np.array([True, *rest])
        for rest in product((False, True), repeat=len(forest.parents) - 1)
    ]
    consistent_selections = [
        mask for mask in selections if mask[forest.parents][mask].all()
    ]
    for log_odds in np.random.default_rng(0).normal(size=(50, len(forest.parents))):
        assert (
            decode(forest, log_odds)
            == max(consistent_selections, key=log_odds.__matmul__)
        ).all()


def test_extracts_main_text_from_handwritten_pages(spark, extractor):
    rows = [*enumerate(PAGES), (0, next(iter(PAGES)))]
    pages = with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, html string")
    )
    assert_rows_equal(
        pages.select("page_id", extractor.main_text()),
        [(page_id, PAGES[html]) for page_id, html in rows],
    )
    assert pages.limit(0).select(extractor.main_text()).isEmpty()


def test_generalizes_to_unseen_layouts(extractor):
    pages = [
        Layout(generate_prose(RNG, 40).split(), seed).page()
        for seed in range(10**6, 10**6 + 300)
    ]
    forest = DomForest.parse(pages)
    exact_matches = np.equal(
        extractor.extract(pages), get_selected_text(forest, forest.marked > 0)
    )
    assert exact_matches.mean() >= 0.85


def test_handles_malformed_html(extractor):
    tags = "a b p li ul td tr table div h1 h2 select svg span form br".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad>", "<{} hidden>", "x ")
    ]
    pages = [
        "".join(RNG.choices([*fragments, "<", ">", "&", "'", "<!", "</"], k=60))
        for _ in range(1000)
    ]
    assert extractor.extract(pages)[:50] == [
        extractor.extract([page])[0] for page in pages[:50]
    ]
