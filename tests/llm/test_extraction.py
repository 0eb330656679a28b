import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table
from wattledger.llm.extraction import extract_main_text, main_text

# Synthetic page content.
LONG_PARAGRAPH = " ".join(
    [
        "The mill by the river was in use for a century, and it is still the pride of the town."
    ]
    * 3
)
MEDIUM_PARAGRAPH = "It was one of the first in the valley to be built of stone, as far as we know today."
KEYWORDS = "mill river stone flour wheel valley history tours tickets opening hours parking directions"
BOILERPLATE_HTML = f"""<header><p>{LONG_PARAGRAPH}</p></header><div class="cookie-notice">{LONG_PARAGRAPH}</div><aside>{LONG_PARAGRAPH}</aside>
    <div id="readerComments"><article><p>{LONG_PARAGRAPH}</article></div><form><label>{LONG_PARAGRAPH}</label></form>
    <script>let end = "</p>{LONG_PARAGRAPH}";</script><!-- {LONG_PARAGRAPH} --><p style="display: none">{LONG_PARAGRAPH}</p><footer>{LONG_PARAGRAPH}</footer>"""
FINNISH_PARAGRAPH = " ".join(
    ["Joen rannalla seisova mylly oli käytössä sata vuotta."] * 5
)
SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            f"<p>{LONG_PARAGRAPH}<p>Short.<p>{LONG_PARAGRAPH}<p>Short again.",
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        (
            f"<p>{LONG_PARAGRAPH}<p>{KEYWORDS}<p>{LONG_PARAGRAPH}<p>{KEYWORDS}",
            [LONG_PARAGRAPH, KEYWORDS, LONG_PARAGRAPH],
        ),
        (
            f"<p>{LONG_PARAGRAPH}<p>{KEYWORDS * 3}<p>Short.<p>{LONG_PARAGRAPH}",
            [LONG_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            "<form><main><p>A page inside a form</main><p>Search</form>",
            ["A page inside a form"],
        ),
        (
            f"<p>{MEDIUM_PARAGRAPH}<p><a href=x>Home</a><h2>Mills</h2><p>{MEDIUM_PARAGRAPH}<p>{LONG_PARAGRAPH}",
            ["Mills", MEDIUM_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (f"<p><a href=x>{LONG_PARAGRAPH}</a> and more", []),
        (
            f"{BOILERPLATE_HTML}<div class='page has-sidebar'><p>{LONG_PARAGRAPH}</div>{BOILERPLATE_HTML}",
            [LONG_PARAGRAPH],
        ),
        (
            f"<p>{LONG_PARAGRAPH}</p><article><header><h1>Mills</h1></header><div class=ad>Buy</div>A</article>",
            ["Mills", "A"],
        ),
        (f"<article>A teaser</article><p>{LONG_PARAGRAPH}", [LONG_PARAGRAPH]),
        ("<main><p><b>fl</b>our &amp;lt;\n &#233;", ["flour &lt; é"]),
        ("<main>a<br>b<br> <br>c<ul><li>d<li>e</ul>", ["a b", "c", "d", "e"]),
        ("<article><p>1 < 2 <![odd]>&copy</p></div>cut <a hre", ["1 < 2 ©", "cut"]),
    ],
)
def test_classifies_blocks_by_features_and_context(html, blocks):
    assert main_text(html) == "\n".join(blocks)


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='content-sidebar-wrap'><h1>{title}</h1><p>{text}</p><div class=sidebar>{junk}</div></div>",
        "<article class='post comments-open'><h1>{title}</h1><p>{text}</p><div id=comments>{junk}</div></article>",
        "<form><nav>{junk}</nav><article><h1>{title}</h1>{text}</article><p>Search</form>",
        "<div class=header><h1>Site</h1>{junk}</div><div class=story><h1>{title}</h1>{text}</div>",
        "<div id=content><p>Sale</p><div class=post><div class=post-header><h1>{title}</h1></div>{text}</div></div>",
        "<p>Sale</p><h1>{title}</h1><div class=entry-content>{text}</div><p>Imprint",
        "<main><p>{junk}</p><article><h1>{title}</h1>{text}</article><article><h2>Next</h2>{junk}</article></main>",
        "<main><h1>{title}</h1>{text}<h2>Related posts</h2>{junk}<h2>3 Comments</h2><h3>Ann</h3><p>{junk}",
        "<table><tr><td class=menu>{junk}<td class=main><h1>{title}</h1>{text}<h3>Kommentare (1)</h3>{junk}</table>",
    ],
)
@pytest.mark.parametrize(
    "text",
    [LONG_PARAGRAPH, MEDIUM_PARAGRAPH, FINNISH_PARAGRAPH],
    ids=["long", "medium", "finnish"],
)
def test_extracts_article_across_layouts(layout, text):
    assert (
        main_text(
            BOILERPLATE_HTML
            + layout.format(title="Mills", text=text, junk=f"Junk. {LONG_PARAGRAPH}")
        )
        == f"Mills\n{text}"
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            f"<p>Koti<h1>Mylly</h1><p>{FINNISH_PARAGRAPH}<p>Niin.<p>{FINNISH_PARAGRAPH}<p>Haku",
            ["Mylly", FINNISH_PARAGRAPH, "Niin.", FINNISH_PARAGRAPH],
        ),
        (
            "<article><h2>Comments</h2>Use #.<h2>Loops</h2>Use for.",
            ["Comments", "Use #.", "Loops", "Use for."],
        ),
        (
            f"<header><h1>Site</h1><p>{LONG_PARAGRAPH}</p></header><article></article>",
            [],
        ),
        (f"<div class=post>A teaser</div><p>{LONG_PARAGRAPH}", [LONG_PARAGRAPH]),
        (
            f"<div class=post-title><h1>Mills</h1></div><p>{LONG_PARAGRAPH}",
            ["Mills", LONG_PARAGRAPH],
        ),
        (
            f"<div class=post-title><h1>Mills</h1>By Ann</div><p>{LONG_PARAGRAPH}",
            ["Mills", LONG_PARAGRAPH],
        ),
    ],
)
def test_weak_signals_cause_no_false_negatives_or_positives(html, blocks):
    assert main_text(html) == "\n".join(blocks)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!&#;[-\"' \0x",
                "<p>",
                "<article>",
                "<script>",
                "<![",
                "&#99999999999;",
            ]
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_extracts_every_row_without_truncation(spark):
    large_html = "<div>" * 5000 + f"<p>{LONG_PARAGRAPH}</p>" * 3000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", large_html),
        (3, "u", "<main>😀</main>"),
        (3, "u", "<main>😀</main>"),
    ]
    pages_df = extract_main_text(
        table(spark, rows, SCHEMA, clash="text n_chars")
    ).orderBy("page_id")

    full_text = "\n".join([LONG_PARAGRAPH] * 3000)
    expected = [
        (None, "u", full_text, len(full_text)),
        (1, None, "", 0),
        (2, "u", "", 0),
        *[(3, "u", "😀", 1)] * 2,
    ]
    assert list(map(tuple, pages_df.collect())) == expected
    assert extract_main_text(table(spark, [], SCHEMA)).count() == 0
