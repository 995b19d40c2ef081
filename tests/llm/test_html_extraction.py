"""Test article extraction on synthetic sites with known article text."""

import random

import pytest

from tallyglot.llm.article import extract_article_text, parse_page_slots
from tallyglot.llm.html_extraction import extract_articles, induce_wrappers
from tallyglot.llm.tables import SCHEMAS
from tallyglot.llm.wrappers import MAX_CHILDREN, merge_wrapper, align_trees
from tallyglot.runtime.session import create_local_df
from tests.llm.support import generate_random_words, with_conflicting_columns
from tests.support.frames import collect_sorted_rows

LEGAL_TEXT = "These terms apply to every visitor of this site. " * 12
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/about>About us</a></ul>"
LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>"
        "<p>{byline}</p></header>{first}<div class='ad-slot'>{fresh}</div>{rest}"
        "<form><label>Mail <input></label></form><footer>{fresh}</footer>"
        "<section id=comments>{comments}</section></article></main><aside><p>{fresh}</aside>"
    ),
    "meaningless names": (
        "<div class=qa>{menu}</div><div class=qb><p>{legal}</p></div><div class=qc>"
        "<div class=qd><h1>{title}</h1>{first}<div class=qe>{advert}</div>{rest}"
        "<p class=qf>Thank you for reading.</p></div><div class=qg>{comments}</div>"
        "<div class=qh>{teasers}</div></div>"
    ),
    "no names": (
        "<div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div><div>{teasers}</div></div>"
        "<div><p>{legal}</p></div>"
    ),
    "headline apart": (
        "<form><div class='page has-sidebar'><div class=qa><h1>{title}</h1><div class=qb>{first}"
        "{rest}</div><div>{comments}</div></div><div class=sidebar><p>{fresh}</div></div></form>"
    ),
    "sections": (
        "<nav>{menu}</nav><div><h1>{title}</h1><section>{first}</section><section>{rest}</section>"
        "<div>{comments}</div></div><div>{legal}</div>"
    ),
    "table": (
        "<table><tr><td class=qa>{menu}<td class=qb><h1>{title}</h1>{first}{rest}"
        "<tr><td class=qc>{legal}</table>"
    ),
}


def page(rng, layout):
    def generate_sentence(length=30):
        return " ".join(generate_random_words(rng, rng.randrange(length // 2, length)))

    title = generate_sentence(8)
    paragraphs = [generate_sentence(60) for _ in range(rng.randrange(3, 8))]
    comment_template = "<div class=qx><div class=qy>{}</div><p>{}</p></div>"
    comments = [
        comment_template.format(generate_sentence(4), generate_sentence(70))
        for _ in range(rng.randrange(9))
    ]
    body = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        comments="".join(comments),
        teasers="".join(
            f"<div><a href=x>{generate_sentence()}</a></div>" for _ in range(9)
        ),
        advert=rng.choice(["Buy boots now", "Fly south this winter"]),
        byline=generate_sentence(4),
        fresh=generate_sentence(),
        menu=MENU_HTML,
        legal=LEGAL_TEXT,
    )
    notice = rng.choice(["", "<div class=qz><p>We count visits.</p></div>"])
    return f"<html><title>{title}</title><body>{notice}{body}", "\n\n".join(
        [title, *paragraphs]
    )


def learn_wrapper_from_html(html_pages):
    wrapper = parse_page_slots(html_pages[0])
    for html in html_pages[1:]:
        merge_wrapper(wrapper, parse_page_slots(html))
    return wrapper


@pytest.mark.parametrize(
    "layouts", [*([name] for name in LAYOUTS), list(LAYOUTS)], ids="+".join
)
def test_wrapper_separates_articles_from_boilerplate(layouts):
    rng = random.Random(21)
    pages = [page(rng, layout) for layout in layouts * 12]
    wrapper = learn_wrapper_from_html([html for html, _ in pages])
    assert [extract_article_text(html, wrapper) for html, _ in pages] == [
        text for _, text in pages
    ]


def test_unmarked_boilerplate_is_kept_without_wrapper():
    html, text = page(random.Random(22), "meaningless names")
    assert (
        "Thank you for reading." in extract_article_text(html)
        and "Thank you" not in text
    )


def test_duplicates_and_near_duplicates_are_not_treated_as_boilerplate():
    html, text = page(random.Random(23), "semantic")
    variants = [html.replace("</p><form>", f" edit{i}</p><form>") for i in range(10)]
    assert extract_article_text(html, learn_wrapper_from_html([html] * 10)) == text
    assert (
        extract_article_text(html, learn_wrapper_from_html([html, *variants])) == text
    )


def test_tree_alignment_preserves_order_and_skips_optional_nodes():
    left = parse_page_slots("<nav>a</nav><div class=x><p>b</p></div><footer>c</footer>")
    right = parse_page_slots(
        "<footer>c</footer><div class=y>d</div><div class=x><p>e</p><p>f</p></div>"
    )
    weight, pairs = align_trees(left, right)
    assert weight == 3
    matched = [(left_node.tag, right_node.instances) for left_node, right_node in pairs]
    assert matched == [("body", 1), ("div", 1), ("p", 2)]


def test_wrapper_size_is_bounded_when_all_pages_differ():
    names = [a + b for a in "bcdfghjklm" for b in "bcdfghjklmnpqrs"]
    html_pages = [f"<div class={name}>text of {name}</div>" for name in names]
    wrapper = learn_wrapper_from_html(html_pages)
    assert len(wrapper.children) <= MAX_CHILDREN
    assert [extract_article_text(html, wrapper) for html in html_pages] == [
        f"text of {name}" for name in names
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;amp; &#233;&#x1F600;&nbsp;\n b<br>c", ["a &amp; é😀 b c"]),
        (
            "<P>un<B>clo</B>sed<p><b>bold<br><p>next</i></div>",
            ["unclosed", "bold", "next"],
        ),
        ('<script>x="</p><p>"</script><style>p{}</style><!-- <p>no -->a', ["a"]),
        ('<p title="a>b">1 < 2', ["1 < 2"]),
        (
            "<p>a<span hidden>b</span><p style='display: none'>c<p>d<button>e</button>",
            ["a", "d"],
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<blockquote><p>e</blockquote><p>a<p>a",
            list("abcdeaa"),
        ),
        (
            "<div><p>a<table><tr><td>b<td><p>a long block</table>",
            ["a", "b", "a long block"],
        ),
        ("<nav><a>menu</a></nav><article></article><footer>legal</footer>", []),
        pytest.param("<div>" * 5000 + "deep" + "<b>" * 5000, ["deep"], id="deep"),
        ("<div class='post has-comments'><h1>a</h1>b<br> <br>c</div>", list("abc")),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless numbers"
        ),
        ("no markup at all", ["no markup at all"]),
    ],
)
def test_handles_malformed_and_edge_case_html(html, blocks):
    assert extract_article_text(html) == "\n\n".join(blocks)


def test_handles_multiple_hosts_and_edge_case_rows(shuffling_spark):
    rng = random.Random(24)
    hosts = [
        (f"https://Host{i}.example:80", name) for i, name in enumerate(LAYOUTS)
    ] * 10
    pages = [
        (f"{host}/{i}", *page(rng, layout)) for i, (host, layout) in enumerate(hosts)
    ]
    pages += [
        (url, *page(rng, "semantic")) for url in (None, "no url", "//lone.example")
    ]
    long_page = (
        "http://long.example",
        "<p>same" * 100_000,
        "\n\n".join(["same"] * 100_000),
    )
    pages += [(pages[0][0], None, ""), (pages[0][0], "", ""), long_page]
    rows = [
        (None, *pages[1]),
        (0, *pages[0]),
        *((page_id, *row) for page_id, row in enumerate(pages)),
    ]

    df = create_local_df(shuffling_spark, SCHEMAS["pages"], [row[:3] for row in rows])
    df = with_conflicting_columns(df.coalesce(3))
    assert induce_wrappers(df).count() == len(LAYOUTS) + 2
    assert collect_sorted_rows(extract_articles(df)) == [
        (page_id, url, text) for page_id, url, _, text in rows
    ]
    assert extract_articles(df.limit(0)).isEmpty()


@pytest.mark.parametrize("partitions", [1, 5])
def test_rotating_ad_slot_is_treated_as_boilerplate(spark, partitions):
    rng, rows, expected = random.Random(25), [], []
    for page_id, ad_text in enumerate(
        [" ".join(generate_random_words(rng, 8)) for _ in range(1100)] * 2
    ):
        url = f"//big.example/{page_id}"
        blocks = [" ".join(generate_random_words(rng, size)) for size in (5, 40, 40)]
        html = "<div class=qd><h1>{}</h1><p>{}</p><div class=qe>{advert}</div><p>{}</p></div>"
        rows.append((page_id, url, html.format(*blocks, advert=ad_text)))
        expected.append((page_id, url, "\n\n".join(blocks)))
    df = create_local_df(spark, SCHEMAS["pages"], rows).repartition(partitions)
    assert collect_sorted_rows(extract_articles(df)) == expected
