import html
import random
import re
from math import e, log
from xml.etree.ElementTree import Element, SubElement, tostring

import pytest

from taplake.llm.html_text import (
    extract_main_text,
    main_text,
    parse_page_with_densities,
)
from taplake.llm.queries import page_texts
from tests.llm.corpus import index_by_id, prose, read_rows, table

ONE = prose(1, 60)
TWO = prose(2, 80)
OTHER = prose(3, 200)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(12))

PAGES = {
    "unnamed boxes": (
        f"<div><ul>{LINKS}</ul></div><div><h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}</div>"
        "<div><a>Terms</a> <a>Help</a></div>",
        f"Title\n{ONE}\nShort.\n{TWO}",
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{ONE}<br>{TWO}<tr><td><a>Up</a></table>",
        f"{ONE}\n{TWO}",
    ),
    "text in two boxes": (
        f"<div><p>{ONE}<p>{ONE}</div><div><ul>{LINKS}</ul></div><div><p>{TWO}</div>",
        f"{ONE}\n{ONE}\n{TWO}",
    ),
    "longer furniture": (
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{ONE}</p><form>Mail</form>"
        f"<div class='adSlot'>Buy</div></article><section id='comments'><article>{OTHER}</article></section>"
        f"<aside>{OTHER}</aside><div role='dialog'>{OTHER}</div><p hidden>{OTHER}</p><footer>{OTHER}</footer>",
        f"Title\n{ONE}",
    ),
    "headline in a sidebar": (
        f"<div class='sidebar'><h1>Site</h1><p>{OTHER}</div><article><h1>Title</h1><p>{ONE}</article>",
        f"Title\n{ONE}",
    ),
    "wrapped in a form": (
        f"<form><div class='with-sidebar'><h1>Title</h1><p>{ONE}</div></form>",
        f"Title\n{ONE}",
    ),
    "markup and references": (
        "<title>No</title><script>var p = '</p>';</script><style>p {}</style><!-- no --><![odd[ no ]]>"
        "<p> Fish &amp;\n\t<b>chi</b>ps &lt;b&gt; &#233;&eacute; <a href=x>here</a> </p></div></b><p>&amp;amp;",
        "Fish & chips <b> éé here\n&amp;",
    ),
    "lists and quotes": (
        f"<main><h2>Part</h2><ul><li>One<li>Two <a>link</a></ul><blockquote><p>{ONE}</blockquote>"
        f"<ul>{LINKS}</ul></main>",
        f"Part\nOne\nTwo link\n{ONE}",
    ),
    "a body that has comments": (
        f"<article><h1>T</h1><div class='entry-content has-comments'><p>{ONE}<p>{TWO}</div></article>",
        f"T\n{ONE}\n{TWO}",
    ),
    "a tagged post": (
        f"<main><h1>T</h1><article class='post tag-social'><p>{ONE}<p>{TWO}</article></main>",
        f"T\n{ONE}\n{TWO}",
    ),
    "a dense body under the name of furniture": (
        f"<div><h1>T</h1><div class='social'><p>{ONE}<p>{TWO}</div></div><div class='social'>{OTHER}</div>",
        f"T\n{ONE}\n{TWO}",
    ),
    "sections named after their titles": (
        f"<article><p>{ONE}<p>{TWO}<section id='related-work'><h2>Related work</h2><p>None.</section>"
        "<h2 id='social-life'>Social life</h2><section id='cookies'><h2>Cookies</h2><p>Bake.</section></article>",
        f"{ONE}\n{TWO}\nRelated work\nNone.\nSocial life\nCookies\nBake.",
    ),
    "a paragraph of two links": (
        f"<article><p>{ONE}<p><a>First source</a> <a>second source</a><p>{TWO}</article>",
        f"{ONE}\nFirst source second source\n{TWO}",
    ),
    "headline in the header of main": (
        f"<header>Site</header><main><header><h1>T</h1></header><div><p>{ONE}<p>{TWO}</div></main>",
        f"T\n{ONE}\n{TWO}",
    ),
    "unnamed boxes in main": (
        f"<main><div><span>Buy</span> <a>now</a></div><div><h1>T</h1><p>{ONE}<p>{TWO}</div>"
        "<div><span>© 2026</span> <a>Terms</a></div><div>Imprint</div></main>",
        f"T\n{ONE}\n{TWO}",
    ),
    "short sections beside a long one": (
        f"<div><h1>T</h1><p>Lead.</p><section><p>{ONE}<p>{TWO}<p>{OTHER}</section><section><p>End.</section></div>",
        f"T\nLead.\n{ONE}\n{TWO}\n{OTHER}\nEnd.",
    ),
    "furniture inside the article": (
        f"<article><h1>T</h1><p>{ONE}<div class='share-box'>Share</div><p>{TWO}<div class='ad'>{OTHER}</div>"
        f"<section class='post-comments'><p>{OTHER}<p>{OTHER}</section></article>",
        f"T\n{ONE}\n{TWO}",
    ),
    "vague names beside the article": (
        f"<div class='sidebar-blog'><p>{OTHER}</div><div><h1>T</h1><p>{ONE}</div>"
        f"<div class='js-comments-feed'><p>{OTHER}<p>{OTHER}</div>",
        f"T\n{ONE}",
    ),
    "a vague name on the only prose": (
        f"<h1>T</h1><div class='social-history'><p>{ONE}</div>",
        f"T\n{ONE}",
    ),
    "names inside a paragraph": (
        f"<p>{ONE}<pre>x <span class='comment'># one</span></pre>",
        f"{ONE}\nx # one",
    ),
    "a lead in the body": (
        f"<h1>T</h1><p>Lead.</p><div><p>{ONE}<p>{TWO}<div>© 2026 Olm <a>Terms</a> <a>Help</a></div></div><p>Imprint",
        f"T\nLead.\n{ONE}\n{TWO}",
    ),
    "oversized references": (
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};",
        "\ufffd A \ufffd",
    ),
    "plain text": ("just  words", "just words"),
    "only furniture": (f"<nav>{LINKS}</nav>", ""),
    "deep nesting": ("<div><span>" * 5_000 + ONE, ONE),
    "very long": ("<article>" + f"<p>{ONE}" * 3_000, "\n".join([ONE] * 3_000)),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def make_random_tree(seed):
    """Build a random DOM tree of nested divs whose paragraphs contain links and bold text."""
    rng, body = random.Random(seed), Element("body")
    containers = [body]
    for i in range(rng.randint(2, 25)):
        if i and rng.random() < 0.35:
            containers.append(SubElement(rng.choice(containers), "div"))
            continue
        paragraph = SubElement(rng.choice(containers[-3:]), "p")
        paragraph.text = prose(rng.random(), rng.choice([1, 3, 40, 90]))
        for tag in rng.choices("aab", k=rng.choice([0, 0, 1, 6])):
            SubElement(paragraph, tag).text = prose(rng.random(), rng.randint(1, 5))
    return body


def naive_density(node, body):
    def count_chars(element, tag=None):
        return sum(len(descendant.text or "") for descendant in element.iter(tag))

    n_chars = count_chars(node)
    n_link_chars = count_chars(node, "a")
    n_tags = len(node.findall(".//*")) or 1
    base = log(
        n_chars / (n_chars - n_link_chars or 1) * n_link_chars
        + count_chars(body, "a") / count_chars(body) * n_chars
        + e
    )
    return n_chars and n_chars / n_tags * log(
        n_chars / (n_link_chars or 1) * n_tags / (len(node.findall(".//a")) or 1),
        max(base, e),
    )


def naive_text(body):
    density = {node: naive_density(node, body) for node in body.iter()}
    parents = {child: node for node in body.iter() for child in node}

    def path_to_root(node):
        return [node, *path_to_root(parents[node])] if node in parents else [node]

    def walk_postorder(node):
        return [
            *(descendant for child in node for descendant in walk_postorder(child)),
            node,
        ]

    def find_densest_container(node):
        nodes_with_text = [
            descendant
            for descendant in walk_postorder(node)
            if any(descendant.itertext())
        ]
        densest = max(
            nodes_with_text,
            key=lambda candidate: round(sum(density[child] for child in candidate), 6),
        )
        return next(
            ancestor
            for ancestor in path_to_root(densest)
            if ancestor.tag in ("body", "div")
        )

    def is_menu(node):
        n_link_chars = sum(len(link.text) for link in node.iter("a"))
        return (
            node.tag == "div"
            and density[node] < threshold
            and 2 * n_link_chars > len("".join(node.itertext()))
        )

    threshold = min(
        density[node] for node in path_to_root(find_densest_container(body))
    )
    dense_nodes = [
        node
        for node in body.iter()
        if density[node] and min(map(density.get, path_to_root(node))) >= threshold
    ]
    content_nodes = {
        find_densest_container(node) if node.tag in ("body", "div") else node
        for node in dense_nodes
    }
    paragraphs = [
        node
        for node in body.iter("p")
        if content_nodes & {*path_to_root(node)}
        and not any(map(is_menu, path_to_root(node)))
    ]
    return "\n".join("".join(node.itertext()) for node in paragraphs)


def test_densities_and_text_match_naive_implementation_on_random_trees():
    for seed in range(500):
        body = make_random_tree(seed)
        page = tostring(body, "unicode", "html")
        densities = [node.density for node in parse_page_with_densities(page).nodes]
        assert densities == pytest.approx(
            [naive_density(node, body) for node in body.iter()]
        )
        assert main_text(page) == naive_text(body), seed


def test_returns_one_row_per_page_with_null_and_duplicate_input(spark):
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "v", "<p>a"),
        (3, "v", "<p>a"),
        (3, "w", None),
        (None, "x", "<p>b"),
    ]
    assert index_by_id(extract_main_text(table(spark, "pages", pages)), "page_id") == {
        1: {"url": None, "text": ""},
        2: {"url": "u", "text": ""},
        3: {"url": "v", "text": "a"},
    }


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    result = index_by_id(page_texts(spark, sample_dir), "page_id")
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert result[page["page_id"]] == {
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        assert main_text(page["html"].replace("article>", "div>")) == text
