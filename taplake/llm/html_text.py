"""Main-text extraction by composite text density (Sun, Song and Liao, 2011).

Each node's density is its characters per tag, weighted up for plain text and down for links. The
node with the largest sum of child densities is the core content node. The minimum density on its
path from the body is the threshold for including other parts of the page.

Comments and ads can be as dense as article text, so markup is also used as a signal. Elements marked
up as menus, footers or hidden are dropped. Elements flagged only by class or id are excluded from
their parent's statistics and kept only if they are a dense part of the article.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from taplake.llm.batches import Rows, map_rows
from taplake.llm.tables import deduplicate_by_key

# HTML elements grouped by parsing and layout behavior.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption address caption summary".split()
)
_CONTAINER_TAGS = set(
    "article main section div table tr td th tbody thead tfoot details center fieldset hgroup".split()
)
_BLOCK_TAGS = (
    _TEXT_BLOCK_TAGS
    | _CONTAINER_TAGS
    | set("nav header footer aside form menu dialog hr br".split())
)
_LAYOUT_TAGS = set("div center fieldset ul ol dl section td".split())
_CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_CLOSED_IN_TABLE = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags, roles and class/id keywords that indicate non-article content.
_IGNORED_TAGS = set(
    "title script style noscript template svg iframe object canvas select textarea button".split()
)
_BOILERPLATE_TAGS = set("nav footer aside menu dialog".split())
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search dialog alertdialog menu menubar".split()
)
_AD_AND_COMMENT_WORDS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo comment comments replies".split()
)
_BOILERPLATE_WORDS = _AD_AND_COMMENT_WORDS | set(
    "banner nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent "
    "notice popup modal newsletter subscribe share social related".split()
)
# Neutral words in a class or id. Any unrecognized word, as in 'social-life', makes the name ambiguous.
_LAYOUT_WORDS = set(
    "area articles bar block body bottom box button buttons container content form icons inline inner item left "
    "links list main page panel posts primary reader right section signup site slot stories text thread top unit "
    "user widget wrap wrapper".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Words that mark a name as a modifier rather than the element's role, as in 'has-comments'.
_MODIFIER_WORDS = {"has", "with", "without", "no", "tag", "category"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{8,})")


class Node:
    """An HTML element. Nodes are stored in document order, so a subtree is nodes[index:end]."""

    def __init__(self, tag: str, parent: "Node | None", index: int):
        self.tag = tag
        self.parent = parent
        self.index = index
        self.end = index + 1
        self.block = self if tag in _BLOCK_TAGS or parent is None else parent.block
        self.table_part = (
            self
            if tag in ("table", *_CLOSED_IN_TABLE) or parent is None
            else parent.table_part
        )
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.in_section = tag in ("article", "main", "section") or (
            parent is not None and parent.in_section
        )
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.dropped = self.named = self.vague = self.foreign = self.aside = False
        self.chars = self.link_chars = self.tags = self.links = 0
        self.density = self.density_sum = 0.0

    def ancestry(self) -> Iterator["Node"]:
        node = self
        while node is not None:
            yield node
            node = node.parent

    def holds(self, other: "Node") -> bool:
        return self.index <= other.index < self.end

    @property
    def is_container(self) -> bool:
        return self.parent is None or (
            self.block is self and self.tag not in _TEXT_BLOCK_TAGS
        )


class Page(HTMLParser):
    """Lenient HTML parser that collects the body's `nodes` and its text `runs` as (node, block number, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", None, 0)]
        self.runs: list[tuple[Node, int, str]] = []
        self._open = [self.nodes[0]]
        self._open_tags = Counter()
        self._blocks = 0
        # HTMLParser can raise on oversized character references and "<![". Browsers read them as U+FFFD and a comment.
        html = _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
        )
        self.feed(html.replace("<![", "<!-["))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._blocks += 1
            open_block_tag = self._open[-1].block.tag
            if tag != "br" and (
                open_block_tag == "p"
                or open_block_tag in _CLOSED_BY_SIBLING.get(tag, ())
            ):
                self.handle_endtag(open_block_tag)
            while self._open[-1].table_part.tag in _CLOSED_IN_TABLE.get(tag, ()):
                self.handle_endtag(self._open[-1].table_part.tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            node = Node(tag, self._open[-1], len(self.nodes))
            self._judge(node, {name: value or "" for name, value in attrs})
            self.nodes.append(node)
            self._open.append(node)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._blocks += tag in _BLOCK_TAGS
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        self.runs.append((self._open[-1], self._blocks, data))

    def _judge(self, node: Node, attrs: dict[str, str]) -> None:
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        is_page_header = node.tag == "header" and not node.in_section
        is_boilerplate = (
            node.tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES
        )
        node.dropped = (
            node.parent.dropped
            or node.tag in _IGNORED_TAGS
            or is_hidden
            or is_page_header
            or is_boilerplate
        )
        names = attrs.get("class", "").split()
        # Section and heading ids are usually anchors generated from the title.
        if node.tag not in ("section", *_HEADING_TAGS) or attrs.get("id") == "comments":
            names += attrs.get("id", "").split()
        if node.tag == "form":
            node.named = node.foreign = True
        elif names and (node.block is node or node.block.is_container):
            _classify_node_names(node, names)


def _classify_node_names(node: Node, names: list[str]) -> None:
    """Flag a node by class and id: boilerplate (`named`), ambiguous (`vague`) or a clear ad or comment (`foreign`)."""
    word_sets = [
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) - _LAYOUT_WORDS
        for name in names
    ]
    if not any(words and words <= _ARTICLE_WORDS for words in word_sets):
        matches = [
            words
            for words in word_sets
            if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS
        ]
        strong_matches = [
            words for words in matches if words <= _BOILERPLATE_WORDS | _ARTICLE_WORDS
        ]
        node.named, node.vague = bool(matches), not strong_matches
        node.foreign = any(words & _AD_AND_COMMENT_WORDS for words in strong_matches)


def _exclude_boilerplate_nodes(page: Page) -> None:
    """Mark subtrees flagged as boilerplate by name as `aside`.

    Ancestors of the headline or main element are exempt. Ambiguous names are ignored if no prose would remain.
    """
    landmarks = [
        node
        for node in page.nodes
        if node.tag in ("main", "h1", "article") and not node.dropped
    ]
    best_landmark = max(
        landmarks,
        key=lambda node: (node.tag != "article", node.in_article),
        default=page.nodes[0],
    )
    for ancestor in best_landmark.ancestry():
        ancestor.named = False
    for use_ambiguous_names in (True, False):
        for node in page.nodes[1:]:
            node.named &= use_ambiguous_names or not node.vague
            node.aside = node.named or node.parent.aside
        remaining = (
            node
            for node, _, text in page.runs
            if not (node.dropped or node.aside or text.isspace())
        )
        if any(
            not node.in_link and node.block.tag not in _HEADING_TAGS
            for node in remaining
        ):
            return


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalized by link content. Zero denominators are treated as one.

    The log base is clamped to at least e. A base near 1 would score a few unlinked words above any article.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = log(
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars + e
    )
    return (
        chars
        / tags
        * log(chars / max(link_chars, 1) * tags / max(links, 1))
        / log(max(base, e))
    )


def _compute_densities(page: Page) -> None:
    for node, _, text in page.runs:
        if not node.dropped:
            chars = len(text.strip())
            node.chars += chars
            node.link_chars += chars * node.in_link
    descendants = [node for node in reversed(page.nodes[1:]) if not node.dropped]
    for node in descendants:
        parent = node.parent
        parent.end = max(parent.end, node.end)
        if not node.named:
            parent.chars, parent.link_chars = (
                parent.chars + node.chars,
                parent.link_chars + node.link_chars,
            )
            parent.tags, parent.links = (
                parent.tags + node.tags + 1,
                parent.links + node.links + (node.tag == "a"),
            )
    body = page.nodes[0]
    link_ratio = body.link_chars / max(body.chars, 1)
    for node in [*descendants, body]:
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.links, link_ratio
        )
        # Treat text directly inside a container as its own paragraph.
        if node.is_container and not node.tags:
            node.density_sum = node.density
        if node.parent is not None and not node.named:
            node.parent.density_sum += node.density


def _find_dense_subtrees(nodes: list[Node]) -> tuple[Node, float, set[Node]]:
    """Return the core node, the density threshold, and the maximum-sum subtree of each node reachable at it."""
    candidates = [node for node in nodes[1:] if node.chars and not node.aside]
    densest = list(nodes)
    for node in reversed(candidates):
        node_best = densest[node.index]
        parent_best = densest[node.parent.index]
        if node_best.density_sum >= parent_best.density_sum:
            densest[node.parent.index] = node_best

    def find_densest_container(node: Node) -> Node:
        return next(
            ancestor
            for ancestor in densest[node.index].ancestry()
            if ancestor.is_container
        )

    core = find_densest_container(nodes[0])
    threshold = min(node.density for node in core.ancestry())
    subtrees, reachable = {core}, {nodes[0]}
    for node in candidates:
        if node.parent in reachable and node.density >= threshold:
            reachable.add(node)
            subtrees.add(find_densest_container(node) if node.is_container else node)
    return core, threshold, subtrees


def _find_short_article_nodes(nodes: list[Node], core: Node) -> tuple[Node, set[Node]]:
    """Return the article enclosing the core node and its content nodes that are too short to meet a threshold.

    These are the headline and the text blocks and sections alongside the core. An unlabeled container
    is ambiguous, so it is included only if it is inside an article element and has no links.
    """
    path = list(core.ancestry())
    headlines = [
        node
        for node in nodes[: core.end]
        if node.tag == "h1" and not node.dropped and not node.aside
    ][-1:]
    with_headline = [node for node in path[:-1] if all(map(node.holds, headlines))]
    article_elements = [node for node in path if node.tag == "article"]
    article = min(
        [core, *with_headline[:1], *article_elements[:1]], key=lambda node: node.index
    )

    def is_article_content(node: Node) -> bool:
        return node.tag in (*_TEXT_BLOCK_TAGS, "section", "header", "hgroup") or (
            node.parent.in_article and not node.links
        )

    core_path = set(path[: path.index(article) + 1])
    adjacent_nodes = (
        node
        for node in nodes[article.index : article.end]
        if node.parent in core_path and node not in core_path
    )
    intro_nodes = (
        node
        for headline in headlines
        for node in nodes[headline.end : core.index]
        if node.parent is headline.parent
    )
    return article, {
        *headlines,
        *filter(is_article_content, adjacent_nodes),
        *(node for node in intro_nodes if node.tag in _TEXT_BLOCK_TAGS),
    }


def _is_menu_like(node: Node, nodes: list[Node]) -> bool:
    """Check whether a container is mostly links, or is a short line with several links outside an article element."""
    if node.tag not in _LAYOUT_TAGS or node.links < (
        3 if node.in_article or node.tag == "td" else 1
    ):
        return False
    if 2 * node.link_chars > node.chars:
        return True
    all_inline = all(nodes[i].block is node for i in range(node.index, node.end))
    return (
        all_inline
        and not node.in_article
        and node.links > 1
        and 4 * node.link_chars > node.chars
    )


def _select_content_nodes(nodes: list[Node]) -> set[Node]:
    """Select nodes in the content subtrees, excluding boilerplate and menu-like containers below the threshold."""
    core, threshold, dense_nodes = _find_dense_subtrees(nodes)
    article, short_nodes = _find_short_article_nodes(nodes, core)
    selected, excluded = set(), set()
    for node in nodes:
        is_dense = node.density >= threshold
        contains_core = node.holds(core)
        in_main_article = article.parent is not None and article.holds(node)
        is_exempt = (
            node.named
            and in_main_article
            and (node.vague or is_dense and not node.foreign)
        )
        is_menu = not is_dense and _is_menu_like(node, nodes)
        if (
            node.dropped
            or node.parent in excluded
            or (not contains_core and (is_menu or node.named and not is_exempt))
        ):
            excluded.add(node)
        elif (
            (is_exempt and is_dense)
            or node in dense_nodes
            or node in short_nodes
            or node.parent in selected
        ):
            selected.add(node)
    return selected


def parse_page_with_densities(html: str) -> Page:
    """Parse a page and compute each node's `density` and the `density_sum` of its children."""
    page = Page(html)
    _exclude_boilerplate_nodes(page)
    _compute_densities(page)
    return page


def main_text(html: str) -> str:
    """Return a page's article text, one block per line in document order, with whitespace collapsed."""
    page = parse_page_with_densities(html)
    content_nodes = _select_content_nodes(page.nodes)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.runs:
        if node in content_nodes:
            blocks.setdefault(block, []).append(text)
    return "\n".join(
        filter(None, (" ".join("".join(texts).split()) for texts in blocks.values()))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from `pages` (page_id, url, html), returning `page_id`, `url` and `text`.

    Character references are decoded, and malformed markup of any length or depth is tolerated. Null,
    empty or boilerplate-only pages yield empty text, and null urls are preserved. Ties in density sum
    go to the subtree that ends first. Rows with a null id are dropped, duplicate ids keep the maximum
    html value, and no other columns are read. Empty input returns no rows.
    """

    def extract_text(rows: Rows) -> Rows:
        return ((page_id, url, main_text(html or "")) for page_id, url, html in rows)

    deduplicated = deduplicate_by_key(
        pages.select(col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    return map_rows(deduplicated, extract_text, "page_id long, url string, text string")
