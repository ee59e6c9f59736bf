"""Main text of web pages, by wrappers induced from pages of the same host."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import Staging

#: Elements that run on within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp "
                   "small span strike strong sub sup time tt u var wbr img br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article's text.
FURNITURE = frozenset("nav footer aside form script style noscript template title head button select option textarea "
                      "iframe svg canvas object dialog menu".split())
#: The article itself; what holds it is never dropped for its name.
MAIN = frozenset(("article", "main"))
#: Names in class, id or role that tell menus, adverts, notices, comments and the like.
ROLES = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion menu nav navbar "
                  "navigation breadcrumb breadcrumbs footer contentinfo sidebar complementary widget cookie cookies "
                  "consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login comment "
                  "comments disqus replies related recommended share sharing social search toolbar pagination pager".split())
#: These name page furniture only outside the article, whose own header holds its headline.
HEADERS = frozenset("header masthead banner topbar".split())
#: Of the above, what can hold more text than the article it belongs to.
LONG_ROLES = frozenset("comment comments disqus replies related recommended".split())
#: Words that can stand beside a role in one name, as in 'left-sidebar'; any other, as in 'no-sidebar', changes its meaning.
LAYOUT = frozenset("area article articles banner bar block body bottom box button buttons col column container content desktop "
                   "div entry footer form global google gpt group icons inline inner item items left level link links list main "
                   "mobile outer page panel post posts primary right row secondary section site slot stories sub thread top "
                   "unit user widgets wrap wrapper x".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Starting one of these ends an open element of the second set.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: Elements nested deeper become siblings, as in browsers.
MAX_DEPTH = 200
#: Children that are matched at once with as many of another page.
PIECE = 64
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def roles_in(names: str) -> frozenset[str]:
    """The roles that the names of an attribute state as a whole: 'sidebar' and 'left-sidebar', but not 'no-sidebar'."""
    found: set[str] = set()
    for name in names.split():
        words = {w.lower() for w in WORDS.findall(name)}
        if words <= ROLES | HEADERS | LAYOUT:
            found |= words & (ROLES | HEADERS)
    return frozenset(found)


class Node:
    """An element: its label, its child elements and the blocks of text that it holds itself.

    ``measure`` tells whether it is or holds the article or the page's headline, and how much text it holds;
    ``shape`` is equal for elements that nest the same tags, and ``nodes`` counts them.
    """

    __slots__ = ("tag", "names", "roles", "kids", "blocks", "has_main", "has_title", "size", "shape", "nodes")

    def __init__(self, tag: str, names: frozenset[str] = frozenset(), roles: frozenset[str] = frozenset()):
        self.tag, self.names, self.roles = tag, names, roles
        self.kids: list[Node] = []
        self.blocks: list[tuple[int, str]] = []
        self.has_main = self.has_title = False
        self.size = 0
        self.shape, self.nodes = 0, 1


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however badly its tags are closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.run: list[str] = []
        self.order = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.run).split()):
            self.open[-1].blocks.append((self.order, text))
            self.order += 1
        self.run = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.run.append(" ")
        if tag in ("html", "body"):
            return
        named = frozenset(w.lower() for k, v in attrs if k in ("class", "id", "role") and v for w in WORDS.findall(v))
        # A heading's id is a link target made of its words.
        roles = frozenset().union(*(roles_in(v) for k, v in attrs if v and (
            k in ("class", "role") or k == "id" and tag not in HEADINGS)))
        if tag in INLINE and not roles & ROLES and self.open[-1].tag not in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        ends = CLOSES.get(tag, {"p"} if tag not in INLINE else ())
        if self.open[-1].tag in ends or len(self.open) > MAX_DEPTH:
            self.open.pop()
        node = Node(tag, named, roles)
        self.open[-1].kids.append(node)
        self.open.append(node)

    def handle_endtag(self, tag):
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), 0)
        if at:
            self.end_block()
            del self.open[at:]
        elif tag not in INLINE:
            self.end_block()

    def handle_data(self, data):
        self.run.append(data)


def measure(node: Node, named: bool) -> int:
    """Fill in what ``node`` holds apart from furniture, and return how much of its text stands in articles.

    Comments and teasers can be articles too, so an article with such a name counts only if ``named``.
    """
    node.has_main = node.tag == "main" or node.tag in MAIN and (named or not node.roles & ROLES)
    node.has_title, node.size = node.tag == "h1", sum(len(text) for _, text in node.blocks)
    whole, in_main = node.has_main, 0
    for kid in node.kids:
        if kid.tag not in FURNITURE:
            in_main += measure(kid, named)
            node.has_main |= kid.has_main
            node.has_title |= kid.has_title
            node.size += kid.size
    return node.size if whole else in_main


def content_tree(html: str) -> Node:
    """The page's tree without furniture, with runs of like siblings merged into one repeated slot.

    An element goes for its name only if it neither is nor holds the article
    and does not hold most of the text; comments and links to other
    articles may hold most of it, unless the headline or all text is theirs.
    """
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_block()

    total = measure(builder.root, False)
    if not builder.root.has_main:
        total = measure(builder.root, True)
    if not builder.root.has_main:
        total = builder.root.size

    def keep(node: Node, inside: bool) -> bool:
        if node.tag in FURNITURE or (node.tag == "header" and not inside and not node.has_main):
            return False
        roles = node.roles - HEADERS if inside else node.roles
        if not roles or node.has_main:
            return True
        return 2 * node.size > total and (not roles & LONG_ROLES or node.has_title or node.size >= total)

    def prune(node: Node, inside: bool) -> None:
        inside = inside or node.tag in MAIN and node.has_main
        kids: list[Node] = []
        for kid in node.kids:
            if not keep(kid, inside):
                continue
            prune(kid, inside)
            if kids and kids[-1].tag == kid.tag and kids[-1].names == kid.names:
                kids[-1].kids += kid.kids
                kids[-1].blocks += kid.blocks
                kids[-1].shape, kids[-1].nodes = hash((kids[-1].shape, kid.shape)), kids[-1].nodes + kid.nodes - 1
                kids[-1].has_main |= kid.has_main
            else:
                kids.append(kid)
        if node.has_main and not inside:  # beside the article stands nothing of it
            kids, node.blocks = [k for k in kids if k.has_main], []
        node.kids = kids
        node.shape, node.nodes = hash((node.tag, *(kid.shape for kid in kids))), 1 + sum(kid.nodes for kid in kids)

    prune(builder.root, False)
    return builder.root


def match_trees(a: Node, b: Node, found: dict) -> int:
    """Simple tree matching: how many node pairs two trees share in order; ``found`` remembers the pairs of children.

    Children of equal shape at both starts and both ends match each other.  The rest is matched in pieces
    of ``PIECE`` children, so the time grows with the length of a page, not with its square.
    """
    if a.tag != b.tag:
        return 0
    key = id(a), id(b)
    if key not in found:
        start, most = 0, min(len(a.kids), len(b.kids))
        while start < most and a.kids[start].shape == b.kids[start].shape:
            start += 1
        stop = 0
        while stop < most - start and a.kids[-1 - stop].shape == b.kids[-1 - stop].shape:
            stop += 1
        left, right = a.kids[start:len(a.kids) - stop], b.kids[start:len(b.kids) - stop]
        pairs = [*zip(a.kids[:start], b.kids[:start]), *zip(a.kids[len(a.kids) - stop:], b.kids[len(b.kids) - stop:])]
        total = 1 + sum(x.nodes for x, _ in pairs)
        for i in range(0, min(len(left), len(right)), PIECE):
            total += match_children(left[i:i + PIECE], right[i:i + PIECE], pairs, found)
        found[key] = total, pairs
    return found[key][0]


def match_children(left: list[Node], right: list[Node], pairs: list[tuple[Node, Node]], found: dict) -> int:
    """Add the best pairs in order of two lists of children to ``pairs``; returns how many nodes they match."""
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left):
        for j, y in enumerate(right):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + match_trees(x, y, found))
    i, j = len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
    return best[-1][-1]


def aligned(a: Node, b: Node, found: dict):
    """The pairs of nodes that ``match_trees`` matches, the roots first."""
    yield a, b
    match_trees(a, b, found)
    for x, y in found[id(a), id(b)][1]:
        yield from aligned(x, y, found)


def every(node: Node):
    yield node
    for kid in node.kids:
        yield from every(kid)


def extract_texts(pages: list[str], constant: float = 0.6, least: int = 5) -> list[str]:
    """Main texts of pages of one site.

    All trees are aligned with that of the page with most nodes.  A block that
    stands in the same place of at least ``constant`` of the different pages,
    and ``least`` of them, belongs to the template; what varies is content.  Of
    fewer pages, all must share it, and within a marked article it stays.  Pages
    that share their longest other block count as one, so copies of an article
    never make it look like template.
    """
    trees = [content_tree(p) for p in pages]
    blocks = [[(n, b) for n in every(t) for b in n.blocks] for t in trees]
    longest = [sorted({b[1] for _, b in own}, key=lambda t: (-len(t), t))[:2] + ["", ""] for own in blocks]
    pattern = max(trees, key=lambda t: sum(1 for _ in every(t)), default=None)
    places: dict[int, int] = {}
    seen = defaultdict(set)
    for tree, (first, second, *_) in zip(trees, longest):
        found: dict = {}
        for a, b in aligned(pattern, tree, found):
            places[id(b)] = id(a)
            for _, text in b.blocks:
                seen[id(a), text].add(second if text == first else first)
    different = len({own[0] for own in longest})
    usual = max(least, constant * different)
    texts = []
    for tree, own in zip(trees, blocks):
        # A marked article is its site's own word on what is content, which few pages can't refute.
        enough = usual if tree.has_main else max(2, min(different, usual))
        content = [b for n, b in own if len(seen.get((places.get(id(n)), b[1]), ())) < enough]
        texts.append(" ".join(text for _, text in sorted(content)))
    return texts


def extract_pages(pages: DataFrame, per_wrapper: int = 48, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Pages of one host are dealt by hash to groups of about ``per_wrapper``,
    each of which induces its own wrapper, so a host of any size is spread
    over many tasks.  Menus, headers, footers, sidebars, notices, adverts,
    forms and comments go by their element or name, template text by its
    repetition (see ``extract_texts``).

    Returns one row per input row: the id, the url and ``text``, empty for a
    null or empty page.  Pages without a url or host form groups of their own.
    Repeated rows each count.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    sizes = Staging(pages.sparkSession, "pages").table(
        rows.groupBy("host").agg(F.ceil(F.count("*") / per_wrapper).alias("parts")), "hosts")
    dealt = rows.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("id", "url"), F.col("parts"))).drop("parts")

    def extract(table: pa.Table) -> pa.Table:
        texts = extract_texts([h or "" for h in table.column("html").to_pylist()])
        return pa.table({"id": table.column("id"), "url": table.column("url"), "text": pa.array(texts, pa.string())})

    kind = pages.schema[id_col].dataType.simpleString()
    return (dealt.groupBy("host", "part").applyInArrow(extract, f"id {kind}, url string, text string")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text"))
