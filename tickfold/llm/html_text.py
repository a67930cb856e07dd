"""The main text of web pages, by a tree-structured graphical model over the page's blocks.

Each block of a page is either content or not. How it looks (tag, names,
length, links) says something about that, and so do the blocks around it: what
lies in an article is mostly article, what lies in a menu is mostly menu. Both
are learned by counting in labelled pages. Messages passed from the leaves up
and from the root down then give every block's exact probability, and blocks
that are more likely content than not make the text.

Two kinds of labelled pages are used: a few short ones kept here, which cover
the usual furniture of a site, and pages of the corpus that mark their article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.llm.words import slices

# At most so many pages of the corpus are used for learning, chosen by a hash of their id.
TRAINING_PAGES = 500

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LABEL = re.compile(r"""data-main="([01])\"""")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img "
    # Formulas stand in sentences.
    "math semantics mrow mi mn mo ms mtext msub msup msubsup mfrac msqrt mroot mover munder munderover mfenced mstyle mspace".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# What stands in these is never text of the page.
UNREAD = frozenset("script style template noscript title textarea select option svg annotation iframe object canvas button".split())
# A new block ends an open element of the same kind; any block ends an open paragraph.
ENDS_ITSELF = frozenset("li dt dd tr td th option p".split())

SIDE_NAMES = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget "
    "footer header masthead comment comments reply replies disqus share sharing social related recommended newsletter subscribe signup "
    "login search form cookie cookies consent notice alert popup modal toolbar pagination pager tags".split()
)
MAIN_NAMES = frozenset("article articlebody content main post entry story text body maincontent".split())
STORY_NAMES = frozenset("article entry story".split())

# Made-up pages with the usual parts of a site. data-main marks what is content, down to the next mark.
LABELLED = (
    '<body data-main="0"><header><div class="logo">Daily</div><nav class="menu"><ul><li><a>Home</a></li><li><a>World</a></li></ul></nav></header>'
    '<main data-main="1"><h1>A new bridge</h1><p>The town has opened a bridge over the river, ten years after the first plans for it were drawn.</p>'
    "<p>Short.</p><h2>Costs</h2><p>It has cost more than was planned, and it will be paid for by the people who use it every day.</p>"
    '<div class="share" data-main="0"><a>Share</a></div></main><aside class="sidebar" data-main="0"><h3>Related</h3><ul><li><a>More news</a></li></ul></aside>'
    '<footer data-main="0"><p>All about us. Terms and conditions apply.</p></footer></body>',
    '<body data-main="0"><div class="cookie notice"><p>We use cookies to make this site work better for you and for our partners.</p></div>'
    '<div id="content" data-main="1"><h1>Soup</h1><div class="text"><p>Cut the onions and let them fry slowly until they are soft and brown.</p><ul><li>two onions</li><li>butter</li></ul>'
    '<blockquote>My mother made it so, and so do I.</blockquote></div></div><div class="comments" data-main="0"><h3>Comments</h3><div class="comment"><p>I have made this soup twice now and all of us liked it very much.</p></div>'
    "<form><label>Your comment</label><p>Write here</p></form></div><footer><div>Imprint</div></footer></body>",
    '<body data-main="0"><div class="ad banner">Buy two and get a third one free, this week only.</div><article data-main="1"><h1>Chess</h1><p>Both players were short of time when the last game began.</p>'
    '<p>Then came a draw.</p><div class="ad" data-main="0">The best boards for the best players are found here.</div><p>Nobody had thought that it would end like this, and nobody left.</p>'
    '<section class="comments" data-main="0"><p>What a game that was, thank you for the report.</p></section></article><div class="newsletter"><form><p>Get our letter.</p></form></div></body>',
    '<body data-main="0"><table class="menu"><tr><td><a>Start</a></td><td><a>About</a></td></tr></table><div data-main="1"><h1>Notes</h1><p>This page has no marks of its own, only text that goes on for a while, as pages did once.</p>'
    '<p>And some more of it follows here, so that there is something to read.</p></div><div class="footer">Last changed in May</div></body>',
)


@dataclass
class Page:
    """The blocks of a page in the order of their start tags, and its text runs in page order."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["#page"])
    attributes: list[str] = field(default_factory=lambda: [""])
    length: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    runs: list[tuple[int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Blocks and text runs of any text, well-formed or not. A run is what stands between two block tags."""
    page = Page()
    opened: list[tuple[str, int]] = [("#page", 0)]  # open elements with the block they are in
    run: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            page.runs.append((opened[-1][1], text))
            page.length[opened[-1][1]] += len(text)

    def read(raw: str) -> None:
        text = unescape(raw) if "&" in raw else raw
        run.append(text)
        if any(tag == "a" for tag, _ in opened[-4:]):
            page.linked[opened[-1][1]] += len(text.strip())

    while at < len(html):
        found = TOKEN.search(html, at)
        if not found:
            read(html[at:])
            break
        if found.start() > at:
            read(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag in UNREAD and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html) if tag in ("script", "style") else at
            continue
        if tag in INLINE:
            if tag in VOID:
                run.append(" ")
            elif not closing:
                opened.append((tag, opened[-1][1]))
            elif any(name == tag for name, _ in opened[-8:]):
                while opened[-1][0] in INLINE and opened.pop()[0] != tag:
                    pass
            continue
        flush()
        if closing:
            if any(name == tag for name, _ in opened):
                while opened.pop()[0] != tag:
                    pass
            continue
        inner = next((k for k in range(len(opened) - 1, 0, -1) if opened[k][0] not in INLINE), 0)
        if opened[inner][0] == "p" or (tag in ENDS_ITSELF and opened[inner][0] == tag):
            del opened[inner:]
        if tag in VOID:
            continue
        page.parent.append(opened[-1][1])
        page.tag.append(tag)
        page.attributes.append(attributes)
        page.length.append(0)
        page.linked.append(0)
        opened.append((tag, len(page.tag) - 1))
    flush()
    return page


def zones(page: Page) -> list[str]:
    """Whether each block, or else the nearest one around it, is named as main or side matter, if any is."""
    found = ["plain"]
    for i in range(1, len(page.tag)):
        names = {page.tag[i]}
        for groups in NAMES.findall(page.attributes[i]) if page.attributes[i] else ():
            for name in "".join(groups).lower().split():
                parts = set(re.split(r"[^a-z]+", name))
                # The header of a story holds its title, so it says no more than the blocks around it.
                if parts & SIDE_NAMES == {"header"} and parts & STORY_NAMES:
                    names -= {"header"}
                else:
                    names |= parts
        found.append("side" if names & SIDE_NAMES else "main" if names & MAIN_NAMES else found[page.parent[i]])
    return found


def looks(page: Page, i: int, zone: str) -> tuple[str, ...]:
    """What the model sees of a block."""
    length = page.length[i]
    size = sum(length > step for step in (0, 25, 80, 250))
    links = "none" if not length else "few" if page.linked[i] < 0.3 * length else "many"
    return f"tag {page.tag[i]}", f"zone {zone}", f"size {size}", f"links {links}"


def marked_labels(page: Page) -> list[int] | None:
    """Each block's label in a page that marks its content, by data-main or by one article element; else null."""
    marks = [LABEL.search(a) if a else None for a in page.attributes]
    if not any(marks) and page.tag.count("article") != 1:
        return None
    labels, found = [0], zones(page)
    for i in range(1, len(page.tag)):
        label = labels[page.parent[i]]
        if marks[i]:
            label = int(marks[i][1])
        elif page.tag[i] == "article":
            label = 1
        elif found[i] == "side":
            label = 0
        labels.append(label)
    return labels


@dataclass
class ContentModel:
    """How likely each look is for content and for the rest, and how labels follow from parent to child."""

    looks: dict[str, tuple[float, float]]
    step: tuple[tuple[float, float], tuple[float, float]]

    @classmethod
    def learn(cls, pages: Iterable[Page]) -> ContentModel:
        """Count looks and label steps in all pages that :func:`marked_labels` can label."""
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        steps = [[1.0, 1.0], [1.0, 1.0]]
        for page in pages:
            labels, found = marked_labels(page), zones(page)
            for i in range(1, len(page.tag) if labels else 0):
                steps[labels[page.parent[i]]][labels[i]] += 1
                seen[labels[i]].update(looks(page, i, found[i]))
                seen[labels[i]]["blocks"] += 1
        known = (seen[0].keys() | seen[1].keys()) - {"blocks"}
        chance = {look: tuple((seen[k][look] + 0.5) / (seen[k]["blocks"] + 1) for k in (0, 1)) for look in known}
        return cls(chance, tuple((a / (a + b), b / (a + b)) for a, b in steps))

    def marginals(self, page: Page) -> list[float]:
        """Every block's probability of being content, given the looks of all blocks."""
        n, step = len(page.tag), self.step
        below, found = [[1.0, 1.0] for _ in range(n)], zones(page)
        for i in range(1, n):
            for look in looks(page, i, found[i]):
                rest, content = self.looks.get(look, (1.0, 1.0))
                below[i][0] *= rest
                below[i][1] *= content
        up = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            rest, content = below[i]
            total = rest + content
            below[i] = [rest / total, content / total]
            up[i] = tuple(step[k][0] * below[i][0] + step[k][1] * below[i][1] for k in (0, 1))
            parent = below[page.parent[i]]
            parent[0] *= up[i][0]
            parent[1] *= up[i][1]
            scale = parent[0] + parent[1]
            parent[0] /= scale
            parent[1] /= scale
        whole = [(1.0, 0.0)] * n  # the page itself is not content
        for i in range(1, n):
            above = [whole[page.parent[i]][k] / up[i][k] for k in (0, 1)]
            both = [(above[0] * step[0][k] + above[1] * step[1][k]) * below[i][k] for k in (0, 1)]
            whole[i] = (both[0] / sum(both), both[1] / sum(both))
        return [content for _, content in whole]

    def text(self, html: str | None) -> str:
        """The content blocks' texts, each on a line."""
        page = parse(html or "")
        content = self.marginals(page)
        return "\n".join(text for block, text in page.runs if content[block] > 0.5)


def fit_content_model(pages: DataFrame, most: int = TRAINING_PAGES) -> ContentModel:
    """Learn from the labelled pages kept here and at most ``most`` pages that mark their article."""
    marked = pages.select("html", F.xxhash64("page_id", "url").alias("order")).where(F.lower("html").contains("<article"))
    # Only about as many pages as are used may leave the tasks, so the hash is cut off first.
    share = (most + 8 * most**0.5 + 8) / max(1, marked.count())
    if share < 1:
        marked = marked.where(F.col("order") < F.lit(int(2**64 * share) - 2**63))
    chosen = marked.orderBy("order", F.length("html")).limit(most)
    own = [parse(row.html) for row in chosen.collect()]
    return ContentModel.learn([*map(parse, LABELLED * max(1, len(own) // 20)), *own])


def extract_text(pages: DataFrame, model: ContentModel, keep: list[str]) -> DataFrame:
    """Each row's ``keep`` columns and ``text``: its page's main text, empty if there is none."""
    schema = pages.select(*keep).schema.add("text", "string")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "__html"):
            texts = [model.text(html) for html in piece.column(len(keep)).to_pylist()]
            columns = [piece.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*keep, "text"])

    return pages.select(*keep, F.col("html").alias("__html")).mapInArrow(read, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    texts = extract_text(pages, fit_content_model(pages), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))
