"""Visible text of HTML pages, laid out as a browser would show it.

A page becomes a tree first (with the tags that HTML lets authors leave out),
then text: hidden parts fall away, blocks stand on lines of their own,
paragraphs are parted by a blank line, list items are marked and indented, and
table cells line up in columns.  Scripts are not run, so ``noscript`` shows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements that are never shown.
HIDDEN = frozenset("head title script style template iframe noembed noframes datalist object audio video".split())
# Elements that start and end a line, and those that also keep a blank line around them.
BLOCK = frozenset(
    "address article aside body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup html legend li main menu nav ol optgroup option search section summary table ul".split())
SPACED = frozenset("blockquote dl h1 h2 h3 h4 h5 h6 hr ol p pre table ul xmp".split())
LISTS = frozenset("ul ol menu dir".split())
# A paragraph ends where one of these starts.
ENDS_PARAGRAPH = (BLOCK | SPACED) - {"body", "html", "option", "optgroup", "legend"}
# A start tag closes the open elements listed, looked for up to the barrier.
IMPLIED_END = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
}
# No end tag reaches out of these.
CELLS = frozenset({"td", "th", "caption", "table"})
# Widest and tallest cell that HTML allows.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
# Cells are padded up to this width; longer ones push their row out.
MAX_COLUMN = 40

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_HIDING = re.compile(r"(?<![\w-])hidden(?![\w-])|display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][\w-]*)?(?:([.#])([\w-]+))?")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
# Groups of rules that a screen always applies; others depend on its size or are for paper.
_SCREEN = re.compile(r"@media\s+(?:only\s+)?(?:screen|all)|@layer\b.*", re.I | re.S)
_SPACE = " \t\n\r\f"
_SPACES = re.compile(f"[{_SPACE}]+")


class Node:
    """An element: its tag, attributes as written, and children (nodes and texts)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.attributes, self.children = tag, attributes, []


def parse(html: str) -> tuple[Node, str]:
    """The page's element tree and the text of its style sheets."""
    root = Node("html")
    open_nodes, styles, at = [root], [], 0
    # Where in open_nodes each tag's elements are, so that any depth costs the same.
    places: defaultdict[str, list[int]] = defaultdict(list)
    last = html.rfind(">") + 1  # no tag ends later

    def innermost(tags: set[str] | frozenset[str]) -> int:
        return max((places[tag][-1] for tag in tags if places[tag]), default=0)

    def close(tags: set[str] | frozenset[str], barrier: set[str] | frozenset[str]) -> None:
        place = innermost(tags)
        if place and place >= innermost(barrier):
            while len(open_nodes) > place:
                places[open_nodes.pop().tag].pop()

    while found := _MARKUP.search(html, at, max(at, last)):
        if found.start() > at:
            open_nodes[-1].children.append(unescape(html[at:found.start()]))
        at = found.end()
        slash, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(html)  # an open comment hides the rest
            continue
        tag = name.lower()
        if slash:
            if tag == "br":
                open_nodes[-1].children.append(Node("br"))
            elif tag in CELLS or tag in ("tr", "tbody", "thead", "tfoot"):
                close({tag}, {"table"} - {tag})
            elif tag not in ("html", "body"):
                close({tag}, CELLS)
            continue
        if tag in ENDS_PARAGRAPH:
            close({"p"}, CELLS)
        if tag in IMPLIED_END:
            close(*IMPLIED_END[tag])
        if tag == "body":
            close({"head"}, set())
        node = Node(tag, attributes)
        open_nodes[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            content = html[at:end.start() if end else len(html)]
            at = end.start() if end else len(html)
            node.children.append(unescape(content) if tag == "textarea" else content)
            if tag == "style":
                styles.append(content)
            if end:
                at = html.find(">", at) + 1 or len(html)
        elif tag not in VOID:
            places[tag].append(len(open_nodes))
            open_nodes.append(node)
    if at < len(html):
        open_nodes[-1].children.append(unescape(html[at:].partition("<!--")[0]))
    return root, "\n".join(styles)


def _screen_rules(css: str) -> Iterator[tuple[str, str]]:
    """(selectors, declarations) of the rules that hold on a screen without further conditions."""
    at, around = 0, []
    for brace in re.finditer("[{}]", css := _CSS_COMMENT.sub("", css)):
        text, at = css[at:brace.start()], brace.end()
        if brace[0] == "{":
            around.append(text.rpartition(";")[2].strip())
        elif around:
            selectors, media = around.pop(), [outer for outer in around if outer.startswith("@")]
            if not selectors.startswith("@") and all(_SCREEN.fullmatch(outer) for outer in media):
                yield selectors, text


def hiding_selectors(css: str) -> set[tuple[str, str, str]]:
    """(tag, "." or "#", name) of the simple selectors that a style sheet hides."""
    found = set()
    if _HIDING.search(css):
        for selectors, declarations in _screen_rules(css):
            if _HIDING.search(declarations):
                for selector in selectors.split(","):
                    match = _SIMPLE_SELECTOR.fullmatch(selector.strip())
                    if match and match[0]:
                        found.add(((match[1] or "").lower(), match[2] or "", match[3] or ""))
    return found


def _attributes(node: Node) -> dict[str, str]:
    return {k.lower(): (v or "").strip("\"'") for k, v in _ATTRIBUTE.findall(node.attributes)}


def _is_hidden(node: Node, selectors: set[tuple[str, str, str]]) -> bool:
    if node.tag in HIDDEN:
        return True
    if not selectors and not (node.attributes and _HIDING.search(node.attributes)):
        return False
    attributes = _attributes(node)
    if "hidden" in attributes or _HIDING.search(attributes.get("style", "")):
        return True
    marks = [("", "")] + [(".", c) for c in attributes.get("class", "").split()] + [("#", attributes.get("id", ""))]
    return any((tag, *mark) in selectors for tag in ("", node.tag) for mark in marks if tag or mark[0])


class Page:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = 0        # blank lines due before the next text
        self.space = False  # a space is due before the next word

    def text(self, text: str) -> None:
        words = _SPACES.sub(" ", text)
        if words[0] == " ":
            self.space, words = True, words[1:]
        if words:
            if self.space and self.line:
                self.line.append(" ")
            self.space = words[-1] == " "
            self.line.append(words[:-1] if self.space else words)

    def verbatim(self, text: str) -> None:
        first, *more = text.replace("\r\n", "\n").split("\n")
        self.line.append(first)
        for line in more:
            self.end_line(keep_empty=True)
            self.line.append(line)

    def end_line(self, keep_empty: bool = False) -> None:
        line = "".join(self.line)
        if line.strip(_SPACE) or keep_empty:
            self.start()
            self.lines.append(line)
        self.line, self.space = [], False

    def start(self) -> None:
        """Put in the blank lines that are due."""
        if self.lines:
            self.lines.extend([""] * self.gap)
        self.gap = 0

    def part(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str], first: str = "", later: str = "") -> None:
        """Finished lines, the first and the later ones behind their own indent."""
        if lines:
            self.part(0)
            self.start()
            self.lines.append(first + lines[0])
            self.lines.extend(later + line if line else "" for line in lines[1:])

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


def _render(node: Node, page: Page, selectors: set, verbatim: bool = False) -> Iterator[Iterator]:
    """Write the node's content to ``page``; yields the steps to be done before it goes on."""
    number = 0
    for child in node.children:
        if isinstance(child, str):
            if verbatim:
                page.verbatim(child)
            elif child:
                page.text(child)
            continue
        tag = child.tag
        if _is_hidden(child, selectors):
            continue
        if tag == "br":
            page.end_line(keep_empty=bool(page.line))
        elif tag == "table":
            page.part(1)
            yield _render_table(child, page, selectors)
            page.part(1)
        elif tag == "li":
            number += 1
            item = Page()
            yield _render(child, item, selectors)
            mark = f"{number}. " if node.tag == "ol" else "- "
            page.add(item.done(), mark, " " * len(mark))
        elif tag in ("td", "th"):  # outside any table
            page.space = True
            yield _render(child, page, selectors)
            page.space = True
        else:
            gap = 1 if tag in SPACED and not (tag in LISTS and node.tag == "li") else 0
            apart = gap or tag in BLOCK or tag == "tr"
            if apart:
                page.part(gap)
            yield _render(child, page, selectors, verbatim or tag in ("pre", "textarea", "xmp"))
            if apart:
                page.part(gap)


def _span(cell: Node, name: str, most: int) -> int:
    """How many columns or rows a cell takes up."""
    value = _attributes(cell).get(name, "") if cell.attributes else ""
    return min(most, max(1, int(value))) if value.isascii() and value.isdigit() else 1


def _render_table(table: Node, page: Page, selectors: set) -> Iterator[Iterator]:
    """Cells in columns; whatever is in no cell comes before them."""
    rows: list[list[Node]] = []
    loose = Node("div")
    left = table.children[::-1]
    while left:
        child = left.pop()
        if isinstance(child, str):
            loose.children.append(child)
        elif _is_hidden(child, selectors):
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            left.extend(reversed(child.children))
        elif child.tag == "tr":
            is_cell = [not isinstance(cell, str) and cell.tag in ("td", "th") for cell in child.children]
            loose.children.extend(cell for cell, known in zip(child.children, is_cell) if not known)
            rows.append([cell for cell, known in zip(child.children, is_cell) if known and not _is_hidden(cell, selectors)])
        else:
            loose.children.append(child)
    yield _render(loose, page, selectors)
    page.end_line()

    # Per row its cells: column, columns taken up, lines.
    placed: list[list[tuple[int, int, list[str]]]] = []
    taken: dict[int, int] = {}  # rows that a cell from above still reaches down, by column
    widths: defaultdict[int, int] = defaultdict(int)
    for row in rows:
        column, cells, reaching = 0, [], {}
        for cell in row:
            while taken.get(column, 0):
                column += 1
            inner = Page()
            yield _render(cell, inner, selectors)
            lines, across, down = inner.done(), _span(cell, "colspan", MOST_COLUMNS), _span(cell, "rowspan", MOST_ROWS)
            cells.append((column, across, lines))
            if across == 1:
                widths[column] = min(MAX_COLUMN, max([widths[column], *map(len, lines)]))
            if down > 1:
                reaching.update(dict.fromkeys(range(column, column + across), down - 1))
            column += across
        taken = {place: rest - 1 for place, rest in taken.items() if rest > 1} | reaching
        placed.append(cells)
    starts, start = [], 0
    for column in range(max((column for cells in placed for column, _, _ in cells), default=-1) + 1):
        starts.append(start)
        start += widths[column] + 2
    for cells in placed:
        for k in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for column, _, lines in cells:
                if k < len(lines) and lines[k]:
                    # A long cell pushes the next one out, two spaces on.
                    line = line.ljust(max(starts[column], len(line) + 2 if line else 0)) + lines[k]
            page.add([line.rstrip()])


def _run(task: Iterator) -> None:
    """Do a task and those it yields, innermost first, however deep they lie."""
    tasks = [task]
    while tasks:
        if (inner := next(tasks[-1], None)) is None:
            tasks.pop()
        else:
            tasks.append(inner)


def visible_text(html: str | None) -> str:
    """All text that a reader of the page sees; "" for null or an empty page."""
    if not html:
        return ""
    root, css = parse(html)
    page = Page()
    _run(_render(root, page, hiding_selectors(css)))
    return "\n".join(page.done())


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the visible text of column ``html`` in column ``into``.

    One row per input row, repeated rows included; a null page has text "".  An
    existing column named ``into`` is replaced.
    """

    @F.pandas_udf("string")
    def render(column: pd.Series) -> pd.Series:
        return column.map(visible_text)

    return pages.withColumn(into, render(F.col(html)))
