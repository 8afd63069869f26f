"""Reading record and listing pages: a small element tree on ``html.parser``.

This runs inside Arrow-batched Spark tasks (see :mod:`rollcall.operators.extract`),
one page at a time.  It builds just enough of a tree to answer the few selector
questions the jobs ask - elements by class, descendant and next-sibling relations,
first child, element text and the raw inner HTML of an element - and recovers from
unclosed and stray tags the way browsers do in the simple cases: void elements
never hold children, an end tag closes the nearest open element of its name, and
an end tag with no open match is ignored.  Script and style bodies are raw text,
so markup inside a script never opens elements.
"""

from __future__ import annotations

import html as _html
import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that close an open element of the same name when they start again.
SELF_CLOSING_SIBLINGS = frozenset("p li dt dd option tr td th".split())

ASCII_SPACE_RUN = re.compile(r"[\t\n\f\r ]+")
# Unicode White_Space plus the byte-order mark: the characters a Unicode trim removes.
UNICODE_SPACE = "\t\n\u000b\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
BR_SPLIT = re.compile(r"<br\s*/?>", re.IGNORECASE)
# Lines of text, each between two plain br tags.
PLAIN_BR = re.compile(r"<br[ \t\n]*/?>", re.IGNORECASE)
BR_LINES = re.compile(rf"{PLAIN_BR.pattern}(?:[^<]*{PLAIN_BR.pattern})+", re.IGNORECASE)
TAG = re.compile(r"<!--.*?-->|</?[A-Za-z][^>]*>", re.DOTALL)


def collapse(text: str) -> str:
    """Runs of ASCII white space become one space."""
    return ASCII_SPACE_RUN.sub(" ", text)


def utrim(text: str) -> str:
    return text.strip(UNICODE_SPACE)


class Element:
    __slots__ = ("tag", "attrs", "classes", "children", "parent", "inner_start", "inner_end")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", inner_start: int):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent
        self.inner_start = inner_start
        self.inner_end = inner_start

    def elements(self):
        """This element's descendants in document order (not itself)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            el = stack.pop()
            yield el
            stack.extend(c for c in reversed(el.children) if isinstance(c, Element))

    def child_elements(self) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element)]

    def next_element(self) -> "Element | None":
        if self.parent is None:
            return None
        siblings = self.parent.children
        i = next(k for k, c in enumerate(siblings) if c is self)
        for c in siblings[i + 1:]:
            if isinstance(c, Element):
                return c
        return None

    def raw_text(self) -> str:
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def text(self) -> str:
        """Entity-decoded text of all descendants with ASCII white space runs collapsed."""
        return collapse(self.raw_text())

    def ancestors(self):
        el = self.parent
        while el is not None:
            yield el
            el = el.parent


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0]
        for m in re.finditer("\n", source):
            self.line_starts.append(m.end())
        self.root = Element("#root", {}, None, 0)
        self.stack = [self.root]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _open(self, tag, attrs, void: bool):
        top = self.stack[-1]
        if tag in SELF_CLOSING_SIBLINGS and top.tag == tag:
            self._close_to(len(self.stack) - 1, self._offset())
            top = self.stack[-1]
        start = self._offset()
        text = self.get_starttag_text() or ""
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, top, start + len(text))
        top.children.append(el)
        if not void:
            self.stack.append(el)

    def parse_starttag(self, i):
        """Read many lines at once: most tags of a page are the br tags between its ballots.

        One element stands for them all, since only the first can be a next sibling or first child.
        """
        lines = BR_LINES.match(self.rawdata, i) if self.cdata_elem is None else None
        if lines is None:
            return super().parse_starttag(i)
        top = self.stack[-1]
        top.children.append(Element("br", {}, top, i))
        top.children.extend(_html.unescape(line) for line in PLAIN_BR.split(lines.group()) if line)
        return lines.end()

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag in VOID)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, True)

    def _close_to(self, index: int, at: int):
        while len(self.stack) > index:
            el = self.stack.pop()
            el.inner_end = at

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i, self._offset())
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def finish(self) -> Element:
        self.close()
        self._close_to(1, len(self.source))
        self.root.inner_end = len(self.source)
        return self.root


def parse(source: str) -> Element:
    builder = _TreeBuilder(source)
    builder.feed(source)
    return builder.finish()


def inner_html(el: Element, source: str) -> str:
    return source[el.inner_start:el.inner_end]


def ballot_pieces(inner: str) -> list[str]:
    """Split a Vote cell at attribute-free br tags, trim, strip tags, decode, collapse; drop empties."""
    out = []
    for piece in BR_SPLIT.split(inner):
        piece = utrim(piece)
        text = collapse(_html.unescape(TAG.sub("", piece) if "<" in piece else piece))
        if text:
            out.append(text)
    return out


def read_record_page(source: str | None):
    """(title, agenda, date_text, has_vote, ballots) of one record page.

    ``agenda`` is None without an Agenda label and ``date_text`` None without a
    Vote date label; the last value of a repeated label wins.
    """
    if source is None:
        return ("", None, None, False, [])
    root = parse(source)
    title_parts = []
    agenda = date_text = None
    has_vote = False
    ballots: list[str] = []
    seen_titles = set()
    for el in root.elements():
        if "two-row-metadata" in el.classes and "value" in el.classes:
            title_parts.append(el.text())
        if "metadata-row" in el.classes:
            for t in el.elements():
                if "title" not in t.classes or id(t) in seen_titles:
                    continue
                seen_titles.add(id(t))
                label = utrim(t.text())
                value = t.next_element()
                if label == "Agenda":
                    kids = value.child_elements() if value is not None else []
                    agenda = kids[0].text() if kids else ""
                elif label == "Vote date":
                    date_text = value.text() if value is not None else ""
                elif label == "Vote":
                    has_vote = True
                    ballots = ballot_pieces(inner_html(value, source)) if value is not None else []
    return (utrim("".join(title_parts)), agenda, date_text, has_vote, ballots)


def read_listing_page(source: str | None, link_text: str = "Detailed record", next_image: str = "sn.gif"):
    """(hrefs, has_next) of one listing page; an href is None when the link has none."""
    if source is None:
        return ([], False)
    root = parse(source)
    hrefs = []
    has_next = False
    for el in root.elements():
        if el.tag == "a" and "moreinfo" in el.classes and el.text() == link_text:
            hrefs.append(el.attrs.get("href"))
        elif el.tag == "img" and not has_next and el.attrs.get("src", "").endswith(next_image):
            anchors = list(el.ancestors())
            for k, anc in enumerate(anchors):
                if anc.tag == "a":
                    has_next = any("rec-navigation" in up.classes for up in anchors[k + 1:])
                    break
    return (hrefs, has_next)


def read_fields(source: str | None, split_labels: tuple[str, ...] = ("Vote",)):
    """(title, fields) of one record page, fields in document order.

    Each field is (label, text, first_child, pieces): the trimmed label, the value
    element's text, the text of its first child element ('' without one) and, for
    labels in ``split_labels``, its ballot pieces.  A label with no value element
    gives '' texts and no pieces.
    """
    if source is None:
        return ("", [])
    root = parse(source)
    title_parts, fields, seen = [], [], set()
    for el in root.elements():
        if "two-row-metadata" in el.classes and "value" in el.classes:
            title_parts.append(el.text())
        if "metadata-row" in el.classes:
            for t in el.elements():
                if "title" not in t.classes or id(t) in seen:
                    continue
                seen.add(id(t))
                label = utrim(t.text())
                value = t.next_element()
                if value is None:
                    fields.append((label, "", "", []))
                    continue
                kids = value.child_elements()
                pieces = ballot_pieces(inner_html(value, source)) if label in split_labels else []
                fields.append((label, value.text(), kids[0].text() if kids else "", pieces))
    return (utrim("".join(title_parts)), fields)
