"""A small HTML tree builder and the three extractions the offer pages need.

Built on the standard library's ``html.parser``: script and style bodies are
raw text (markup inside them is never parsed as elements), comments are
dropped and entities are decoded. Unclosed elements are closed the way
browsers do for the common cases: a new ``p``, ``li`` or ``a`` ends an open
one, block elements end an open ``p``, and an end tag closes everything
opened after its start tag.

These helpers work on one page at a time and run inside Spark tasks.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form",
            "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "menu", "nav", "ol", "p", "pre",
            "section", "table", "ul"}


# A block inside one of these leaves a paragraph around it open, and a list
# item inside a nested list leaves the outer item open.
KEEPS_P = frozenset({"a", "button", "table"})
LISTS = frozenset({"ul", "ol", "menu"})


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def iter(self):
        """Elements below this one, in document order."""
        walk = [iter(self.children)]
        while walk:
            child = next(walk[-1], None)
            if child is None:
                walk.pop()
            elif isinstance(child, Element):
                yield child
                walk.append(iter(child.children))

    def find_all(self, tag: str) -> list["Element"]:
        return [e for e in self.iter() if e.tag == tag]

    def find(self, tag: str) -> "Element | None":
        return next((e for e in self.iter() if e.tag == tag), None)

    def text(self) -> str:
        """All text below this element, concatenated as written."""
        return "".join(self.strings())

    def strings(self) -> list[str]:
        """Text nodes below this element in document order (iterative walk)."""
        out: list[str] = []
        walk: list = [iter(self.children)]
        while walk:
            try:
                node = next(walk[-1])
            except StopIteration:
                walk.pop()
                continue
            if isinstance(node, Element):
                walk.append(iter(node.children))
            else:
                out.append(node)
        return out


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close_to(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open ``tag``, unless it lies outside an element of ``within``."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_to("p", KEEPS_P)
        if tag == "li":
            self._close_to("li", LISTS)
        if tag == "a":
            self._close_to("a")
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        self._close_to(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def page_text(html: str | None) -> str | None:
    """Every text node of the page (script and style included, comments not),
    each stripped, non-empty ones joined by one space."""
    if html is None:
        return None
    return " ".join(s.strip() for s in parse(html).strings() if s.strip())


def offer_cards(html: str | None, classes: tuple[str, ...] = ("tingle", "ajax")) -> list[dict]:
    """Offer cards: anchors whose class list holds all ``classes``."""
    cards = []
    for a in parse(html).find_all("a"):
        if not set(classes) <= a.classes():
            continue
        ps = a.find_all("p")
        h3 = a.find("h3")
        img = None
        for fig in a.find_all("figure"):
            img = fig.find("img")
            if img is not None:
                break
        cards.append({
            "merchant": h3.text() if h3 is not None else None,
            "zone": ps[0].text() if len(ps) > 0 else None,
            "promotion": ps[1].text() if len(ps) > 1 else None,
            "img_src": img.attrs.get("src") if img is not None else None,
            "data_url": a.attrs.get("data-url"),
        })
    return cards


def text_blocks(html: str | None, block_class: str = "cmp-text") -> tuple[list[str], list[str | None]]:
    """(texts, first_items) of every div whose class list holds ``block_class``."""
    texts, firsts = [], []
    for div in parse(html).find_all("div"):
        if block_class not in div.classes():
            continue
        texts.append(div.text())
        li = div.find("li")
        firsts.append(li.text() if li is not None else None)
    return texts, firsts
