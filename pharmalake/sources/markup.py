"""Helpers for parsing individual XML and HTML documents into element trees."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, fromstring

# HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Some HTML end tags are optional. Maps each start tag to the open elements it implicitly closes
# and the containers that limit the search for them.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "p": ({"p"}, {"div", "li", "td", "th"}),
}


def parse_xml(document: str | bytes) -> Element | None:
    """Return the root element, or None if the document is malformed."""
    try:
        return fromstring(document)
    except (ParseError, ValueError, LookupError):
        return None


class _HtmlTreeParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.builder = TreeBuilder()
        self.builder.start("page", {})
        self.open_tags: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_END_TAGS:
            self._end_innermost(*IMPLIED_END_TAGS[tag])
        self.builder.start(tag, {name: value or "" for name, value in reversed(attrs)})
        if tag in VOID_TAGS:
            self.builder.end(tag)
        else:
            self.open_tags.append(tag)

    def handle_endtag(self, tag: str) -> None:
        self._end_innermost({tag}, set())

    def handle_data(self, data: str) -> None:
        self.builder.data(data)

    def _end_innermost(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in reversed(range(len(self.open_tags))):
            if self.open_tags[depth] in tags:
                self.end_from(depth)
                return
            if self.open_tags[depth] in boundary_tags:
                return

    def end_from(self, depth: int) -> None:
        while len(self.open_tags) > depth:
            self.builder.end(self.open_tags.pop())


def parse_html(document: str) -> Element:
    """Parse HTML into a tree with a synthetic root element, decoding entities and closing unclosed tags."""
    parser = _HtmlTreeParser()
    try:
        parser.feed(document)
        parser.close()
    except AssertionError:
        # HTMLParser raises on a malformed '<![' declaration; keep the content parsed up to that point.
        pass
    parser.end_from(0)
    return parser.builder.end("page")


def text_of(element: Element) -> str:
    """Concatenate all text inside an element, in document order."""
    return "".join(element.itertext())


def find_descendants(element: Element, tag: str) -> list[Element]:
    return [node for node in element.iter(tag) if node is not element]
