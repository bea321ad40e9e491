"""Lenient HTML parser for finding elements in a page, even if it is malformed or truncated.

No DOM tree is built. A single regular expression tokenizes the page into tags and their offsets,
and each element is identified by its token index. Attributes and text are extracted on demand.
"""

import codecs
import html
import re
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from heapq import merge
from itertools import chain, groupby, islice

_MARKUP = re.compile(
    rb"""<(?:
        ((script|style)(?=[\s/>]) | /?[a-z][^\s/>]*+)                            # a tag's name,
        ([^>=]*+ (?:=\s*+ (?:"[^"]*+"? | '[^']*+'? | [^\s>]*+) [^>=]*+)*+) >     # its attributes,
        (?(2) (?:[^<]++ | <(?!/\2[\s/>]))*+)                                     # a script's body
      | !--(?:-?> | .*?(?:--!?> | \Z))                                           # a comment
      | /?[a-z].*                                                                # a tag cut short
      | (?:[!?] | /(?=.)) [^>]*+>?                                               # a declaration
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?[0-9a-zA-Z]+[;=]?)")
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_TAG_BATCH_SIZE = 512
_CHUNK_BYTES = 1 << 16

# Elements that never have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (open elements it implicitly closes, ancestors that limit the scope of that rule).
_IMPLIED_END_TAGS = {
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
    "tr": (("tr", "td", "th"), ("table",)),
    "tbody": (("tr", "td", "th"), ("table",)),
    "tfoot": (("tr", "td", "th"), ("table",)),
    "option": (("option",), ("select", "datalist", "table")),
    "optgroup": (("optgroup", "option"), ("select", "datalist", "table")),
    "li": (("li",), ("ul", "ol", "menu", "table")),
}


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal ones to eight digits (already beyond Unicode)."""
    return html.unescape(_DECIMAL_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _decode_in_attribute(entity: re.Match) -> str:
    """Decode only complete entities, to preserve query strings such as ``?a=1&copy=2``."""
    name = entity[1]
    return (
        _decode_entities(entity[0])
        if name[0] == "#" or name in html.entities.html5
        else entity[0]
    )


def _check_utf8(source: bytes) -> None:
    """Raise ``UnicodeDecodeError`` on invalid UTF-8, decoding in chunks to limit memory use."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    for start in range(0, len(source), _CHUNK_BYTES):
        end = start + _CHUNK_BYTES
        decoder.decode(source[start:end], final=end >= len(source))


class Page:
    """A tokenized HTML page whose elements are identified by their index in document order.

    The source is stored as UTF-8 bytes. In a ``str``, a single emoji would widen every character
    to four bytes.
    """

    def __init__(self, source: str | bytes):
        source = source.encode() if isinstance(source, str) else source
        _check_utf8(source)
        self._source = source
        self._tags = []
        # Alternating start and end offsets of each tag, followed by the page length.
        self._bounds = array("I")
        matches = _MARKUP.finditer(source)
        while batch := list(islice(matches, _TAG_BATCH_SIZE)):
            names = [match[1] for match in batch]
            lowercase_names = {
                name: name and name.decode().lower() for name in set(names)
            }
            self._tags += map(lowercase_names.get, names)
            self._bounds.fromlist([*chain.from_iterable(map(re.Match.span, batch))])
        self._bounds.append(len(source))

    def ids(self) -> Iterator[str]:
        """Yield all non-empty element ids."""
        return filter(None, map(self._id, range(len(self._tags))))

    def with_id(self, element_id: str) -> Iterator[int]:
        """Yield elements with this id. Only tags containing the id or an entity are parsed."""
        candidates = self._holding(element_id.encode()) if element_id else ()
        if element_id and self._with_entities:
            candidates = (
                element
                for element, _ in groupby(merge(candidates, self._with_entities))
            )
        return (element for element in candidates if self._id(element) == element_id)

    def find(self, tag: str, element_id: str | None) -> Iterator[int]:
        """Yield elements with this tag, filtered by ``element_id`` unless it is None."""
        tag, tags = tag.lower(), self._tags
        elements = range(len(tags)) if element_id is None else self.with_id(element_id)
        return (element for element in elements if tags[element] == tag)

    def descendants(self, element: int, tag: str) -> Iterator[int]:
        """Yield the descendants of ``element`` that have this tag."""
        tag, tags = tag.lower(), self._tags
        return (
            index
            for index in range(element + 1, self._ends[element])
            if tags[index] == tag
        )

    def attribute(self, element: int, name: str) -> str | None:
        """Return an attribute's decoded value: empty if it has no value, None if it is absent."""
        name = name.lower()
        attributes = _MARKUP.match(self._source, self._bounds[2 * element])[3].decode()
        for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            attributes
        ):
            if attr_name.lower() == name:
                value = double_quoted or single_quoted or unquoted
                return (
                    _ENTITY.sub(_decode_in_attribute, value) if "&" in value else value
                )
        return None

    def texts(self, element: int) -> list[str]:
        """Return the decoded text nodes inside ``element``, split at tags and comments."""
        source, bounds = self._source, self._bounds
        return [
            _decode_entities(text) if "&" in text else text
            for index in range(2 * element + 1, 2 * self._ends[element], 2)
            if (text := source[bounds[index] : bounds[index + 1]].decode())
        ]

    def _id(self, element: int) -> str | None:
        tag = self._tags[element]
        return self.attribute(element, "id") if tag and tag[0] != "/" else None

    def _holding(self, text: bytes) -> Iterator[int]:
        """Yield the tags and comments in which a match of the non-empty ``text`` starts."""
        source = self._source
        bounds = self._bounds
        offset = 0
        while (match_offset := source.find(text, offset)) >= 0:
            bound_index = bisect_right(bounds, match_offset)
            if bound_index % 2:
                yield bound_index // 2
            offset = bounds[bound_index]

    @cached_property
    def _with_entities(self) -> array:
        return array("I", self._holding(b"&"))

    @cached_property
    def _ends(self) -> array:
        """The end index of each element: its end tag, its next sibling or its parent's end."""
        tags = self._tags
        ends = array("I", [len(tags)]) * len(tags)
        open_elements = []
        open_by_tag = defaultdict(lambda: [-1])

        def close_elements(outermost: int, position: int) -> None:
            while open_elements and open_elements[-1] >= outermost:
                element = open_elements.pop()
                open_by_tag[tags[element]].pop()
                ends[element] = position

        for position, tag in enumerate(tags):
            if tag is None or tag in _VOID_ELEMENTS:
                ends[position] = position
            elif tag[0] == "/":
                tag_stack = open_by_tag[tag[1:]]
                if open_elements and open_elements[-1] == tag_stack[-1]:
                    ends[open_elements.pop()] = position
                    tag_stack.pop()
                elif tag_stack[-1] >= 0:
                    close_elements(tag_stack[-1], position)
            else:
                siblings, parents = _IMPLIED_END_TAGS.get(tag, ((), ()))
                if (
                    siblings
                    and open_elements
                    and tags[open_elements[-1]] not in parents
                ):
                    scope_start = max(open_by_tag[parent][-1] for parent in parents)
                    for sibling in siblings:
                        if (open_sibling := open_by_tag[sibling][-1]) > scope_start:
                            close_elements(open_sibling, position)
                open_elements.append(position)
                open_by_tag[tag].append(position)
        return ends
