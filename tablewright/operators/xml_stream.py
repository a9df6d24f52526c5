"""Streaming XML record parser that runs on the executors.

The standard library parser is fed one chunk at a time. After each chunk, completed elements are searched for records
and removed from the tree, so only open elements stay in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

from tablewright.operators.documents import SplitFraming
from tablewright.sources.file_ranges import check_record_size

_HEAD_CHUNK_BYTES = 4_096


@dataclass(frozen=True)
class XmlRecords:
    """An XML document format whose records are identified by ``row_tag``.

    If the root matches ``row_tag`` case-insensitively, it is the only record. Otherwise, every exact match is a record.
    ``read`` extracts the ``fields`` from a record.
    """

    row_tag: str
    fields: Mapping[str, str]
    read: Callable[[Element], dict[str, Any]]

    def records(
        self, chunks: Iterable[bytes | str], framed: bool = False
    ) -> Iterator[dict[str, Any]]:
        """See ``DocumentFormat``. The parser already rejects a frame's closing tag unless it is at root level."""
        builder = ElementTree.TreeBuilder()
        wrapper = builder.start("holder", {})
        parser = ElementTree.XMLParser(target=builder)
        pending_size = 0
        try:
            for chunk in chunks:
                check_record_size(pending_size)
                parser.feed(chunk)
                finished = (
                    self._take_finished(wrapper[0])
                    if len(wrapper) and not self._is_record(wrapper[0].tag)
                    else []
                )
                pending_size = 0 if finished else pending_size + len(chunk)
                yield from (
                    self.read(record)
                    for element in finished
                    for record in element.iter(self.row_tag)
                )
            parser.close()
        except (ElementTree.ParseError, LookupError) as exc:
            raise ValueError(f"not well-formed XML: {exc}") from exc
        (root,) = wrapper
        yield from map(
            self.read, [root] if self._is_record(root.tag) else root.iter(self.row_tag)
        )

    def _is_record(self, root_tag: str) -> bool:
        return root_tag.lower() == self.row_tag.lower()

    def _take_finished(self, element: Element) -> list[Element]:
        """Detach and return fully parsed elements.

        Only an element's last child can still be open. A record keeps its children until it is fully parsed.
        """
        finished = []
        while len(element) and element.tag != self.row_tag:
            finished += element[:-1]
            del element[:-1]
            element = element[0]
        return finished

    def frame(self, head: bytes) -> SplitFraming | None:
        """See ``DocumentFormat``. Splits start at root children named like the one that is or contains the first record.

        The prefix is everything before the root's first child, so every split has the entity and namespace declarations.
        """
        parser = expat.ParserCreate()
        path = []
        child_offsets = []
        first_record_path = []

        def handle_start_element(tag: str, _: object) -> None:
            path.append(tag)
            if len(path) == 2:
                child_offsets.append(parser.CurrentByteIndex)
            if tag == self.row_tag and not first_record_path:
                first_record_path.extend(path)

        parser.StartElementHandler, parser.EndElementHandler = (
            handle_start_element,
            lambda _: path.pop(),
        )
        try:
            for start in range(0, len(head), _HEAD_CHUNK_BYTES):
                parser.Parse(head[start : start + _HEAD_CHUNK_BYTES])
                if first_record_path:
                    break
        except (expat.ExpatError, LookupError, ValueError):
            return None
        if len(first_record_path) < 2 or self._is_record(first_record_path[0]):
            return None
        root_tag, split_tag = (tag.encode() for tag in first_record_path[:2])
        start_tag_pattern = re.compile(rb"<%s[\s/>]" % re.escape(split_tag))

        def find_split_offset(window: bytes) -> int | None:
            return next(
                (match.start() for match in start_tag_pattern.finditer(window)), None
            )

        return SplitFraming(
            head[: child_offsets[0]], b"</%s>" % root_tag, find_split_offset
        )
