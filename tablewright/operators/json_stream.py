"""Streaming parser that decodes the records of a JSON array one at a time. Runs on the executors.

This module only tracks the outermost brackets and the commas between records. Values are parsed by the standard library
decoder, configured to preserve the original text of numbers.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Any

from tablewright.operators.documents import SplitFraming
from tablewright.sources.file_ranges import check_record_size

# A candidate split offset is accepted if it is followed by this many bytes of consecutive records.
PROBE_BYTES = 1 << 16

_SPACE = re.compile(r"[ \t\n\r]*")
_BETWEEN_OBJECTS = re.compile(r"\}\s*,\s*(?=\{)")
_DOCUMENT_END = re.compile(r"\s*(?:,|\]\s*\}?)?\s*\Z")
# The decoder reports a truncated value either within this many characters of the end or as an unterminated string.
_MAX_TOKEN_LENGTH = 12
# Key of the sentinel record that ends a framed split, used to verify that the array it closes is the records array.
_END_SENTINEL = "closing-5f0c7b6e9a1d4c38"


class RawNumber(str):
    """The original text of a JSON number."""


@dataclass(frozen=True)
class JsonRecords:
    """Document format for a JSON array of objects, either at the top level or under the key ``envelope``.

    For duplicate keys, the last value is used. ``read`` extracts the ``fields`` from a parsed record and its raw text.
    """

    envelope: str | None
    fields: Mapping[str, str]
    read: Callable[[dict[str, Any], str], dict[str, Any]]

    def records(
        self, chunks: Iterable[bytes | str], framed: bool = False
    ) -> Iterator[dict[str, Any] | None]:
        """See ``DocumentFormat``."""
        buffer = _TextBuffer(chunks)
        has_records = False
        saw_sentinel = False
        key_hint = "" if self.envelope is None else f" or under the key {self.envelope}"
        structure_error = ValueError(
            f"expected an array of objects, at the top{key_hint}"
        )
        is_root_array = buffer.peek() == "["
        for index, is_array in enumerate(self._candidates(buffer)):
            if index:
                yield None
            has_records = is_array
            for _ in buffer.entries("[]") if is_array else ():
                record, raw_text = buffer.value()
                has_records &= isinstance(record, dict)
                saw_sentinel = has_records and _END_SENTINEL in record
                if has_records and not saw_sentinel:
                    yield self.read(record, raw_text)
                elif is_root_array and not has_records:
                    raise structure_error
        if buffer.peek():
            raise buffer.error("Extra data")
        if not has_records or saw_sentinel != framed:
            raise structure_error

    def _candidates(self, buffer: _TextBuffer) -> Iterator[bool]:
        """Yield whether each value expected to hold the records is an array. If so, ``buffer`` is at its start."""
        if buffer.peek() == "[":
            yield True
            return
        for _ in buffer.entries("{}"):
            if buffer.peek() != '"':
                raise buffer.error("Expecting a key")
            key, _ = buffer.value()
            buffer.take(":")
            is_array = buffer.peek() == "["
            if key == self.envelope:
                yield is_array
            if not (key == self.envelope and is_array):
                for _ in buffer.entries("[]") if is_array else [None]:
                    buffer.value()

    def frame(self, head: bytes) -> SplitFraming | None:
        """See ``DocumentFormat``."""
        first_byte = head.removeprefix(codecs.BOM_UTF8).lstrip()[:1]
        suffix = b'{"%s":0}]' % _END_SENTINEL.encode()
        if json.detect_encoding(head) not in ("utf-8", "utf-8-sig"):
            return None
        if first_byte == b"{" and self.envelope is not None:
            return SplitFraming(
                b"{%s:[" % json.dumps(self.envelope).encode(),
                suffix + b"}",
                _find_split_offset,
            )
        return (
            SplitFraming(b"[", suffix, _find_split_offset)
            if first_byte == b"["
            else None
        )


def _find_split_offset(window: bytes) -> int | None:
    """Return the offset of the first long run of consecutive objects, or ``None`` if none is found.

    This heuristic assumes that arrays nested in a record are short and that string contents do not parse as JSON.
    """
    text = window.decode("latin-1")
    decoder = json.JSONDecoder()
    pos = 0
    while boundary := _BETWEEN_OBJECTS.search(text, pos):
        split_offset = pos = boundary.end()
        try:
            while boundary and pos < split_offset + PROBE_BYTES:
                pos = decoder.raw_decode(text, boundary.end())[1]
                boundary = _BETWEEN_OBJECTS.match(text, pos - 1)
        except json.JSONDecodeError as error:
            boundary = pos > split_offset and _is_truncation_error(error)
        except (ValueError, RecursionError):
            return None
        if boundary or _DOCUMENT_END.match(text, pos):
            return split_offset
    return None


def _is_truncation_error(error: json.JSONDecodeError) -> bool:
    return (
        error.msg.startswith("Unterminated string")
        or error.pos >= len(error.doc) - _MAX_TOKEN_LENGTH
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class _TextBuffer:
    """Buffer of unconsumed document text that loads another chunk whenever a value extends past its end."""

    def __init__(self, chunks: Iterable[bytes | str]) -> None:
        chunks = iter(chunks)
        first_chunk = next(chunks, "")
        self.chunks = chain([first_chunk], chunks)
        if isinstance(first_chunk, bytes):
            self.chunks = codecs.iterdecode(
                self.chunks, json.detect_encoding(first_chunk), "surrogatepass"
            )
        self.decode = json.JSONDecoder(
            parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_constant
        ).raw_decode
        self.text, self.place, self.dropped = "", 0, 0

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at end of input."""
        while True:
            self.place = _SPACE.match(self.text, self.place).end()
            if self.place < len(self.text) or not self._grow():
                return self.text[self.place : self.place + 1]

    def take(self, allowed: str) -> str:
        """Consume and return the next character, which must be one of ``allowed``."""
        if not (char := self.peek()) or char not in allowed:
            raise self.error(f"Expecting {' or '.join(allowed)}")
        self.place += 1
        return char

    def entries(self, brackets: str) -> Iterator[None]:
        """Yield before each entry between a pair of ``brackets``. The caller must consume the entry."""
        opening, closing = brackets
        self.take(opening)
        delimiter = self.take(closing) if self.peek() == closing else ","
        while delimiter == ",":
            yield
            delimiter = self.take("," + closing)

    def value(self) -> tuple[Any, str]:
        """Decode the next value and return it with its raw text."""
        self.peek()
        while True:
            try:
                value, end = self.decode(self.text, self.place)
            except json.JSONDecodeError as error:
                if not (_is_truncation_error(error) and self._grow()):
                    self.place = error.pos
                    raise self.error(error.msg.removesuffix(" at")) from None
            else:
                may_be_truncated = (
                    isinstance(value, RawNumber)
                    and end >= len(self.text) - _MAX_TOKEN_LENGTH
                )
                if not (may_be_truncated and self._grow()):
                    start, self.place = self.place, end
                    return value, self.text[start:end]

    def error(self, message: str) -> ValueError:
        return ValueError(f"{message} at character {self.dropped + self.place}")

    def _grow(self) -> bool:
        check_record_size(len(self.text) - self.place)
        if (chunk := next(self.chunks, None)) is None:
            return False
        self.text, self.place, self.dropped = (
            self.text[self.place :] + chunk,
            0,
            self.dropped + self.place,
        )
        return True
