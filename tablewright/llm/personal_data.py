"""Finding and masking personal data, with DataFrame functions only.

A regular expression proposes spans, a validator confirms them, and the words around a span adjust its score. Every
row is handled where it is read. The work on a text grows in step with its length, however many matches it holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tablewright.llm.columns import let, sanitized_text

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "version",
    "serial",
    "isbn",
    "order",
    "invoice",
)
MIN_SCORE = 0.4

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Context words that indicate a credential.
SECRET_CONTEXT_WORDS = (
    "token",
    "key",
    "apikey",
    "secret",
    "password",
    "passwd",
    "credential",
    "authorization",
    "bearer",
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of counts with a Hillis-Steele (stride-doubling) scan."""

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    def scan(counts: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(counts) + 1).cast("int")), counts, scan_step
        )

    return let(values.cast("array<int>"), scan)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check whether ``value`` has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return F.length(_extract_digits(value)).between(12, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def is_iban(value: Column) -> Column:
    """Check whether ``value`` has 15 to 34 alphanumeric characters and a valid ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    chars = regexp_extract_all(
        concat(substr(value, lit(5)), left(value, lit(4))), lit("[A-Z0-9]"), 0
    )
    return size(chars).between(15, 34) & (
        aggregate(chars, lit(0), update_remainder) == 1
    )


def _iban_pattern() -> str:
    """Build an IBAN regex that stops at the country's length, or else falls back to matching up to the last group."""
    country_patterns = [
        f"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    ]
    fallback = "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return f"[A-Z](?<![A-Za-z0-9]{{2}})[A-Z][0-9]{{2}}(?:{'|'.join([*country_patterns, fallback])})(?![A-Za-z0-9])"


def looks_random(value: Column) -> Column:
    """Check whether ``value`` has at least two letter/digit transitions, which is typical of keys but not names."""
    return regexp_count(value, lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")) >= 2


def is_ip_address(value: Column) -> Column:
    """Check whether every octet of ``value`` is at most 255."""
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    """Check whether ``value`` has 9 to 15 digits."""
    return F.length(_extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Check whether ``value`` avoids the area, group and serial numbers that are never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. ``hint`` is a piece of text without which ``pattern`` need not be tried."""

    kind: str
    pattern: str
    score: float
    supporting_words: Sequence[str]
    confirm: Callable[[Column], Column] | None = None
    hint: str = ""


# The lookbehinds and possessive quantifiers do not change what matches. They keep the JVM's regex engine from taking
# quadratic time, or overflowing its stack, on a long run of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("email", "mail", "contact", "write"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("ip", "address", "host"),
        is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.6,
        ("card", "credit", "visa", "mastercard"),
        is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        ("phone", "tel", "call", "mobile"),
        is_phone_number,
        "+",
    ),
    Recognizer(
        "iban", _iban_pattern(), 0.7, ("iban", "account", "bank", "transfer"), is_iban
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social security"),
        is_social_security_number,
        "-",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+=*+",
        0.3,
        SECRET_CONTEXT_WORDS,
        looks_random,
    ),
)


def _keyword_indicator(context: Column, keywords: Sequence[str]) -> Column:
    alternation = "|".join(map(re.escape, keywords))
    return (
        context.rlike(rf"(?iu)(?:\b|_)(?:{alternation})(?:\b|_)").cast("int")
        if keywords
        else lit(0)
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find one recognizer's validated spans. Offsets are cumulative sums of the match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            )
            return _prefix_scan(lengths, lambda acc, length: acc + length)

        def build_span(end: Column, i: Column) -> Column:
            match = matches[i]
            context_size = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ", right(gaps[i], context_size), left(gaps[i + 1], context_size)
            )
            score = recognizer.score + SUPPORT * _keyword_indicator(
                context, recognizer.supporting_words
            )
            score = greatest(
                least(
                    score - DOUBT * _keyword_indicator(context, NEGATIVE_CONTEXT_WORDS),
                    lit(1.0),
                ),
                lit(0.0),
            )
            fields = {
                "start": end["characters"] - F.length(match),
                "rank": lit(rank),
                "end": end["characters"],
                "kind": lit(recognizer.kind),
                "score": F.round(score, 6),
                "byte_start": end["bytes"] - octet_length(match),
                "byte_end": end["bytes"],
            }
            is_valid = recognizer.confirm(match) if recognizer.confirm else lit(True)
            return when(
                is_valid, struct(*[value.alias(name) for name, value in fields.items()])
            )

        ends = arrays_zip(end_offsets(F.length), end_offsets(octet_length)).cast(
            "array<struct<characters: int, bytes: int>>"
        )
        return transform(ends, build_span)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return let(
        when(text.contains(recognizer.hint), candidates).otherwise(array()),
        matches_to_spans,
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans = concat(
        *[
            _find_recognizer_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    sorted_spans = sort_array(F.filter(spans, lambda span: span["score"] >= min_score))
    return transform(sorted_spans, lambda span: span.dropFields("rank"))


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: validated matches scoring at least ``min_score``, sorted by start and then recognizer order.

    Each span has ``start`` and ``end`` (in code points, end exclusive), ``kind``, ``score``, ``byte_start`` and
    ``byte_end``. Matches of one kind are leftmost and non-overlapping, and a match that fails validation is not retried
    at a shorter length. Different kinds may overlap. With the defaults, context never drops a valid email, IP address,
    card, phone number or IBAN, while a social security number or a secret needs a supporting word. Null or empty text
    has no spans. An existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans",
        let(sanitized_text(), lambda text: _find_spans(text, recognizers, min_score)),
    )


def _mask_spans(data: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return substring(data, start + 1, end - start).cast("string")

    def join_segments(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["byte_start"] >= prev_end,
                concat(slice_text(prev_end, span["byte_start"]), tag),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), F.length(data)),
        )

    return let(_prefix_scan(spans["byte_end"], greatest), join_segments)


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. Text without spans, including null, is left unchanged.
    """

    def apply_mask(text: Column, spans: Column) -> Column:
        return when(
            size(spans) > 0,
            let(text.cast("binary"), lambda data: _mask_spans(data, spans)),
        )

    def mask_text(text: Column) -> Column:
        return let(
            _find_spans(text, recognizers, min_score),
            lambda spans: apply_mask(text, spans),
        )

    masked = let(sanitized_text(), mask_text)
    return docs.withColumn("text", coalesce(masked, col("text")))
