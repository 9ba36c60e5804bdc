"""Detect PII (email addresses, IP addresses, card and phone numbers), including obfuscated forms.

A chain of transducers normalises the text: it converts homoglyphs and escape sequences to ASCII,
strips invisible characters, and replaces spelled-out digits and obfuscated at signs and dots with
their symbols. Each step records an offset map so that matches can be mapped back to the original
text. Spelled-out forms are recognised in English, German, French and Spanish.
Documents are processed within their input partition, with no shuffle.
"""

import html
import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache, partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermart.llm import arrays
from ordermart.llm.frames import Batches, map_batches, select_text_columns

PII_TYPES = ("email", "ip", "card", "phone")

_SCAN_BATCH_BYTES = 1 << 22
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("disguised", pa.bool_()),
    ]
)
_SPANS_SCHEMA = "doc_id long, spans array<struct<kind string, start long, end long, disguised boolean>>"

_EMAIL_LOCAL_CHARS = frozenset(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic letters, Greek letters and punctuation, paired with the ASCII characters they resemble.
_HOMOGLYPHS = (
    ("аеіјорсѕухАВЕІЈКМНОРСЅТХ", "aeijopcsyxABEIJKMHOPCSTX"),
    ("αινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopuABEZHIKMNOPTYX"),
    ("‐‑‒–−。", "-----."),
)
_NON_LATIN_PATTERN = re.compile("[^\x00-\x7f\xc0-\u024f]")
_INVISIBLE_CHARS_PATTERN = "[\xad\u200b-\u200f\u2060-\u2064\ufeff]+"
# HTML character references and URL-encoded "@", "+" and ".".
_ESCAPE_PATTERN = "&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus|nbsp|shy);|%(?:40|2[BbEe])"
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# The German, French and Spanish words for the digits, the dot and the plus sign.
_SPELLED_SYMBOLS = "0123456789.+"
_SPELLED_SYMBOL_NAMES = (
    "null eins zwei drei vier fünf sechs sieben acht neun punkt plus".split(),
    "zéro un deux trois quatre cinq six sept huit neuf point plus".split(),
    "cero uno dos tres cuatro cinco seis siete ocho nueve punto más".split(),
)
_NON_ENGLISH_AT_PATTERN = "arroba|arobase"
# A bare "at" is common in English, so it only matches before an obfuscated domain with a listed TLD.
_COMMON_TLD_PATTERN = "com|org|net|edu|gov|info|io|co|uk|de|fr|es|eu"

_DIGIT_NAME_PATTERN = "|".join(_DIGIT_NAMES)
_SYMBOL_BY_NAME = {
    name: symbol
    for names in _SPELLED_SYMBOL_NAMES
    for name, symbol in zip(names, _SPELLED_SYMBOLS)
}
_NON_ENGLISH_DOT_PATTERN = "|".join(
    name for name, symbol in _SYMBOL_BY_NAME.items() if symbol == "."
)
# Words like "un" and "null" are common, so require at least three consecutive digit words.
_SPELLED_NUMBER_PATTERN = "|".join(
    f"(?:{plus} )?(?:{'|'.join(digits)})(?:(?:[ -]| {dot} )(?:{'|'.join(digits)})){{2,}}"
    for *digits, dot, plus in _SPELLED_SYMBOL_NAMES
)
_OPENS, _CLOSES = r" ?[\[({<] ?", r" ?[\])}>] ?"
_OBFUSCATED_DOT_PATTERN = (
    rf"(?ai:{_OPENS}(?:dot|{_NON_ENGLISH_DOT_PATTERN}|\.){_CLOSES}| dot "
    rf"| (?:{_NON_ENGLISH_DOT_PATTERN}) (?=(?:{_COMMON_TLD_PATTERN})\b))"
)
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]++"
_OBFUSCATED_DOMAIN_PATTERN = rf"(?:{_DOMAIN_LABEL_PATTERN}(?:\.|{_OBFUSCATED_DOT_PATTERN}))*{_DOMAIN_LABEL_PATTERN}{_OBFUSCATED_DOT_PATTERN}(?ai:{_COMMON_TLD_PATTERN})\b"

# Any text containing PII, plain or obfuscated, matches this pattern. Other texts can be skipped.
_PREFILTER_PATTERN = (
    rf"(?i)[0-9@&]|[^\x00-\x7f\xc0-\x{{24f}}]|[\[({{<] ?(?:at|\.)"
    rf"|\b(?:{_DIGIT_NAME_PATTERN}|dot|{_NON_ENGLISH_DOT_PATTERN}|{_NON_ENGLISH_AT_PATTERN}|{_SPELLED_NUMBER_PATTERN})\b"
)


class Span(NamedTuple):
    """A PII match at code points [`start`, `end`); `disguised` if found only after normalisation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


class _Transducer(NamedTuple):
    pattern: re.Pattern
    output: Callable[[re.Match], str]


_TRANSDUCERS = (
    _Transducer(
        re.compile(_ESCAPE_PATTERN),
        lambda match: _replace_homoglyphs(html.unescape(unquote(match[0]))),
    ),
    _Transducer(re.compile(_INVISIBLE_CHARS_PATTERN), lambda _: ""),
    _Transducer(
        re.compile(rf"\b(?ai:{_SPELLED_NUMBER_PATTERN})\b"),
        lambda match: "".join(
            _SYMBOL_BY_NAME[name] for name in re.split("[ -]", match[0].lower())
        ),
    ),
    _Transducer(
        re.compile(
            rf"\b((?ai:{_DIGIT_NAME_PATTERN}))\b(?:[ -](?=(?ai:{_DIGIT_NAME_PATTERN})\b))?"
        ),
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    ),
    _Transducer(re.compile(r"\b(?ai:plus) (?=[0-9])"), lambda _: "+"),
    _Transducer(re.compile(r"(?<=[0-9]) (?ai:dash) (?=[0-9])"), lambda _: "-"),
    _Transducer(
        re.compile(
            rf"{_OPENS}(?ai:at|{_NON_ENGLISH_AT_PATTERN}|@){_CLOSES}| (?ai:{_NON_ENGLISH_AT_PATTERN}|@) (?=[A-Za-z])"
            rf"| (?ai:at) (?={_OBFUSCATED_DOMAIN_PATTERN})"
        ),
        lambda _: "@",
    ),
    _Transducer(re.compile(_OBFUSCATED_DOT_PATTERN), lambda _: "."),
)


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Return `doc_id` and the PII `spans` that `find_spans` detects in each row's `text`.

    With `redact`, also return `text` with each span replaced by its PII type, such as `[email]`.
    Null text is treated as empty and has no spans. Null and duplicate ids pass through unchanged.
    """
    schema = _SPANS_SCHEMA + (", text string" if redact else "")
    return map_batches(
        select_text_columns(docs), partial(_scan_batches, redact=redact), schema
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, ordered by type (as in `PII_TYPES`) and then by start offset.

    Plain spans are the leftmost non-overlapping matches of each type that pass validation: IP
    octets are at most 255, cards have 16 to 19 digits and pass the Luhn check, and phone numbers
    have 8 to 15 digits. An obfuscated span is added unless a plain span of its type contains it.
    """
    normalised, offset_maps = _normalise(text)
    spans = []
    for pii_type, detect in _DETECTORS.items():
        plain_ranges = list(detect(text))
        type_spans = [Span(pii_type, start, end) for start, end in plain_ranges]
        for start, end in detect(normalised) if normalised != text else ():
            for offset_map in reversed(offset_maps):
                start, end = offset_map.source(start)[0], offset_map.source(end - 1)[1]
            n_preceding = bisect_right(plain_ranges, (start, len(text)))
            if not n_preceding or plain_ranges[n_preceding - 1][1] < end:
                type_spans.append(Span(pii_type, start, end, disguised=True))
        spans += sorted(type_spans)
    return spans


def redacted(text: str, spans: list[Span]) -> str:
    """Mask each span with its PII type. Overlapping spans are merged and use the first one's type."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


class _OffsetMap:
    """A transducer's output text, with a mapping from output offsets to input offsets."""

    def __init__(self, text: str, transducer: _Transducer):
        # Per edit: the output start in `_starts`; (output end, input start, input end) in `_edits`.
        self._starts, self._edits = [0], [(0, 0, 0)]
        parts = []
        for match in transducer.pattern.finditer(text):
            output_end, _, input_end = self._edits[-1]
            parts += [text[input_end : match.start()], transducer.output(match)]
            self._starts.append(output_end + match.start() - input_end)
            self._edits.append((self._starts[-1] + len(parts[-1]), *match.span()))
        self.text = "".join([*parts, text[self._edits[-1][2] :]])

    def source(self, offset: int) -> tuple[int, int]:
        """Return the input range that produced the output character at `offset`."""
        output_end, start, end = self._edits[bisect_right(self._starts, offset) - 1]
        input_offset = end + offset - output_end
        return (start, end) if offset < output_end else (input_offset, input_offset + 1)


def _normalise(text: str) -> tuple[str, list[_OffsetMap]]:
    text, offset_maps = _replace_homoglyphs(text), []
    for transducer in _TRANSDUCERS:
        offset_maps.append(_OffsetMap(text, transducer))
        text = offset_maps[-1].text
    return text, offset_maps


def _replace_homoglyphs(text: str) -> str:
    """Replace each homoglyph with a single ASCII character, preserving offsets."""
    return (
        text.translate(_build_ascii_translation_table())
        if _NON_LATIN_PATTERN.search(text)
        else text
    )


@cache
def _build_ascii_translation_table() -> dict[int, str]:
    """Map the listed homoglyphs, Unicode digits and NFKC-equivalent characters to ASCII."""
    table = {}
    for char in _NON_LATIN_PATTERN.findall(
        "".join(map(chr, range(sys.maxunicode + 1)))
    ):
        replacement = str(
            unicodedata.decimal(char, unicodedata.normalize("NFKC", char))
        )
        if len(replacement) == 1 and replacement.isascii():
            table[ord(char)] = replacement
    for homoglyphs, ascii_chars in _HOMOGLYPHS:
        table.update(zip(map(ord, homoglyphs), ascii_chars, strict=True))
    return table


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email ranges by scanning back from "@", as a forward search is quadratic on long words."""
    last_end = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = match.start()
        while start > last_end and text[start - 1] in _EMAIL_LOCAL_CHARS:
            start -= 1
        if start < match.start():
            last_end = match.end()
            yield start, last_end


def _find_valid_matches(
    pattern: re.Pattern, passes: Callable[[str], bool], text: str
) -> Iterator[tuple]:
    return (match.span() for match in pattern.finditer(text) if passes(match[0]))


def _is_valid_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_valid_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_valid_phone(text: str) -> bool:
    return 8 <= sum(map(str.isdigit, text)) <= 15


_DETECTORS = {
    "email": _find_emails,
    "ip": partial(_find_valid_matches, _IP_PATTERN, _is_valid_ip),
    "card": partial(_find_valid_matches, _CARD_PATTERN, _is_valid_card),
    "phone": partial(_find_valid_matches, _PHONE_PATTERN, _is_valid_phone),
}


def _scan_batches(batches: Batches, redact: bool) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, "text", _SCAN_BATCH_BYTES):
        candidate_mask = pc.match_substring_regex(
            batch["text"], _PREFILTER_PATTERN
        ).to_pylist()
        spans_per_doc = [
            find_spans(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(batch["text"], candidate_mask)
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "spans": pa.array(spans_per_doc, pa.list_(_SPAN_TYPE)),
        }
        if redact:
            columns["text"] = list(
                map(redacted, batch["text"].to_pylist(), spans_per_doc)
            )
        yield pa.record_batch(columns)
