"""Brute-force reference implementations of the operators. Documents are (doc_id, text) pairs."""

import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm.frames import tokenizer_path

Documents = list[tuple[int | None, str]]

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text: str) -> str:
    return text.encode().lower().decode()


def deduplicate_by_id(docs: Documents) -> Documents:
    """Keep the lexicographically greatest text for each non-null ID, sorted by ID."""
    return list(dict(sorted(doc for doc in docs if doc[0] is not None)).items())


def match_url_rules(pages: list[tuple]) -> list[tuple]:
    """Return (page_id, host, path, rule, action) for each page, using the longest matching rule."""
    rows = []
    for page_id, url in pages:
        host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = lower(host), slash + rest
        labels = host.split(".")
        suffixes = [".".join(labels[i:]) + path for i in range(len(labels))]
        matching_rules = [
            rule
            for rule in URL_RULES
            if any(suffix.startswith(rule) for suffix in suffixes)
        ]
        rule = max(matching_rules, key=len, default=None)
        rows.append((page_id, host, path, rule, URL_RULES.get(rule)))
    return rows


def sentence_pieces(docs: Documents) -> list[tuple]:
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    encoded = [(doc_id, text, tokenizer.encode(text)) for doc_id, text in docs]
    return [
        (doc_id, ids, len(ids), tokenizer.decode(ids) == text)
        for doc_id, text, ids in encoded
    ]


def repeated_passages(docs: Documents, window: int = 100) -> list[tuple]:
    rows, seen = [], set()
    for doc_id, text in deduplicate_by_id(docs):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        digest = sha256(
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )
        ).hexdigest()
        rows.append(
            (
                doc_id,
                len(data),
                removal_mask.count(b"x"),
                len(re.findall(b"x+", removal_mask)),
                digest,
            )
        )
    return rows


def license_notices(docs: Documents) -> list[tuple]:
    rows = []
    for doc_id, text in deduplicate_by_id(docs):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        matches = [
            (start, label)
            for phrase, label in zip(
                map(str.split, LICENSE_PHRASES), LICENSE_PHRASES.values()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        rows.append((doc_id, len(words), len(matches), *start_bounds, ",".join(labels)))
    return rows


def token_export(
    docs: Documents, name: str = "word_bpe_49k.json", end: int = 2
) -> list[tuple]:
    rows = []
    offset = 0
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for doc_id, text in deduplicate_by_id(docs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end]
        rows.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return rows


def near_copies(docs: Documents, length: int = 4) -> list[tuple]:
    shingles = {}
    for doc_id, text in deduplicate_by_id(docs):
        words = split_words(lower(text))
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[start : start + length]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return [
        (key, len(shingles[key]), min(members), key == min(members))
        for key, members in components.items()
    ]


def quality_verdicts(docs: Documents) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_words = len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in (0, 1, 2)
            }
        )
        symbol_count = len(re.findall("[#*$%&|<>]", text))
        counts = sum(map(len, words)), symbol_count, len(lines) - len(set(lines))
        rows.append(
            (
                doc_id,
                len(words),
                *counts,
                repeated_words,
                len(words) < 50 or 2 * repeated_words > len(words),
            )
        )
    return rows


def find_plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_digits = "".join(
            str(n * (1 + i % 2)) for i, n in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def personal_data_spans(docs: Documents) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        spans = find_plain_identifiers(text)
        pii_types = [span[0] for span in spans]
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        counts = map(pii_types.count, ("email", "ip", "card", "phone"))
        rows.append((doc_id, *counts, sha256(serialized.encode()).hexdigest()))
    return rows


def exact_copies(docs: Documents) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in deduplicate_by_id(docs):
        groups[sha256("".join(split_words(text)).encode()).hexdigest()].append(
            (-len(text), doc_id)
        )
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
        for digest, group in groups.items()
        for _, doc_id in group
    ]
