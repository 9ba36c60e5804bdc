"""Encode text to token ids with the tokenizers library, caching per word where that is safe."""

import json
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordermart.llm import arrays
from ordermart.llm.word_cache import WordCache

# Config of a tokenizer that lowercases, drops whitespace and splits out runs of letters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_TRAILING_PUNCTUATION = b".,;:!?"
_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())
# The Latin, Greek and Cyrillic Unicode blocks. No two of their letters compose under NFC.
_ALPHABET_CODE_POINTS = range(0x530)


class TextEncoder:
    """Encoder built from `tokenizer.json` content. Never adds special tokens, pads or truncates."""

    def __init__(self, description: str):
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize_word = self._tokenizer.model.tokenize
        self._words = None
        if _supports_per_word_encoding(json.loads(description)):
            self._words = WordCache(self._encode_words)
            self._spellings = _build_letter_encodings(self._tokenizer)
            self._is_plain = re.compile(
                f"[{''.join(map(chr, self._spellings))}]+"
            ).fullmatch

    def id_count(self) -> int:
        """Return the maximum token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offset."""
        if self._words:
            return self._words.encode(*_split_words(texts))
        ids, counts = _flatten(map(self._encode_text, texts.to_pylist()))
        return ids, arrays.lengths_to_offsets(counts)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        texts = words.view(pa.string()).to_numpy(zero_copy_only=False)
        return _flatten(map(self._encode_word, texts))

    def _encode_word(self, word: str) -> list[int]:
        # Fast path: for plain letters, normalisation and pre-tokenization are a per-letter mapping.
        if self._is_plain(word):
            return [
                token.id
                for token in self._tokenize_word(word.translate(self._spellings))
            ]
        return self._encode_text(word)


def _build_letter_encodings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that does not split a word to its normalised, pre-tokenized form."""
    encodings = {}
    for letter in filter(str.isalpha, map(chr, _ALPHABET_CODE_POINTS)):
        normalised = tokenizer.normalizer.normalize_str(f"a{letter}a")
        (encoded, _), *extra_splits = tokenizer.pre_tokenizer.pre_tokenize_str(
            normalised
        )
        if not extra_splits:
            encodings[ord(letter)] = encoded[1:-1]
    return encodings


def _supports_per_word_encoding(description: dict) -> bool:
    """Check whether encoding the parts from `_split_words` matches encoding the whole text."""
    word_chars = set(map(chr, range(33, 127))) - set(_TRAILING_PUNCTUATION.decode())
    return (
        (description["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (description["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and not description["model"].get("dropout")
        and all(
            set(token["content"]) <= word_chars and not token["content"].isalpha()
            for token in description["added_tokens"]
        )
    )


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split on whitespace and before trailing punctuation. Return parts and per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    _, lengths, text_offsets = arrays.word_spans(data, offsets)
    data = arrays.without(data, arrays.WHITESPACE)
    word_offsets = arrays.lengths_to_offsets(lengths)
    last_pos = word_offsets[1:] - 1
    to_split = np.flatnonzero(
        arrays.is_in_byte_set(data[last_pos], _TRAILING_PUNCTUATION) & (lengths > 1)
    )
    to_split = to_split[arrays.is_in_byte_set(data[last_pos[to_split] - 1], _LETTERS)]
    parts = arrays.to_binary_array(
        data, np.insert(word_offsets, to_split + 1, last_pos[to_split])
    )
    return parts, text_offsets + np.searchsorted(to_split, text_offsets)


def _flatten(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    values, counts = array("i"), array("q")
    for ids in id_lists:
        values.fromlist(ids)
        counts.append(len(ids))
    return np.asarray(values), np.asarray(counts)
