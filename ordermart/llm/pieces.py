"""Encode text and decode token ids with a SentencePiece model, without a shuffle.

The sentencepiece library loads the model and normalises the text; `viterbi` does the segmentation.
"""

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ordermart.llm import arrays
from ordermart.llm.frames import Batches, map_batches, select_text_columns
from ordermart.llm.viterbi import NO_PIECE, Lattice
from ordermart.llm.word_cache import WordCache

_SPACE_MARK = "▁"
_ENCODE_BATCH_BYTES = 1 << 21
_CACHE_CAPACITY_BYTES = 1 << 22
_DECODE_BATCH_IDS = 1 << 20


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Tokenize each row's `text`, returning `doc_id`, the token `ids` and their count `n_pieces`.

    With `verify`, also return `round_trip`: whether decoding the ids reproduces the text. The round
    trip fails if the model's normaliser changes the text, if a character has neither a piece nor a
    byte fallback, or if the text contains U+2581, which SentencePiece treats as a space.

    Null or empty text produces no tokens. Null and duplicate document ids pass through unchanged.
    """
    encode_fn = partial(
        _encode, content=_broadcast_model(docs, model_path), verify=verify
    )
    schema = "doc_id long, ids array<int>, n_pieces long"
    return map_batches(
        select_text_columns(docs),
        encode_fn,
        f"{schema}, round_trip boolean" if verify else schema,
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    Null arrays and control ids decode to an empty string. Null and out-of-vocabulary ids decode to
    the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    decode_fn = partial(
        _decode_batches, content=_broadcast_model(encoded_df, model_path)
    )
    return map_batches(ids_df, decode_fn, "doc_id long, text string")


class PieceModel:
    """A unigram or BPE model whose pieces contain no spaces other than leading ones.

    User-defined symbols are treated as regular pieces.
    """

    def __init__(self, content: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=content)
        all_ids = range(processor.get_piece_size())
        pieces = [
            processor.id_to_piece(id_).replace(_SPACE_MARK, " ") for id_ in all_ids
        ]
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        vocab = {
            pieces[id_]: id_
            for id_ in all_ids
            if not any(check(id_) for check in reserved_checks)
        }
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError(
                "the model has pieces that reach from one word into the next"
            )

        self._unknown = processor.unk_id()
        scores = np.array([processor.get_score(id_) for id_ in all_ids])
        self._lattice = Lattice(vocab, scores, self._unknown, _is_bpe(processor))
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._has_bytes = processor.is_byte(int(self._byte_ids[0]))
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._words = WordCache(self._encode_words, _CACHE_CAPACITY_BYTES)

        piece_bytes = [
            b"" if processor.is_control(id_) else pieces[id_].encode()
            for id_ in all_ids
        ]
        for byte, id_ in enumerate(self._byte_ids):
            piece_bytes[id_] = bytes([byte])
        piece_bytes[self._unknown] = processor.decode([self._unknown]).encode()
        self._spellings = pa.array(piece_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and each text's offset in it."""
        normalised = (
            self._library.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        unescaped = [
            (text or b"").replace(_SPACE_MARK.encode(), b" ") for text in normalised
        ]
        data, offsets = arrays.flatten_bytes(pa.array(unescaped, pa.binary()))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._words.encode(
            arrays.to_binary_array(data, word_offsets),
            np.searchsorted(word_offsets, offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each range of `ids` delimited by `offsets` into a string."""
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, piece_offsets = arrays.flatten_bytes(self._spellings.take(ids))
        raw_texts = arrays.to_binary_array(data, piece_offsets[offsets]).to_pylist()
        dummy_prefix = b" " if self._adds_space else b""
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        piece_ids = self._lattice.segment(
            code_points, np.searchsorted(char_starts, offsets)
        )

        id_at_byte = np.full(len(data), NO_PIECE, np.int32)
        is_unknown = piece_ids == self._unknown
        id_at_byte[char_starts] = piece_ids
        if self._has_bytes:
            char_widths = np.diff(char_starts, append=len(data))
            fallback_positions = arrays.ragged_range(
                char_starts[is_unknown], char_widths[is_unknown]
            )
            id_at_byte[fallback_positions] = self._byte_ids[data[fallback_positions]]
        else:
            id_at_byte[char_starts[1:][is_unknown[1:] & is_unknown[:-1]]] = NO_PIECE
        piece_positions = np.flatnonzero(id_at_byte != NO_PIECE)
        return id_at_byte[piece_positions], np.diff(
            np.searchsorted(piece_positions, offsets)
        )


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect BPE by trying unigram-only n-best encoding, since the model type is not exposed."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Broadcast the model file (bounded by vocabulary size), as executors may not have the path."""
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


_get_cached_model = lru_cache(maxsize=1)(PieceModel)


def _encode(batches: Batches, content: Broadcast, verify: bool) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, "text", _ENCODE_BATCH_BYTES):
        model = _get_cached_model(content.value)
        ids, offsets = model.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "ids": arrays.to_list_array(ids, offsets),
            "n_pieces": np.diff(offsets),
        }
        if verify:
            columns["round_trip"] = pc.equal(model.decode(ids, offsets), batch["text"])
        yield pa.record_batch(columns)


def _decode_batches(batches: Batches, content: Broadcast) -> Batches:
    for batch in batches:
        for start, end in arrays.chunk_ranges(
            arrays.flatten_list(batch["ids"])[1], _DECODE_BATCH_IDS
        ):
            ids, offsets = arrays.flatten_list(batch["ids"][start:end])
            texts = _get_cached_model(content.value).decode(
                ids.fill_null(NO_PIECE).to_numpy(), offsets
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][start:end], "text": texts})
