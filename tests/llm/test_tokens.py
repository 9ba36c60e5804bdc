"""Tests for both tokenizers against their reference libraries, and for the token file format."""

import random
import re
import struct
from collections import Counter
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm import arrays, varbyte
from ordermart.llm.frames import tokenizer_path
from ordermart.llm.pieces import PieceModel, decode_pieces, encode_pieces
from ordermart.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from ordermart.llm.token_files import read_token_files, write_token_files
from ordermart.llm.token_ids import TextEncoder
from ordermart.llm.word_cache import WordCache
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import make_df, values

UNIGRAM, BPE = 1, 2
many_cases = settings(max_examples=150, deadline=None, database=None)


def encode_per_text(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def build_sentencepiece_model(scores: dict[str, int], model_type: int) -> bytes:
    """Serialize a synthetic SentencePiece model protobuf with <unk> and the given pieces."""
    model_proto = b""
    for piece, score in {"<unk>": 0, **scores}.items():
        piece_bytes = piece.encode()
        is_unknown = piece == "<unk>"
        entry = struct.pack(
            f"<BB{len(piece_bytes)}sBfBB",
            10,
            len(piece_bytes),
            piece_bytes,
            21,
            score,
            24,
            1 + is_unknown,
        )
        model_proto += bytes([10, len(entry)]) + entry
    return model_proto + bytes([18, 2, 24, model_type])


@pytest.fixture(scope="module")
def piece_models():
    model_proto = Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.fixture(scope="module")
def word_tokenizers():
    tokenizer_json = Path(tokenizer_path(WORD_TOKENIZER)).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@many_cases
@given(st.lists(st.text() | st.text("aeinrst  \r\n.=-▁é"), max_size=5))
def test_viterbi_encoding_matches_reference(piece_models, texts):
    model, reference = piece_models
    assert encode_per_text(model, texts) == [reference.encode(text) for text in texts]


def test_encoding_of_concatenated_pieces_matches_reference(piece_models):
    model, reference = piece_models
    pieces = [reference.id_to_piece(id_) for id_ in range(reference.get_piece_size())]
    texts = [left + right for left, right in zip(pieces, pieces[7:] + pieces[:7])] + [
        "a" * 5000
    ]
    assert encode_per_text(model, texts) == reference.encode(texts)


@many_cases
@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
@given(
    st.dictionaries(
        st.from_regex(r"\A[▁ab][ab]{1,3}\Z"), st.integers(-6, -1), max_size=25
    ),
    st.lists(st.text("aaabbb z", max_size=25), max_size=5),
)
def test_random_vocabulary_with_tied_scores_matches_reference(kind, scores, texts):
    model_proto = build_sentencepiece_model({"▁": -3, "a": -3, "b": -3, **scores}, kind)
    reference = SentencePieceProcessor(model_proto=model_proto)
    texts = [*texts, re.sub("[ z]", "", "".join(texts)) * 20]
    assert encode_per_text(PieceModel(model_proto), texts) == [
        reference.encode(text) for text in texts
    ]


def test_decoding_round_trips_and_handles_invalid_ids(spark):
    model_path = tokenizer_path(PIECE_MODEL)
    decoded_df = decode_pieces(
        encode_pieces(make_documents_df(spark, EDGE_CASE_TEXTS), model_path), model_path
    )
    assert values(decoded_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    id_lists = [None, [], [1, 2], [3 + 0xFF], [None], [10**10]]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id long, ids array<long>", enumerate(id_lists)), model_path
    )
    assert [text.strip() for _, text in values(decoded_df)] == [
        "",
        "",
        "",
        "�",
        "⁇",
        "⁇",
    ]


@many_cases
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aJs'.,!1é\u030c \n\xa0Σ", "<|endoftext|>"]) | st.text()
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_tokenizers, texts):
    encoder, reference = word_tokenizers
    assert encode_per_text(encoder, texts) == [
        reference.encode(text).ids for text in texts
    ]


def test_word_encoding_matches_reference_across_unicode_scripts(word_tokenizers):
    encoder, reference = word_tokenizers
    rng = random.Random(0)
    characters = [chr(code_point) for code_point in range(0x600)]
    texts = [f"{char} {char}{char} a{char} {char}a ΑΣ{char}" for char in characters]
    texts += [
        "".join(rng.choices(characters, k=rng.randint(2, 5))) for _ in range(20_000)
    ]
    assert encode_per_text(encoder, texts) == [
        reference.encode(text).ids for text in texts
    ]


def check_small_cache_and_get_misses() -> list[bytes]:
    """Verify a small cache that uses each word's bytes as token IDs, and return its misses."""
    misses = []

    def encode_as_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        misses.extend(words := words.to_pylist())
        return np.frombuffer(b"".join(words), np.uint8), np.array(
            [len(word) for word in words]
        )

    cache = WordCache(encode_as_bytes, capacity=40)
    for i in range(50):
        words = [b"the", b"word%d" % i, b"word%d" % (i // 2)]
        ids, offsets = cache.encode(pa.array(words), np.array([0, 1, 3]))
        assert bytes(ids.tolist()) == b"".join(words) and offsets[1] == 3
    return misses


def test_full_cache_evicts_words_and_returns_correct_ids():
    misses = check_small_cache_and_get_misses()
    assert misses.count(b"the") == 1 and len(misses) > len(set(misses))


@pytest.mark.parametrize("shared", [0, 2**64 - 1])
def test_cache_returns_correct_ids_on_hash_collision(monkeypatch, shared):
    def constant_hash(
        data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return np.full(len(starts), shared, np.uint64)

    monkeypatch.setattr(arrays, "hash_spans", constant_hash)
    assert len(check_small_cache_and_get_misses()) > 50


@many_cases
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_varbyte_round_trips_with_minimal_length(numbers):
    control, data = varbyte.encode(np.array(numbers, np.uint32))
    assert len(data) == sum(
        max((number.bit_length() + 7) // 8, 1) for number in numbers
    )
    assert varbyte.decode(control, data, len(numbers)).tolist() == numbers


def test_token_files_match_documented_binary_format(spark, tmp_path, word_tokenizers):
    output_dir = tmp_path / "tokens"
    write_token_files(
        make_documents_df(spark, ["b a b a b"]),
        str(output_dir),
        tokenizer_path(WORD_TOKENIZER),
        2,
    )
    ids_by_frequency = [
        id_ for id_, _ in Counter(word_tokenizers[1].encode("b a b").ids).most_common()
    ]
    assert np.fromfile(output_dir / "ids_by_rank.bin", "<u4")[:3].tolist() == [
        *ids_by_frequency,
        2,
    ]
    (part_file,) = output_dir.glob("blocks/*/part-*")
    header = b"TKB2" + struct.pack("<QIIIqI", 0, 1, 6, 6, 0, 6)
    assert (
        part_file.read_bytes()
        == header + bytes([0, 0]) + bytes([0, 1, 0, 1, 0, 2]) + b"\x1eEND\n"
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []),
            str(output_dir),
            tokenizer_path(WORD_TOKENIZER),
            2,
        )


def test_token_file_is_splittable_when_blocks_contain_delimiter(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    session = spark.newSession()
    # Craft document IDs whose serialized bytes contain the block delimiter.
    delimiter_variants = (b"\x1eEND", b"\x1eEND\n", b"\x1e\x1eEND\n", b"\x1eEND\x1eEND")
    doc_ids = [
        *range(300),
        *(int.from_bytes(variant, "little") for variant in delimiter_variants),
    ]
    rows = [
        (doc_id, generate_text(random.Random(doc_id % 9), 900)) for doc_id in doc_ids
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows).coalesce(1)
    write_token_files(docs_df, output_dir, tokenizer_path(WORD_TOKENIZER), 2)
    session.conf.set("spark.sql.files.maxPartitionBytes", "70k")
    actual_df = read_token_files(session, output_dir).withColumn("ids", F.crc32("ids"))
    assert values(actual_df) == brute_force.token_export(rows)
    assert len(list(tmp_path.glob("tokens/blocks/*/part-*"))) == 1
    assert actual_df.select(F.spark_partition_id()).distinct().count() > 3


def test_byte_bpe_with_large_ids_round_trips_across_multiple_files(
    spread_spark, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    tokenizer_name = "byte_bpe_50k.json"
    texts = [text or "" for _, text, _ in reversed(make_edge_case_documents())]
    write_token_files(
        make_documents_df(spread_spark, texts),
        output_dir,
        tokenizer_path(tokenizer_name),
        70_000,
        1,
    )
    index = values(
        spread_spark.read.parquet(f"{output_dir}/index"), "file", "first_doc_id"
    )
    assert len(index) > 5 and index == sorted(index, key=lambda row: row[1])
    actual_df = read_token_files(spread_spark, output_dir).withColumn(
        "ids", F.crc32("ids")
    )
    assert values(actual_df) == brute_force.token_export(
        list(enumerate(texts)), tokenizer_name, 70_000
    )


@pytest.mark.parametrize(
    ("partitions", "first_ids"),
    [
        ([range(40, 90, 2), range(-9, 40)], [-9, 40]),
        (
            [[*range(20), *range(50, 60)], [*range(60, 70), *range(20, 50)]],
            [0, 20, 50, 60],
        ),
        ([range(0, 70, 2), range(1, 70, 2)], [0]),
        ([range(69, -1, -1)], [0]),
    ],
)
def test_writer_preserves_long_sorted_runs_and_sorts_other_input(
    spark, tmp_path, partitions, first_ids
):
    output_dir = str(tmp_path / "tokens")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.unionOutputPartitioning", "false")
    partition_rows = [
        [(doc_id, generate_text(random.Random(doc_id), 900)) for doc_id in doc_ids]
        for doc_ids in partitions
    ]
    partition_dfs = (
        make_df(session, "doc_id long, text string", rows).coalesce(1)
        for rows in partition_rows
    )
    write_token_files(
        reduce(DataFrame.union, partition_dfs),
        output_dir,
        tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert (
        values(session.read.parquet(f"{output_dir}/index"), "first_doc_id") == first_ids
    )
    actual_df = read_token_files(session, output_dir).withColumn("ids", F.crc32("ids"))
    assert values(actual_df) == brute_force.token_export(sum(partition_rows, []))
