"""Tests for token files and SentencePiece encoding, checked against the reference tokenizer libraries."""

import zlib
from functools import cache
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ledgerloom.llm.kernels.addressable_codes import AddressableCodes
from ledgerloom.llm.kernels.fragment_cache import FragmentCache
from ledgerloom.llm.kernels.piece_model import PieceModel
from ledgerloom.llm.pieces import PieceCodec
from ledgerloom.llm.queries import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    piece_round_trip,
    token_files,
    resolve_tokenizer_path,
)
from ledgerloom.llm.token_files import (
    TokenFile,
    _get_cached_encoder,
    read_manifest,
    read_tokens,
    lookup_tokens,
    write_tokens,
)
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import collect_by_id, make_documents_df, generate_prose


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@cache
def piece_model():
    return PieceModel(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000])
def test_addressable_codes_support_random_access_and_range_reads(count):
    rng = np.random.default_rng(count)
    values = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        np.uint32
    )
    codes = AddressableCodes.of(values)
    indices = rng.permutation(count)
    assert (codes.at(indices) == values[indices]).all()
    for start, end in [(0, count), *np.sort(rng.integers(count + 1, size=(30, 2)))]:
        assert (codes.between(start, end) == values[start:end]).all()
    with pytest.raises(IndexError):
        codes.at([count])


def test_token_file_is_compact_and_rejects_corrupt_data():
    ids = (49_000 - np.random.default_rng(0).zipf(1.3, 50_000) % 3000).astype(np.uint32)
    content = TokenFile.pack(np.array([7]), ids, np.array([0, len(ids)]))
    assert len(content) < 1.6 * len(ids) and TokenFile(content).at(
        [49_999, 0]
    ).tolist() == [ids[-1], ids[0]]
    for corrupted in (content[:-8], b"x" + content[1:]):
        with pytest.raises(ValueError):
            TokenFile(corrupted)


def test_cache_eviction_does_not_change_token_ids():
    fragment_cache = FragmentCache(
        lambda words: [list(word.encode()) for word in words], max_bytes=500
    )
    for seed in range(6):
        words = generate_prose(seed % 3, 60).split()
        ids, offsets = fragment_cache.encode(pa.array(words), np.array([0, 60]))
        assert bytes(ids.tolist()) == "".join(words).encode() and offsets.tolist() == [
            0,
            len(ids),
        ]


@pytest.mark.parametrize("rare", [[], ["\x01", "a\x01"]])
def test_uncached_words_are_encoded_as_one_text_unless_they_contain_separator(
    monkeypatch, rare
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(
        "ledgerloom.llm.token_files.Tokenizer", Mock(from_str=lambda _: tokenizer_spy)
    )
    encoder, _ = _get_cached_encoder.__wrapped__("")
    tokenizer_spy.reset_mock()

    words = sorted(
        {
            *generate_prose(0, 200).split(),
            "\u00a0",
            "\u0301e",
            "ΟΔΟΣ",
            "it's",
            "<|endoftext|>",
            *rare,
        }
    )
    ids, offsets = encoder.encode(pa.array(words), np.arange(len(words) + 1))
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert [
        len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.mock_calls
    ] == ([1, len(words)] if rare else [1])


def test_stored_tokens_match_tokenizer_in_doc_id_order(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = {}
    start = 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        expected[doc_id], start = (
            start,
            len(ids),
            zlib.crc32(pack_token_ids(ids)),
        ), start + len(ids)
    assert (
        collect_by_id(token_files(spark, corpus_dir), "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_whitespace_preserving_tokenizer_writes_all_rows_across_multiple_files(
    spark, folder
):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    folder = folder / "tokens 100%"
    rows = [
        *[(1, "same  row\n")] * 2,
        (2, None),
        *((doc_id, generate_prose(doc_id, 50)) for doc_id in range(3, 20)),
        (None, "x"),
    ]
    write_tokens(
        make_documents_df(spark, rows[::-1]),
        folder,
        tokenizer_path,
        None,
        tokens_per_file=400,
    )
    folder.write_text("left-by-a-lost-task.dac", "never read")
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in rows]
    )
    stored_rows = collect_sorted_rows(read_tokens(folder), "start", "doc_id", "ids")
    assert [row[1:] for row in stored_rows] == [
        (doc_id, pack_token_ids(encoding.ids))
        for (doc_id, _), encoding in zip(rows, expected)
    ]

    token_stream = [token for encoding in expected for token in encoding.ids]
    assert read_manifest(folder).count() > 3
    assert collect_sorted_rows(
        lookup_tokens(folder, spark.range(-1, len(token_stream) + 1).toDF("position"))
    ) == list(enumerate(token_stream))
    with pytest.raises(FileExistsError):
        write_tokens(make_documents_df(spark, rows), folder, tokenizer_path, None)


@settings(derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text("the an▁\n\t<s>.=-1é", max_size=80)
        | st.text(" x", max_size=60),
        max_size=4,
    )
)
def test_bpe_merges_match_sentencepiece(texts):
    model = piece_model()
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        *map(model.library.encode, texts)
    ]
    assert model.decode(ids, offsets) == [text.replace("▁", " ") for text in texts]


@settings(derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 198, 172, 28_705]),
        min_size=1,
    )
)
@example([197, 1, 131])
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    model = piece_model()
    assert model.decode(np.array(ids), np.array([0, len(ids)])) == [
        model.library.decode(ids)
    ]


def test_piece_round_trip_matches_sentencepiece(spark, corpus_dir, texts):
    processor = piece_model().library
    encoded = {
        doc_id: processor.encode(text or "", add_bos=True, add_eos=True)
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (len(ids), sha256(pack_token_ids(ids)), sha256(processor.decode(ids)))
        for doc_id, ids in encoded.items()
    }
    assert (
        collect_by_id(
            piece_round_trip(spark, corpus_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_stored_ids_decode_in_separate_job(spark):
    codec = PieceCodec(
        spark, resolve_tokenizer_path(PIECE_MODEL), mark_ends=False, check_every=1
    )
    encoded_df = spark.createDataFrame(
        codec.encode(
            make_documents_df(spark, [(1, " Grüße\n😀"), (None, None)])
        ).toArrow()
    )
    assert collect_sorted_rows(codec.decode(encoded_df), "text", "decoded") == [
        (None, ""),
        (" Grüße\n😀",) * 2,
    ]


def test_rejects_non_bpe_model(spark, tmp_path):
    content = Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    # These bytes encode the model type and vocabulary size; patch the type from BPE to unigram.
    (tmp_path / "unigram.model").write_bytes(
        content.replace(b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01")
    )
    with pytest.raises(
        PythonException, match="differ from those of the sentencepiece library"
    ):
        PieceCodec(spark, tmp_path / "unigram.model").encode(
            make_documents_df(spark, [(1, generate_prose(0, 300))])
        ).collect()


@pytest.mark.parametrize("row", [1, 15, 39])
@pytest.mark.parametrize("step", ["encode", "decode"])
def test_sentencepiece_mismatch_in_any_row_raises(spark, monkeypatch, step, row):
    texts = [generate_prose(seed, 10) for seed in range(40)]
    # Inject a synthetic fault: one row returns the result for a different text.
    corrupted_texts = [*texts[:row], "another text", *texts[row + 1 :]]
    result = (
        piece_model().encode(pa.array(corrupted_texts))
        if step == "encode"
        else corrupted_texts
    )
    monkeypatch.setattr(PieceModel, step, lambda *_: result)
    with pytest.raises(ValueError, match="of the sentencepiece library"):
        PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))._encode(
            True, pa.record_batch({"text": texts})
        )
