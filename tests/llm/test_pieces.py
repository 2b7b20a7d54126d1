"""Test that the batched encoder produces the same token IDs as SentencePiece and that decoding restores the text."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from dayloom.llm.corpus import read_corpus_table
from dayloom.llm.piece_model import DEFAULT_MODEL, load_piece_model, parse_piece_model
from dayloom.llm.pieces import Encoder, decode_texts, encode_texts
from dayloom.llm.queries import piece_round_trip
from tests.llm.corpora import documents, make_edge_case_documents, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model_file(scores: dict[str, float], normalizer: bytes = b"") -> bytes:
    """Build a serialised SentencePiece unigram model with a synthetic vocabulary."""
    pieces = [
        encode_protobuf_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        for text, score in scores.items()
    ]
    entries = [
        encode_protobuf_field(1, piece)
        for piece in (encode_protobuf_field(1, b"<unk>") + b"\x18\x02", *pieces)
    ]
    return (
        b"".join(entries)
        + encode_protobuf_field(2, b"\x18\x01")
        + encode_protobuf_field(3, encode_protobuf_field(1, b"identity") + normalizer)
    )


def test_bpe_encoding_matches_sentencepiece_on_edge_cases(library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(259, len(library))
    ]
    texts = [
        "",
        " ",
        "a▁b ▁",
        "<s> <0x41> <unk>",
        "\0\n\t\r\n",
        "\U0001f600‍́ \U0010ffff",
        "ab" * 3000,
    ]
    texts += [
        *(character * n for character in " =-.a\r" for n in range(1, 70)),
        *pieces,
    ]
    texts += ["".join(rng.choices(pieces, k=5)) for _ in range(5000)]
    texts += ["".join(rng.choices("etaoin s", k=40)) for _ in range(2000)]
    assert Encoder(load_piece_model()).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = [
        "▁",
        *"abc",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(80)),
    ]
    model_proto = make_unigram_model_file(
        {piece: -rng.randint(1, 400) / 16 for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aaabbbccc  xé▁", k=rng.randrange(30))) for _ in range(2000)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert (
        Encoder(parse_piece_model(model_proto)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_rejects_model_with_normalisation_rules():
    with pytest.raises(ValueError, match="normalisation rules"):
        parse_piece_model(
            make_unigram_model_file(
                {"a": -1.0}, normalizer=encode_protobuf_field(2, b"rules")
            )
        )


def test_sample_documents_round_trip(spark, sample_dir, library):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    rows = piece_round_trip(spark, sample_dir).join(docs_df, "doc_id").collect()
    assert rows and all(
        row.round_trip and row.token_ids == library.encode(row.text) for row in rows
    )


def test_round_trip_check_detects_mismatch_without_encoding_twice(spark, capsys):
    encoded_df = encode_texts(
        documents(spark, ["a b", "a▁b", None]), load_piece_model(), check="is_same"
    )
    encoded_df.explain()
    assert capsys.readouterr().out.count("encoded(") == 1
    assert [row.is_same for row in sorted(encoded_df.collect())] == [True, False, True]


def test_edge_case_rows_round_trip(spark):
    model = load_piece_model()
    docs_df = make_edge_case_documents(spark).withColumn("token_ids", lit("old"))
    rows = decode_texts(encode_texts(docs_df, model), model, output="decoded").collect()
    assert len(rows) == docs_df.count()
    assert all(
        row.decoded == row.text and (row.token_ids is None) == (row.text is None)
        for row in rows
    )
    assert encode_texts(docs_df.limit(0), model).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, library):
    token_id_lists = [
        [1, *library.encode("Hi you"), 2],
        [0],
        [None],
        [-1, 10**6],
        [library.piece_to_id("<0xFF>")],
        [],
        None,
    ]
    rows = decode_texts(
        table(spark, enumerate(token_id_lists), "n long, token_ids array<int>"),
        load_piece_model(),
    ).collect()
    assert [row.text for row in sorted(rows)] == [
        "Hi you",
        "⁇ ",
        "⁇ ",
        "⁇  ⁇ ",
        "�",
        "",
        None,
    ]
