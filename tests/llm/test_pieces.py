import random
import struct
from pathlib import Path

import pytest
import sentencepiece

from deedbook.llm import queries
from deedbook.llm.pieces import Transducer, decode_tokens, encode_texts, load_transducer
from tests.llm.corpus import (
    assert_columns_pass_through,
    make_df,
    make_prose,
    read_documents,
    with_edge_case_rows,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def transducer():
    return load_transducer(queries.default_piece_model())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=queries.default_piece_model()
    )


def make_model_file(algorithm, scores, normaliser=b""):
    """Build a minimal SentencePiece model as serialized protobuf bytes."""

    def encode_field(field_number, payload):
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    special_pieces = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        ("</s>", 0, 3),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries = [
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in [
            *special_pieces,
            *((piece, score, 1) for piece, score in scores.items()),
        ]
    ]
    return (
        b"".join(entries)
        + encode_field(2, bytes([0x18, algorithm, 0x98, 0x02, 1]))
        + encode_field(3, normaliser)
    )


def test_token_ids_match_sentencepiece(spark, tmp_path, small_dir, library):
    rng = random.Random(1)
    random_texts = [
        library.decode(rng.choices(range(259, 32_000), k=60)).replace(" ", sep)
        for sep in ["", " ", "  "] * 100
    ]
    texts = [
        *random_texts,
        *(f"a{' ' * count}b" for count in range(70)),
        " ",
        "a▁ b ▁",
        "<s></s><0x41>",
        "\r\r\r;\r\n",
    ]
    texts += [
        "a" * 50_000,
        "語" * 20_000,
        make_prose(1, 100_000),
        Path(random.__file__).read_text(),
    ]
    rows = with_edge_case_rows(texts) + read_documents(small_dir)
    expected = [
        (doc_id, len(ids := library.encode(text or "")), ids, "▁" not in (text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.piece_ids(spark, write_tables(tmp_path, documents=rows)), expected
    )


def test_decoding_matches_sentencepiece(spark, transducer, library):
    rng = random.Random(2)
    sequences = [
        rng.choices(range(id_limit), k=rng.randrange(12))
        for id_limit in (400, 32_000)
        for _ in range(300)
    ]
    edge_cases = [(None, ""), ([-1, 32_000, None], " ⁇ " * 3)]
    rows = [(ids, library.decode(ids) if ids else "") for ids in sequences] + edge_cases
    decoded = decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>, text string"), transducer
    )
    assert collect_rows(decoded, "token_ids", "decoded") == rows


@pytest.mark.parametrize("algorithm", [1, 2])
@pytest.mark.parametrize(
    "normaliser", [b"", b"\x18\x00\x20\x00"], ids=["tidy spaces", "raw spaces"]
)
@pytest.mark.parametrize(
    "letters", ["abc", "abc▁"], ids=["within words", "across words"]
)
def test_custom_model_encoding_matches_sentencepiece(
    spark, algorithm, normaliser, letters
):
    rng = random.Random(algorithm)
    multichar_pieces = (
        rng.choice("▁abd") + "".join(rng.choices(letters, k=rng.randint(1, 3)))
        for _ in range(80)
    )
    model_proto = make_model_file(
        algorithm,
        {
            piece: -rng.randint(1, 60) / 4
            for piece in ["a", "b", "▁", *multichar_pieces]
        },
        normaliser,
    )
    texts = ["".join(rng.choices("aabbcd é", k=rng.randrange(30))) for _ in range(400)]
    encoded = encode_texts(make_df(spark, enumerate(texts)), Transducer(model_proto))
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert_same_rows(
        collect_rows(encoded, "doc_id", "token_ids"), list(enumerate(expected))
    )


def test_rejects_unsupported_models():
    for model_proto in (
        make_model_file(3, {"a": 0}),
        make_model_file(1, {"a": 0}, normaliser=b"\x12\x01x"),
    ):
        with pytest.raises(ValueError, match="supported"):
            Transducer(model_proto)


def test_handles_empty_tables_and_extra_columns(spark, transducer):
    assert decode_tokens(
        encode_texts(make_df(spark, []), transducer), transducer
    ).isEmpty()
    assert_columns_pass_through(
        lambda docs: encode_texts(docs, transducer),
        make_df(spark, [(1, "a b"), (2, None)]),
    )
