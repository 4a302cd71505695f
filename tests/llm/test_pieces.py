import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starforge.llm import queries
from starforge.llm.piece_model import load_piece_model
from starforge.llm.pieces import PieceEncoder, decode_ids, decode_pieces, encode_pieces
from tests.llm.support import (
    make_documents,
    odd_rows,
    read_texts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan, make_df


@pytest.fixture(scope="module")
def model():
    return load_piece_model(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


def write_model(path, model_type, seed, byte_fallback=False):
    """Write a synthetic model over a three-letter alphabet, with integer scores that often tie."""
    rng = random.Random(seed)
    proto = ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=ModelProto.SentencePiece.BYTE)
    multi_char_pieces = {
        "".join(rng.choices("abc▁", k=rng.randint(2, 4))) for _ in range(90)
    }
    for piece in sorted(multi_char_pieces | set("abc▁")):
        proto.pieces.add(piece=piece, score=-rng.randint(1, 9))
    path.write_bytes(proto.SerializeToString())
    return str(path)


def test_sample_document_piece_ids_match_sentencepiece(spark, medium_data, library):
    texts = read_texts(medium_data)
    encoded_rows = queries.piece_encoding(spark, medium_data).toArrow().to_pylist()
    assert len(encoded_rows) == len(texts)
    for row in encoded_rows:
        assert row["piece_ids"] == library.encode(texts[row["doc_id"]])
        assert row["round_trips"] and row["decoded_text"] == texts[row["doc_id"]]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text() | st.text(" \n\r=-aeht.▁", max_size=80), min_size=1, max_size=6)
)
def test_encode_and_decode_match_sentencepiece_for_arbitrary_text(
    model, library, encoder, texts
):
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == library.encode(texts)
    assert decode_ids(model, ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("seed", range(4))
def test_tie_breaking_and_unknown_characters_match_sentencepiece(tmp_path, kind, seed):
    path = write_model(
        tmp_path / "small.model", kind, seed, byte_fallback=seed % 2 == 1
    )
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaabbbccc é日", k=rng.randint(0, 40))) for _ in range(300)
    ]
    texts.append("".join(rng.choices("abc", k=5000)))
    actual = PieceEncoder(load_piece_model(path)).encode(pa.array(texts))
    assert actual.to_pylist() == sentencepiece.SentencePieceProcessor(path).encode(
        texts
    )


def test_edge_case_rows_round_trip_without_shuffle(spark, model, library):
    rows = odd_rows()
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    decoded_df = decode_pieces(encode_pieces(docs_df, model), model)
    assert decoded_df.columns == [*docs_df.columns, "decoded_text"]
    result_df = decoded_df.select("doc_id", "piece_ids", "decoded_text", "_fields")
    assert_rows_equal(
        result_df,
        [
            (doc_id, library.encode(text or ""), text or "", "mine")
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in get_final_plan(result_df)


def test_decodes_null_control_and_invalid_ids(spark, model, library):
    hello_id, invalid_byte_id = library.piece_to_id(["▁Hello", "<0xFF>"])
    id_lists = [
        None,
        [],
        [library.bos_id(), hello_id, library.eos_id()],
        [hello_id, None, 10**6],
        [invalid_byte_id],
    ]
    decoded_df = decode_pieces(
        make_df(spark, "piece_ids array<int>", *zip(id_lists)), model
    )
    assert [row.decoded_text for row in decoded_df.collect()] == [
        "",
        "",
        "Hello",
        "Hello ⁇  ⁇ ",
        "�",
    ]


def test_empty_table(spark, model):
    assert encode_pieces(make_documents(spark, []), model, decode=True).collect() == []


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(ValueError, match="neither"):
        load_piece_model(
            write_model(tmp_path / "words.model", TrainerSpec.WORD, seed=0)
        )
