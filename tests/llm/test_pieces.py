import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.building import documents, odd_rows
from tillhouse.llm import pieces
from tillhouse.llm.corpus import read_table
from tillhouse.llm.piece_model import PieceType, PieceModel

FRAGMENTS = [
    "a",
    "b",
    "c",
    "the",
    " ",
    " " * 7,
    "▁",
    "\n",
    "é",
    "漢",
    "🙂",
    "<s>",
    "<0x41>",
    "<unk>",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
UNIGRAM_SCORES = {
    "▁": -2.1,
    "a": -3.03,
    "b": -3.3,
    "▁a": -2.5,
    "ab": -2.707,
    "bab": -4.9,
    "c": -5,
}


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values are int, float or bytes."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(number, value):
        if isinstance(value, bytes):
            return encode_varint(8 * number + 2) + encode_varint(len(value)) + value
        if isinstance(value, float):
            return encode_varint(8 * number + 5) + struct.pack("<f", value)
        return encode_varint(8 * number) + encode_varint(value)

    return b"".join(encode_field(*pair) for pair in fields)


def make_unigram_model(byte_fallback, trims_spaces):
    """Build a minimal unigram model with synthetic scores."""
    vocab = [
        ("<unk>", 0, PieceType.UNKNOWN),
        ("<s>", 0, PieceType.CONTROL),
        ("</s>", 0, PieceType.CONTROL),
    ]
    vocab += [
        (f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    vocab += [(text, score, PieceType.NORMAL) for text, score in UNIGRAM_SCORES.items()]
    fields = [
        (
            1,
            encode_protobuf_message(
                (1, text.encode()), (2, float(score)), (3, piece_type)
            ),
        )
        for text, score, piece_type in vocab
    ]
    trainer_spec = encode_protobuf_message((3, 1), (35, byte_fallback))
    normaliser_spec = encode_protobuf_message((4, trims_spaces))
    return PieceModel.parse(
        encode_protobuf_message(*fields, (2, trainer_spec), (3, normaliser_spec))
    )


def assert_tokenizer_parity(model):
    tokenizer = model.rebuild()
    reference = SentencePieceProcessor(model_proto=model.proto)
    encode = pieces.WordEncoder(model, pieces.make_tokenizers_backend(tokenizer))

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(TEXTS_STRATEGY)
    def check_parity(texts):
        expected = reference.encode(texts)
        assert encode(texts)[0].to_pylist() == expected
        assert tokenizer.decode_batch(expected) == [
            reference.decode(ids) for ids in expected
        ]

    check_parity()


def test_rebuilt_bpe_model_matches_sentencepiece(model, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_CACHED_WORDS", 20)
    assert model.encodes_words_alone
    assert_tokenizer_parity(model)


@pytest.mark.parametrize("trims_spaces", [False, True])
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_rebuilt_unigram_model_matches_sentencepiece(byte_fallback, trims_spaces):
    assert_tokenizer_parity(make_unigram_model(byte_fallback, trims_spaces))


def test_character_map_and_user_defined_symbols_are_rebuilt():
    symbol = encode_protobuf_message(
        (1, encode_protobuf_message((1, b"[b|a]"), (3, PieceType.USER_DEFINED)))
    )
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True
    )
    proto = (
        make_unigram_model(True, False).proto
        + symbol
        + normaliser.serialized_model_proto()
    )
    model = PieceModel.parse(proto)
    assert model.character_map and not model.encodes_words_alone
    texts = ["ａｂ\tﬁ\u3000①", "e\u0301 bab\n", "a[b|a]b [b|a]"]
    assert pieces.make_tokenizers_backend(model.rebuild())(
        texts
    ) == pieces.make_sentencepiece_backend(model)(texts)


def test_merge_order_for_consecutive_spaces_matches_sentencepiece(model):
    texts = [f"a{' ' * length}b" for length in range(100)]
    assert pieces.make_tokenizers_backend(model.rebuild())(
        texts
    ) == pieces.make_sentencepiece_backend(model)(texts)


def test_round_trips_full_documents_and_edge_case_rows(spark, small_dir, model):
    reference = SentencePieceProcessor(model_proto=model.proto)
    for docs_df in (
        read_table(spark, small_dir),
        documents(spark, odd_rows()),
        documents(spark, []),
    ):
        encoded_df = pieces.with_token_ids(docs_df, model)
        rows = encoded_df.withColumn(
            "again", pieces.decode_token_ids(col("token_ids"), model)
        ).collect()
        assert len(rows) == docs_df.count()
        for row in rows:
            assert row.token_ids == reference.encode(row.text or "")
            assert (row.again, row.n_tokens) == (row.text or "", len(row.token_ids))
            assert row.parity and row.round_trip


class FaultySplitModel(PieceModel):
    encodes_words_alone = True

    def __reduce__(self):
        return FaultySplitModel.parse, (self.proto,)


def test_parity_check_detects_per_word_encoding_mismatch(spark):
    # This synthetic piece spans two words, so encoding them separately yields different token ids.
    multiword_piece = encode_protobuf_message(
        (
            1,
            encode_protobuf_message(
                (1, "▁a▁b".encode()), (2, -1.0), (3, PieceType.NORMAL)
            ),
        )
    )
    model = FaultySplitModel.parse(
        make_unigram_model(True, False).proto + multiword_piece
    )
    docs_df = documents(spark, [(1, "b a b"), (2, "b a")])
    rows = pieces.with_token_ids(docs_df, model).orderBy("doc_id").collect()
    assert [rows[0].token_ids] != pieces.make_sentencepiece_backend(model)(
        [rows[0].text]
    )
    assert [(row.parity, row.round_trip) for row in rows] == [
        (False, True),
        (True, True),
    ]


def test_literal_whitespace_marker_fails_round_trip_check(spark, model):
    row = pieces.with_token_ids(documents(spark, [(1, "a▁b")]), model).first()
    assert row.parity and not row.round_trip


def test_decoding_skips_control_tokens_and_preserves_null(spark, model):
    (ids,) = pieces.make_sentencepiece_backend(model)(["the end"])
    ids_df = spark.createDataFrame(
        [([1, *ids, None, model.eos_id],), (None,)], "ids array<int>"
    )
    texts = ids_df.select(pieces.decode_token_ids(col("ids"), model)).collect()
    assert [text for (text,) in texts] == ["the end", None]
