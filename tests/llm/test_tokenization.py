"""Tests for tokenization, checked against the SentencePiece library, brute force and exact round trips."""

import os
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import tokenization
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_corpus, generate_random_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return tokenization.PieceModel()


@pytest.fixture(scope="module")
def model_without_merges():
    return tokenization.PieceModel(follow_merges=False)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{tokenization.DEFAULT_MODEL}"
    )


def encode(model, texts):
    return model.encode(pa.array(texts, pa.string()).cast(pa.binary()))


def test_token_ids_match_sentencepiece_on_sample(model, library, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        "🛒 梦 ﬁ\t12",
        *model.ids,
        *[f"{char * count}a{char * count}" for char in " -a" for count in range(70)],
    ]
    assert encode(model, texts).to_pylist() == library.encode(texts)


@settings(database=None, deadline=None)
@given(
    st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    | st.text("aehnrst é=", min_size=20)
)
def test_token_ids_match_sentencepiece_on_arbitrary_text(model, library, text):
    assert encode(model, [text]).to_pylist() == [library.encode(text)]


@settings(database=None, deadline=None)
@given(st.text("aehnrst é", min_size=1, max_size=30))
def test_encoding_without_merges_finds_highest_scoring_segmentation(
    model_without_merges, library, text
):
    normalized = f" {text}".replace(" ", tokenization.SPACE_MARKER)
    best_scores = [0.0]
    for end in range(1, len(normalized) + 1):
        ids = [library.piece_to_id(normalized[start:end]) for start in range(end)]
        best_scores.append(
            max(
                prefix_score + library.get_score(piece_id)
                for prefix_score, piece_id in zip(best_scores, ids)
                if piece_id
            )
        )
    assert (
        sum(map(library.get_score, encode(model_without_merges, [text])[0].as_py()))
        == best_scores[-1]
    )


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁<s>a\n"), max_size=5))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(encode(model, texts)).cast(pa.string()).to_pylist() == texts


def write_unigram_model(path, scores):
    """Write a synthetic unigram model with byte fallback in SentencePiece's protobuf format, and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    special_pieces = [
        encode_piece("<unk>", 0, 2),
        *[encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)],
    ]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    normalizer_spec = encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    normal_pieces = [encode_piece(text, score, 1) for text, score in scores.items()]
    path.write_bytes(
        b"".join([*special_pieces, *normal_pieces, trainer_spec, normalizer_spec])
    )
    return str(path)


def test_unigram_scores_determine_token_ids_as_in_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    pieces = sorted(
        {
            *"▁abc",
            *["".join(rng.choices("▁abc", k=rng.randint(2, 4))) for _ in range(80)],
        }
    )
    texts = [generate_random_text(rng, 20, "aaabbbcccé") for _ in range(50)]
    make_corpus(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    results = []
    for name in ("one", "other"):
        path = write_unigram_model(
            tmp_path / name, {piece: rng.uniform(-9, -3) for piece in pieces}
        )
        results.append(
            collect_sorted_rows(
                tokenization.sentencepiece_tokens(spark, str(tmp_path), path),
                "doc_id",
                "token_ids",
            )
        )
        processor = sentencepiece.SentencePieceProcessor(path)
        for (_, ids), expected in zip(results[-1], processor.encode(texts)):
            assert ids == expected or sorted(ids) == sorted(expected)
    assert sum(left != right for left, right in zip(*results)) > 40


def test_edge_case_documents_round_trip(spark, model):
    rng = random.Random(1)
    rows = [
        (1, "the"),
        (1, "the"),
        (2, generate_random_text(rng, 400_000)),
        (3, "ab" * 200_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    encoded_df = tokenization.encode_documents(
        make_corpus(spark, rows), model
    ).persist()

    actual = {
        doc_id: rest
        for doc_id, *rest in collect_sorted_rows(
            encoded_df, "doc_id", "token_ids", "n_tokens", "round_trips"
        )
    }
    assert [actual[doc_id] for doc_id in (1, 9001, 9002)] == [
        [[272], 1, True],
        [None, 0, True],
        [[], 0, True],
    ]
    decoded_df = tokenization.decode_documents(encoded_df.drop("text"), model)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == collect_sorted_rows(
        make_corpus(spark, rows), "doc_id", "text"
    )
    assert (
        collect_sorted_rows(
            tokenization.encode_documents(make_corpus(spark, []), model)
        )
        == []
    )


def test_decodes_special_and_invalid_token_ids(spark, model):
    rows = [
        (1, [1, 272, None, 2]),
        (2, [0]),
        (3, [-1, 32_000]),
        (4, [model.byte_ids[0xC3]]),
    ]
    decoded_df = tokenization.decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), model
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (1, "the"),
        (2, "�"),
        (3, "��"),
        (4, "�"),
    ]


def test_all_sample_documents_round_trip(spark, sample_dir):
    tokens = tokenization.sentencepiece_tokens(spark, sample_dir).toPandas()
    assert (
        len(tokens) == 1000
        and tokens.round_trips.all()
        and tokens.n_tokens.equals(tokens.token_ids.map(len))
    )
