import math
import os
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_long_text,
    generate_text,
)
from tests.support import create_df
from tillworks.llm.pieces import BYTE, Piece, UnigramTokenizer, read_pieces
from tillworks.llm.queries import MODEL_FILE
from tillworks.llm.trie import DoubleArrayTrie

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
examples = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def pieces() -> list[Piece]:
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


@pytest.fixture(scope="module")
def tokenizer(pieces) -> UnigramTokenizer:
    return UnigramTokenizer.of(pieces)


def build_unigram_model(pieces: list[Piece]) -> bytes:
    """Serialize a SentencePiece unigram model with byte fallback and no normalization."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    serialized_pieces = [
        encode_field(
            1,
            encode_field(1, p.text.encode())
            + struct.pack("<BfBB", 21, p.score, 24, p.kind),
        )
        for p in pieces
    ]
    return (
        b"".join(serialized_pieces)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, b"\x20\x00")
    )


@examples
@given(st.sets(st.text("abé", min_size=1, max_size=4)), st.text("abéc", max_size=20))
def test_trie_prefix_search_matches_brute_force(keys, text):
    key_to_id = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    prefix_matches = DoubleArrayTrie.of(key_to_id).prefixes(
        np.frombuffer(data + b"\xff", np.uint8), np.arange(len(data))
    )
    actual = {
        pair
        for starts, _, ids in prefix_matches
        for pair in zip(starts, ids, strict=True)
    }
    assert actual == {
        (i, key_to_id[key])
        for key in key_to_id
        for i in range(len(data))
        if data.startswith(key, i)
    }


@examples
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("ab é🙂", min_size=1, max_size=14), min_size=1, max_size=4),
)
def test_encoding_selects_highest_scoring_segmentation(scores, texts):
    fallback_score = min(scores.values()) - 10

    @cache
    def best_score(suffix: str) -> float:
        candidate_scores = [
            score + best_score(suffix[len(p) :])
            for p, score in scores.items()
            if suffix.startswith(p)
        ]
        return (
            max([*candidate_scores, fallback_score + best_score(suffix[1:])])
            if suffix
            else 0
        )

    tokenizer = UnigramTokenizer.of(
        [*BYTE_PIECES, *(Piece(*piece) for piece in scores.items())]
    )
    encoded = tokenizer.encode_block(pa.array(texts))
    assert tokenizer.decode_block(encoded).cast(pa.string()).to_pylist() == texts
    for text, ids in zip(texts, encoded.to_pylist(), strict=True):
        assert tokenizer.scores[ids].sum() == best_score(f" {text}".replace(" ", "▁"))


def test_encoding_matches_sentencepiece_on_same_unigram_model(pieces, tmp_path):
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(pieces))
    tokenizer = UnigramTokenizer.of(read_pieces(str(tmp_path / "unigram.model")))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    texts = [
        "Hello, world!\n\tÜber 東京 🦩 Привет",
        " two  spaces ",
        *(generate_text(20, n) for n in range(50)),
    ]
    assert tokenizer.encode_block(
        pa.array(texts)
    ).to_pylist() == reference_tokenizer.encode(texts, num_threads=1)


def test_merge_ranks_convert_to_log_probabilities(pieces):
    assert math.isclose(sum(math.exp(piece.score) for piece in pieces), 1)
    scores = {piece.text: piece.score for piece in pieces}
    assert scores["▁the"] > scores["▁Harbor"]


def test_edge_case_and_long_texts_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_long_text()]
    encoded = documents(spark, texts).withColumn("ids", tokenizer.encode("text"))
    decoded = encoded.select("doc_id", tokenizer.decode("ids").alias("text"))
    assert collect_column(decoded, "text") == [text or "" for text in texts]


def test_decode_handles_null_control_and_invalid_token_ids(spark, tokenizer):
    bos_id, eos_id, lead_byte_id = 1, 2, 3 + 0xE2
    ids_df = create_df(
        spark,
        enumerate([None, [bos_id, eos_id], [-5, None, 10**6], [lead_byte_id]]),
        "doc_id long, ids array<int>",
    )
    assert collect_column(
        ids_df.withColumn("text", tokenizer.decode("ids")), "text"
    ) == ["", "", "⁇  ⁇  ⁇ ", "�"]


def test_rejects_vocabulary_without_byte_pieces():
    with pytest.raises(ValueError, match="byte"):
        UnigramTokenizer.of([Piece("a", -1)])
