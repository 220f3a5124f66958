"""Test encoding and decoding against the SentencePiece library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marketloom.llm.merges import LONG_WORD_THRESHOLD
from marketloom.llm.queries import PIECE_MODEL_FILE
from marketloom.llm.sentence_pieces import PieceTokenizer

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "the",
    "a",
    "in",
    "=",
    "-",
    "\n",
    ";\r",
    "é",
    "😀",
    "<s>",
    "<0x41>",
    "龘",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@settings(max_examples=200)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_encoding_and_decoding_match_sentencepiece(tokenizer, library, texts):
    ids = tokenizer.encode_texts(texts)
    expected = [library.encode(text) for text in texts]
    assert ids.to_pylist() == expected
    assert tokenizer.decode_ids(ids) == [
        library.decode(token_ids) for token_ids in expected
    ]


@pytest.mark.parametrize(
    "length",
    [LONG_WORD_THRESHOLD - 2, LONG_WORD_THRESHOLD - 1, LONG_WORD_THRESHOLD, 20_000],
)
@pytest.mark.parametrize("letters", [" ", "a", "=", "aeinrst"])
def test_long_word_merges_match_sentencepiece(tokenizer, library, letters, length):
    text = "".join(random.Random(length).choices(letters, k=length))
    assert tokenizer.encode_texts([text, "after"]).to_pylist() == [
        library.encode(text),
        library.encode("after"),
    ]


@settings(max_examples=300)
@given(
    ids=st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([0, 1, 2, 28_705]),
        max_size=12,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(tokenizer, library, ids):
    assert (
        tokenizer.decode_ids(pa.array([ids, ids], pa.list_(pa.int32())))
        == [library.decode(ids)] * 2
    )


def test_load_rejects_non_bpe_model(model_file, tmp_path):
    # Append a synthetic trainer spec that sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="other than byte-pair"):
        PieceTokenizer.load("unigram.model", str(tmp_path))
