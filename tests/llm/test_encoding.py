import json
import os
from functools import cache
from unittest.mock import patch

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from draftwatch.llm.encoding import Tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎́aA1.,'sé漢Σ",
    "<|endoftext|>",
    "'ll",
    "  ",
]


@cache
def own(name):
    return Tokenizer.from_file(name)


@cache
def library(name):
    return tokenizers.Tokenizer.from_buffer(own(name).content)


def encode_to_ids(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(["cut off", *texts], pa.string())[1:])
    return [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_to_ids(own(name), texts) == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cache_eviction_does_not_change_token_ids(name):
    tokenizer = Tokenizer.from_file(name)
    with patch("draftwatch.llm.encoding.REMEMBERED_BYTES", 900):
        for text in [
            generate_text(1, 200),
            *EDGE_CASE_TEXTS[1:],
            generate_text(1, 300),
        ]:
            expected = library(name).encode(text, add_special_tokens=False).ids
            assert encode_to_ids(tokenizer, [text]) == [expected]


def test_context_dependent_tokenizer_encodes_full_text_without_truncation():
    config = json.loads(own(TOKENIZER_FILES[0]).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
    text = "first\nsecond\tthird and more"
    expected = modified_tokenizer.encode(text).ids
    modified_tokenizer.enable_truncation(2)
    assert encode_to_ids(
        Tokenizer("tokenizers", modified_tokenizer.to_str().encode()), [text]
    ) == [expected]


def test_supports_sentencepiece_models():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = list(EDGE_CASE_TEXTS[1:])
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert encode_to_ids(Tokenizer.from_file(path), texts) == expected


def test_rejects_unsupported_file_format():
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.from_file("byte_bpe_50k.tiktoken")
