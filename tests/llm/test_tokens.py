"""Test that chunked tokenization produces the same token IDs as encoding the full text."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowgate.llm.tokens import CachingEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS

_PIECES = [
    *"ab Z1.'!-\n\t\r",
    *"éİßΣ\u0301\xa0\u0085\u2003\u3000\u180e\x1c日🙂",
    "  ",
    "'s",
    "'ll",
]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_PIECES) | st.text(max_size=1)).map("".join), min_size=1
)


def make_reference_encoder(definition):
    """Return a function that encodes the full text in a single tokenizer call."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def read_tokenizer_definition(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


def encode_texts(encoder, texts):
    token_ids, bounds = encoder.encode(pa.array([text or "" for text in texts]))
    return [token_ids[start:end].tolist() for start, end in pairwise(bounds)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_when_cache_overflows(name):
    encoder = CachingEncoder(read_tokenizer_definition(name), memory_bytes=2000)
    reference_encode = make_reference_encoder(read_tokenizer_definition(name))

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(_TEXTS)
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == list(map(reference_encode, texts))

    assert_matches_reference()
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == list(
        map(reference_encode, EDGE_CASE_TEXTS)
    )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer_definition("byte_bpe_50k.json"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    texts = ["one, two.\nthree", "", "four"]
    assert encode_texts(CachingEncoder(definition), texts) == list(
        map(make_reference_encoder(definition), texts)
    )
