"""BPE tests: pre-tokenization against the regex, token ids against tiktoken, and round trips."""

from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from shelfline.llm import arrays, bpe
from shelfline.llm.pretokenize import PreTokenizer, code_point_classes
from shelfline.llm.queries import load_bpe_vocabulary
from tests.frames import create_df, rows_of
from tests.llm.samples import (
    assert_added_columns,
    documents,
    slow_test_settings,
    build_docs_with_edge_cases,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PARTS = [*"''  \n\tstlrdS1½é!\0\x85\xa0語😀", "re", "ve", "ll"]
SPLITTER = PreTokenizer(code_point_classes())


def build_reference_encoder():
    ranks = {token: rank for rank, token in enumerate(load_bpe_vocabulary())}
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@slow_test_settings
@given(st.lists(st.lists(st.sampled_from(PARTS)).map("".join), min_size=1))
def test_pretokenizer_matches_reference_regex(texts):
    data, bounds = arrays.flatten_bytes(pa.array(texts))
    pieces = (
        arrays.to_binary_array(data, SPLITTER.split(data, bounds))
        .cast(pa.string())
        .to_pylist()
    )
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_ids_and_offsets_match_tiktoken_and_text_round_trips(spark):
    unicode_sample = "".join(
        chr(cp) + "'s" for cp in range(0, 0x1FFFF, 7) if cp >> 11 != 27
    )
    texts = [
        "It's 2025!  We'll see\n\n",
        "<|endoftext|>",
        "a" * 50_001,
        "größer 語語😀",
        "\x1c x",
    ]
    texts += [unicode_sample, "pneumonoultramicroscopic" * 9, "so long " * 150_000]
    docs = build_docs_with_edge_cases(texts)
    vocabulary = load_bpe_vocabulary()
    reference_encoder = build_reference_encoder()
    expected = []
    for _, text in docs:
        ids = reference_encoder.encode_ordinary(text or "")
        offsets = list(
            accumulate((len(vocabulary[token]) for token in ids), initial=0)
        )[:-1]
        expected.append(
            dict(token_ids=ids, token_offsets=offsets, decoded=(text or "").encode())
        )
    encoded_df = bpe.encode(documents(spark, docs, "token_ids", "decoded"), vocabulary)
    assert_added_columns(bpe.decode(encoded_df, vocabulary), docs, expected)


def test_handles_null_ids_and_empty_input_and_rejects_incomplete_vocabulary(spark):
    vocabulary = [bytes([byte]) for byte in range(256)]
    token_ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([104, None, 105],)]
    )
    assert rows_of(bpe.decode(token_ids_df, vocabulary), "decoded") == [
        (b"",),
        (b"hi",),
    ]
    assert_added_columns(bpe.encode(documents(spark, []), vocabulary), [], [])
    with pytest.raises(ValueError, match="256"):
        bpe.encode(documents(spark, []), vocabulary[1:])
