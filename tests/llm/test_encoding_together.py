"""Test that batch encoding produces the same token ids as encoding each text individually."""

import os
import random
from itertools import chain, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chainring.llm import bpe
from chainring.llm.merges import MergeTransducer

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "Kette",
    "über",
    "a" * 32,
    *" \t\n\v\f\r\x1c\x85\xa0́Σİ7.,",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Codec, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Codec(path.read_bytes()), Tokenizer.from_file(str(path))


def assert_matches_library(
    codec: bpe.Codec, tokenizer: Tokenizer, texts: list[str]
) -> None:
    actual = codec.encode_all([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(b"".join(blocks), "<u4").tolist() for blocks in actual
    ] == expected


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_matches_library_on_arbitrary_texts(both, texts):
    assert_matches_library(*both, texts)


def test_matches_library_with_small_batches_and_cache(both, monkeypatch):
    for name, value in {
        "_BLOCK_BYTES": 8,
        "_BYTES_AT_A_TIME": 500,
        "_MEMO_ENTRIES": 100,
    }.items():
        monkeypatch.setattr(bpe, name, value)
    assert_matches_library(
        *both, [f" {c} a{c}B {c}{c}. '{c}1 " for c in map(chr, range(0x400))]
    )


def test_plain_words_use_batch_merge(library_tokenizer, monkeypatch):
    codec = bpe.Codec(library_tokenizer.to_str().encode())
    monkeypatch.delattr(MergeTransducer, "merge")
    assert_matches_library(
        codec, library_tokenizer, ["Kettenblätter und Ritzel", "", "a ritzel"]
    )


@pytest.mark.parametrize("seed", range(5))
def test_batch_merge_matches_per_word_merge_for_random_rules(seed):
    rng, rules = random.Random(seed), []
    for merged_id in range(2, 9):
        unused_pairs = set(product(range(merged_id), repeat=2)) - {
            rule[:2] for rule in rules
        }
        rules.append((*rng.choice(sorted(unused_pairs)), merged_id))
    transducer = MergeTransducer(rules, 9)
    words = [rng.choices((0, 1), k=rng.randint(1, 20)) for _ in range(200)]
    tokens, counts = transducer.merge_all(
        np.concatenate(words), np.array(list(map(len, words)))
    )
    expected = list(map(transducer.merge, words))
    assert (tokens.tolist(), counts.tolist()) == (
        list(chain(*expected)),
        list(map(len, expected)),
    )
