"""Test that each word is encoded once and cached, regardless of case or trailing punctuation."""

import numpy as np

from chainring.llm.bpe import Codec


def test_word_variants_share_one_cache_entry(library_tokenizer):
    codec = Codec(library_tokenizer.to_str().encode())

    def assert_matches_library(text: str) -> None:
        ids = np.frombuffer(b"".join(codec.encode(text.encode())), "<u4")
        assert (
            ids.tolist() == library_tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_matches_library("Kettenblätter, kettenblätter. KETTENblätter")
    assert codec._ids_of_run.__self__.keys() == {"kettenblätter".encode(), b",", b"."}
    for text in ("Wait... IT'S a.,b 1.5, É. é,' x.'s İ.", "J̌ ǰ. İ, AΣ. aΣ"):
        assert_matches_library(text)
