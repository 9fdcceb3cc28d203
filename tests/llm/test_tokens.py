"""Tests that per-word encoding produces the same token IDs as full-text encoding."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chandlery.llm import tokens
from chandlery.llm.batches import slice_by_bytes
from chandlery.llm.tokens import DocumentEncoder, get_tokenizer_path
from tests.llm.corpus import reference_token_ids, generate_text

FRAGMENTS = (
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\x00\x7f",
    *".,'!1aZsé×İΣ\u0301\u037e漢😀",
    *("'s", "'ll", "  ", " \n", "...", "word", "<|endoftext|>", "<|startoftext|>"),
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=20
)


def _encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["left out", *texts], pa.string())[1:])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(spark, name):
    encoder = DocumentEncoder(spark, get_tokenizer_path(name), 7)
    assert encoder.by_word

    @settings(deadline=None, max_examples=400)
    @given(st.lists(TEXTS, max_size=8))
    def assert_matches_reference(texts):
        assert _encode(encoder, texts) == [
            reference_token_ids(name, text, 7) for text in texts
        ]

    assert_matches_reference()


def test_cache_overflow_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 20)
    encoder = DocumentEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), 0)
    for text in (generate_text(1, 500), generate_text(2, 500)):
        assert _encode(encoder, [text]) == [
            reference_token_ids("byte_bpe_50k.json", text, 0)
        ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    text = "One.\nTwo, three"
    assert _encode(DocumentEncoder(spark, str(path), 0), [text]) == [
        reference_token_ids(str(path), text, 0)
    ]


def test_slice_by_bytes_covers_all_rows_and_respects_target_size():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "ddd", "eeeeee"])
    batches = [texts[row_slice].tolist() for row_slice in slice_by_bytes(texts, 6)]
    assert [text for batch in batches for text in batch] == texts.tolist()
    assert all(sum(len(text or "") for text in batch[:-1]) <= 6 for batch in batches)
    assert not list(slice_by_bytes(texts[:0], 6))
