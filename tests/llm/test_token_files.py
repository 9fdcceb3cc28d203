"""Tests that token IDs round-trip losslessly through token files."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import expr

from chandlery.llm import queries, rans
from chandlery.llm.rans import BLOCK_IDS, LANES
from chandlery.llm.token_files import TokenFiles
from chandlery.llm.tokens import ID, get_tokenizer_path
from tests.llm.corpus import make_edge_case_documents, reference_token_ids

TOKENIZER = "word_bpe_49k.json"


def _generate_skewed_ids(count):
    return (np.random.default_rng(count).zipf(1.3, count) % 200_000).astype(ID)


@pytest.fixture(scope="module")
def files(spark, odd_docs, tmp_path_factory):
    files = TokenFiles(spark, str(tmp_path_factory.mktemp("tokens") / "odd"))
    files.write(
        odd_docs, get_tokenizer_path(TOKENIZER), 1, shards=4, segment_text_bytes=700
    )
    return files


@pytest.fixture(scope="module")
def in_order(files):
    return files.documents().toArrow().sort_by("start").to_pylist()


@pytest.mark.parametrize(
    "count", [1, LANES, LANES + 1, BLOCK_IDS, BLOCK_IDS + 1, 100_000]
)
def test_rans_round_trip_preserves_ids(count):
    for ids in (
        _generate_skewed_ids(count),
        np.full(count, 9, ID),
        np.arange(count, dtype=ID),
    ):
        assert np.array_equal(rans.decode(rans.encode(ids)), ids)


def test_encoded_size_is_close_to_entropy():
    ids = _generate_skewed_ids(300_000)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        8 * len(rans.encode(ids).words)
        < 1.01 * -(counts * np.log2(counts / len(ids))).sum()
    )


def test_corruption_is_detected_and_isolated_to_one_block():
    ids = _generate_skewed_ids(3 * BLOCK_IDS)
    encoded = rans.encode(ids)
    # Flip one bit in the second block to simulate corruption.
    words = bytearray(encoded.words)
    words[4 * encoded.word_offsets[1] + 40] ^= 1
    corrupted = encoded._replace(words=bytes(words))
    with pytest.raises(rans.CorruptBlockError, match="Block 1"):
        rans.decode(corrupted)
    for start, stop in ((5, BLOCK_IDS), (2 * BLOCK_IDS + 3, None)):
        assert np.array_equal(rans.decode(corrupted, start, stop), ids[start:stop])


def test_edge_case_documents_round_trip_in_order_with_contiguous_offsets(in_order):
    expected = (
        (row["doc_id"], reference_token_ids(TOKENIZER, row["text"], 1))
        for row in make_edge_case_documents()
    )
    assert Counter((row["doc_id"], row["ids"]) for row in in_order) == Counter(
        (doc_id, np.array(ids, ID).tobytes()) for doc_id, ids in expected
    )
    doc_ids = [row["doc_id"] for row in in_order]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    lengths = [len(row["ids"]) // ID.itemsize for row in in_order]
    assert [row["start"] for row in in_order] == [0, *accumulate(lengths[:-1])]


@pytest.mark.parametrize("start, stop", [(3, 70_000), (100_000, 10**9), (5, 5)])
def test_span_supports_random_access(files, in_order, start, stop):
    stream = b"".join(row["ids"] for row in in_order)
    actual = b"".join(row.ids for row in sorted(files.span(start, stop).collect()))
    assert actual == stream[start * ID.itemsize : stop * ID.itemsize]


def test_read_fails_on_checksum_mismatch(spark, files, tmp_path):
    # Alter the checksums to simulate corruption.
    corrupted_df = files.segments().withColumn(
        "checksums", expr("transform(checksums, c -> c + 1)")
    )
    corrupted_df.write.parquet(f"{tmp_path}/damaged")
    with pytest.raises(PythonException, match="fails its checksum"):
        TokenFiles(spark, f"{tmp_path}/damaged").documents().collect()


def test_empty_input_writes_empty_files_that_cannot_be_overwritten(
    spark, no_docs, tmp_path
):
    empty_files = TokenFiles(spark, f"{tmp_path}/empty")
    empty_files.write(no_docs, get_tokenizer_path(TOKENIZER), 1)
    assert empty_files.documents().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        empty_files.write(no_docs, get_tokenizer_path(TOKENIZER), 1)


def test_query_matches_sequential_tokenization(spark, sample_dir):
    expected, start = [], 0
    for row in (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(reference_token_ids(TOKENIZER, row.text, 1), ID)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_index(spark, sample_dir).collect()))
        == expected
    )
