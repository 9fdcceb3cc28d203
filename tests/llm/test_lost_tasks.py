"""Test that results are unchanged when every task reading the documents fails once, after its last batch."""

from collections import Counter

import pytest
from pyspark import TaskContext

from chandlery.llm import exact_dedup, queries, simhash
from chandlery.llm.token_files import TokenFiles
from chandlery.llm.tokens import get_tokenizer_path
from chandlery.workspace import new_shared_path, stage
from tests.llm.corpus import make_document, documents, generate_text


def _round_trip_token_files(docs):
    token_files = TokenFiles(
        docs.sparkSession, new_shared_path(docs.sparkSession, "token-files")
    )
    token_files.write(docs, get_tokenizer_path("word_bpe_49k.json"), 1)
    return token_files.documents()


def _pack_documents(docs):
    return queries.explode_pieces(queries.build_training_sequences(docs))


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.find_copies,
        simhash.near_duplicates,
        queries.CORPUS_MIX.plan,
        _round_trip_token_files,
        _pack_documents,
    ],
)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise MemoryError("The executor is gone")

    docs = stage(
        documents(spark, [make_document(i, generate_text(i % 40)) for i in range(90)]),
        "documents",
    )
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    assert Counter(operator(flaky_docs).collect()) == Counter(operator(docs).collect())
