"""Small test corpora. All texts, languages and sources are synthetic."""

from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from chandlery.llm.tokens import get_tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "ra", "so", "pi"),
    "bb": ("sch", "ung", "ö", "ter", "ein", "ka", "ne", "zu"),
    "cc": ("eau", "oi", "é", "que", "lo", "ment", "ra", "ç"),
}

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "block bucket component_id copies count digest doc draw epoch fingerprint first group_size "
    "id_key ids keep_id kept lang_pred mask normalised origin place rank rest root row_id score "
    "selected shard size slot start text_key tier toxic weight cell first_draw part source_key"
).split()


def generate_text(seed: int, num_words: int = 60, lang: str = "aa") -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang="aa", source="web"
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_documents() -> list[dict]:
    """Return documents with nulls in every column, empty and long texts, ties, and duplicate rows and IDs."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n\x0b\x0c\r"),
        make_document(4, "12 + 30 = 42"),
        make_document(5, "One"),
        make_document(6, "TWO words"),
        make_document(
            7, "Ünï\u00a0CODE 😀 e\u0301 \u0085 \x00 漢字。 İ ẞ <|endoftext|> it's"
        ),
        make_document(8, generate_text(8, 150_000)),
        *[make_document(9, generate_text(9))] * 3,
        make_document(10, generate_text(10), lang=None, source=None),
        make_document(10, generate_text(11), source=""),
        make_document(12, generate_text(12)),
        make_document(11, generate_text(12), source="books"),
        make_document(None, generate_text(12)),
        make_document(None, generate_text(13)),
        make_document(None, None, None, None),
        make_document(0, generate_text(14)),
        make_document(-(2**63), generate_text(15)),
        make_document(2**63 - 1, generate_text(16)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[dict], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in (*CONFLICTING_COLUMNS, "a.b c")}
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(
    tokenizer_name: str, text: str | None, eos_id: int
) -> list[int]:
    """Encode a text directly with the tokenizer and append the end-of-sequence token ID."""
    return [
        *_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]
