"""Predefined queries over a corpus directory. Each takes a SparkSession and the directory path.

The directory stores these tables as ``<name>.parquet``; a query requires only those it reads.

- ``documents``: ``doc_id``, ``text``, ``lang`` and ``source``
- ``labels``: ``doc_id`` and ``toxic``, for a subset of the documents
- ``embeddings``: ``vec_id`` and ``embedding``
- ``pages``: ``page_id`` and ``url``
"""

from pyspark.sql import DataFrame, SparkSession

from chandlery.functions.sql import is_in
from chandlery.llm import exact_dedup, language, search, simhash, toxicity
from chandlery.llm.mixing import Mixture, make_temperature_weights
from chandlery.llm.packing import Packer
from chandlery.llm.token_files import TokenFiles
from chandlery.llm.tokens import ID, get_tokenizer_path
from chandlery.llm.urls import ALLOW, BLOCK, Rule, apply_rules
from chandlery.workspace import new_shared_path

# Weight each source by the square root of its size so the largest sources do not dominate.
CORPUS_MIX = Mixture(make_temperature_weights(0.5), min_share=0.5)

SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Fallback junk heuristics for URLs that match no site rule.
JUNK_RULES = (
    *(
        Rule(BLOCK, f"*{word}*", priority=-1)
        for word in ("casino", "pills", "porn", "spam")
    ),
    *(
        Rule(BLOCK, "*", f"*/{page}/", priority=-1)
        for page in ("cart", "login", "wp-admin")
    ),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> str:
    return f"(crc32(binary(string(doc_id))) % {num_folds} <=> {fold})"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantized to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{search.quantize('embedding', 64)} AS vector"
    )
    return search.build_index(vectors).top_k(vectors.filter("vec_id % 20 = 0"), 20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block and slot in ``CORPUS_MIX``, and whether it is selected."""
    return CORPUS_MIX.plan(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at Hamming distance 3."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicates(docs, shingle_words=3, max_distance=3).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = language.fit(docs.filter(f"NOT {is_held_out}")).identify(docs)
    return predictions.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the matching site ``rule`` or fallback ``junk_rule``."""
    is_site_rule = is_in("rule", [rule.name for rule in SITE_RULES])
    return apply_rules(
        read_table(spark, data_dir, "pages"), SITE_RULES + JUNK_RULES
    ).selectExpr(
        "page_id",
        "host",
        "path",
        f"IF({is_site_rule}, rule, NULL) AS rule",
        "verdict",
        f"IF({is_site_rule}, NULL, rule) AS junk_rule",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    token_files = TokenFiles(spark, new_shared_path(spark, "token-files"))
    docs = read_table(spark, data_dir, "documents")
    token_files.write(docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1)
    return token_files.documents().selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a fifth of the labels ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize with byte-level BPE and pack into sequences of 256, 512 and 1,024 tokens."""
    return Packer().pack(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``ids`` and their checksum."""
    ids_expr = f"substr(ids, int(piece.offset) * {ID.itemsize} + 1, int(piece.length) * {ID.itemsize})"
    explode_expr = (
        f"inline(transform(pieces, piece -> struct(piece, {ids_expr} AS ids)))"
    )
    return sequences.selectExpr(
        "sequence_id", "tier", "step_id", "replica", explode_expr
    ).selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(ids) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "tier",
        "step_id",
        "replica",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the output of ``build_training_sequences``."""
    return explode_pieces(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    ).drop("ids")
