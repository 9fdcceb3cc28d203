"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. Its result is
written to the shared directory and read back, so losing an executor recomputes at most part of
one stage. Every stage but the last returns unmodified input rows, including any extra columns.
Empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from chandlery.llm import exact_dedup, language, queries, simhash
from chandlery.workspace import settings, stage

# Keep Arrow batches small: Spark and Python each hold several copies of a batch, all off-heap.
SMALL_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)
}


def _use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size. Stages are lazy, so only ``run`` can restore the settings."""
    for key, value in SMALL_ARROW_BATCH_SETTINGS.items():
        spark.conf.set(key, value)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Train a classifier on ``lang`` and drop texts with no letters or no identified language."""
    _use_small_arrow_batches(spark)
    return language.fit(docs).keep_identified(docs)


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest. Null is treated as empty."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest ID in each cluster."""
    _use_small_arrow_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Interleave sources, including null, at their target weights and drop surplus rows."""
    return queries.CORPUS_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each piece's token IDs and position in a sequence."""
    _use_small_arrow_batches(spark)
    return queries.explode_pieces(queries.build_training_sequences(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages in order on the documents in a corpus directory."""
    docs = queries.read_table(spark, corpus_dir, "documents")
    with settings(spark, SMALL_ARROW_BATCH_SETTINGS):
        for stage_name, stage_fn in STAGES:
            docs = stage(stage_fn(spark, docs, corpus_dir), stage_name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Filter, de-duplicate, mix and pack documents.")
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
