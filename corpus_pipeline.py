"""Build packed training sequences from raw documents: filter by toxicity and language, deduplicate, then pack.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last only filter
rows and preserve the input schema. Every stage processes the full text, treats null text as empty, and returns no
rows for empty input. Stages can run independently, so each one configures small batch sizes itself.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stowline.llm.corpus import use_small_batches
from stowline.llm.exact_dedup import drop_exact_duplicates
from stowline.llm.language import fit_language_identifier
from stowline.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    build_token_sequences,
    train_toxicity_model,
)
from stowline.llm.simhash import drop_near_duplicates
from stowline.scratch import materialize_as_parquet
from stowline.session import build_session
from stowline.snapshot import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model trained on the corpus labels.

    All documents are kept unless the labels contain both classes. The score depends only on the text, so duplicates
    are kept or dropped together. Empty text is scored as non-toxic.
    """
    use_small_batches(spark)
    return docs.where(
        train_toxicity_model(docs, read_table(spark, corpus_dir, "labels")).score(
            "text"
        )
        < TOXICITY_THRESHOLD
    )


def in_known_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not confidently match any language in the ``lang`` column.

    The score depends only on the text, even when a row's ``lang`` is null. If ``lang`` is null in every row, any
    document containing a letter is kept.
    """
    use_small_batches(spark)
    return docs.where(fit_language_identifier(docs).accepts("text"))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace. Keep the longest, breaking ties by lowest id (nulls last)."""
    use_small_batches(spark)
    return drop_exact_duplicates(docs)


def without_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near-duplicates.

    Documents are linked when their SimHashes over 4-word shingles are within a Hamming distance of 4.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return the packing manifest: one row per document chunk, with its position in a 1,024-token sequence.

    Every input row counts as a document, including duplicates and null ids. Empty text yields only the end token.
    """
    use_small_batches(spark)
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language_id", in_known_languages),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    return _apply_stages(STAGES, spark, corpus_dir)


def training_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Like :func:`run`, but return the sequences themselves, each with its token ids and its documents."""
    return build_token_sequences(_apply_stages(STAGES[:-1], spark, corpus_dir))


def _apply_stages(
    stages: list[tuple[str, Callable[..., DataFrame]]],
    spark: SparkSession,
    corpus_dir: str,
) -> DataFrame:
    docs = read_table(spark, corpus_dir, "documents")
    for _, stage in stages:
        docs = materialize_as_parquet(stage(spark, docs, corpus_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences of token ids")
    parser.add_argument(
        "--manifest",
        action="store_true",
        help="write only where each piece of a document goes",
    )
    arguments = parser.parse_args()
    job = run if arguments.manifest else training_sequences
    job(build_session(), arguments.corpus).write.parquet(arguments.output)
