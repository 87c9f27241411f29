"""Exact nearest-match search by edit distance, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from stowline.operators.joins import join_on


def find_closest_matches(
    texts: DataFrame, dictionary: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each ``text``, return the ``label`` and edit ``distance`` of the closest entry within ``max_distance``.

    Texts with no match are omitted, and ties go to the smallest label. Two texts within distance k share a deletion
    variant, formed by deleting at most k code points from each (Bocek, Hunt and Stiller, 2007), so the variant
    (``remainder``) is the join key. Dictionary entries that produce the same variant by the same deletions differ
    only at the deleted positions. They are equally close via that variant, so only the smallest label is kept.
    The join fan-out per key is therefore bounded by the text length, however many entries are similar.
    """
    texts = _filter_by_similar_length(
        texts.select("text").distinct(), dictionary, max_distance
    )
    entries = _filter_by_similar_length(
        dictionary.select("text", "label"), texts, max_distance
    )
    text_variants = generate_deletion_variants(texts, max_distance).select(
        "text", "remainder"
    )
    # Few variants match, so prefiltering by hash is much cheaper than grouping them all. The merge hints prevent
    # a broadcast join, since the planner estimates each side to be as small as the texts it was exploded from.
    variant_hashes = (
        text_variants.select(xxhash64("remainder").alias("hash"))
        .distinct()
        .hint("merge")
    )
    entry_variants = generate_deletion_variants(entries, max_distance).withColumn(
        "hash", xxhash64("remainder")
    )
    candidates = (
        join_on(entry_variants, variant_hashes, ["hash"], "semi")
        .groupBy("remainder", "deleted")
        .agg(F.min(struct("label", "text")).alias("entry"))
        .hint("merge")
    )
    distance = levenshtein("text", "entry.text", max_distance)
    scored = join_on(text_variants, candidates, ["remainder"]).select(
        "text", distance.alias("distance"), "entry.label"
    )
    best_matches = (
        scored.where(col("distance") >= 0)
        .groupBy("text")
        .agg(F.min(struct("distance", "label")).alias("best"))
    )
    return best_matches.select("text", "best.label", "best.distance")


def _filter_by_similar_length(
    df: DataFrame, other: DataFrame, max_distance: int
) -> DataFrame:
    length = F.length("text")
    allowed_lengths = other.select(
        explode(sequence(length - max_distance, length + max_distance)).alias("length")
    )
    return join_on(
        df.withColumn("length", length), allowed_lengths.distinct(), ["length"], "semi"
    ).drop("length")


def generate_deletion_variants(df: DataFrame, max_deletions: int) -> DataFrame:
    """Generate every variant (``remainder``) of ``text`` with up to ``max_deletions`` characters removed.

    ``deleted`` lists the removed positions from right to left, where 0 means no deletion.
    """
    # Repartition first: each row explodes into hundreds, which Spark cannot predict when it sizes the tasks.
    df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    df = df.withColumns(
        {
            "remainder": col("text"),
            "deleted": array().cast("array<int>"),
            "place": F.length("text") + 1,
        }
    )
    position = col("place")
    for _ in range(max_deletions):
        df = df.withColumn(
            "place", explode(sequence(lit(0), greatest(position - 1, lit(0))))
        )
        df = df.withColumns(
            {
                "remainder": _delete_char_at(col("remainder"), position),
                "deleted": array_append("deleted", position),
            }
        )
    return df.drop("place")


def _delete_char_at(text: Column, position: Column) -> Column:
    return when(position == 0, text).otherwise(overlay(text, lit(""), position, 1))
