"""Record linkage: identify accounts that belong to one person, even if they never shared an e-mail address.

An account's *aliases* are its usernames and e-mail local parts, normalised to their words. Aliases are blocked by
exact match and by shared deletion variant (at most one letter deleted), which covers every single-letter typo
regardless of how many other names exist. Within a block, each record is compared with its neighbour in time order,
both overall and within its organisation. This connects a block of any size with a linear number of comparisons.

There are no labelled pairs, and a shared address alone is weak evidence, since addresses can be reassigned or shared
by a team. Positive examples are therefore accounts that share an address whose local part matches both usernames. A
classifier learns to recognise such pairs from names, organisation and timing, without seeing whether the address is
shared. All training pairs are exact alias matches, so a fuzzy match is scored as an exact one and then discounted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    datediff,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from stowline.functions.times import truncate_to_day
from stowline.learning.classifier import fit_classifier
from stowline.models.activity import with_event_day
from stowline.models.identity import (
    get_account_addresses,
    address,
    build_address_edges,
    with_component,
)
from stowline.operators.joins import join_on, with_group_size
from stowline.operators.sequences import ChunkedKeyedWindow
from stowline.operators.spelling import generate_deletion_variants
from stowline.scratch import materialize_as_parquet
from stowline.session import run_concurrently

_FEATURES = (
    "words",
    "crowd",
    "as_names",
    "as_mailboxes",
    "same_organization",
    "time_apart",
)
# Cap on the block size feature: aliases used by at least this many accounts are treated as equally common.
_COMMON_ALIAS_THRESHOLD = 6
# Probability that aliases differing by one letter are the same name. Short aliases must match exactly.
_FUZZY_MATCH_THRESHOLD = 0.9
_MIN_FUZZY_MATCH_LENGTH = 8


def link_accounts(events: DataFrame, min_probability: float = 0.6) -> DataFrame:
    """Return one row per account with its ``person_id`` (the person's minimum id) and ``person_accounts`` count.

    ``link_probability`` is the maximum over the account's links: 1 for a positive example, null if it has no link.
    """
    events = events.where(col("id") != "")
    aliases = materialize_as_parquet(_extract_aliases(events)).where(col("alias") != "")
    known_links, candidates = run_concurrently(
        events.sparkSession,
        lambda: materialize_as_parquet(_link_by_own_address(events, aliases)),
        lambda: materialize_as_parquet(_build_candidate_pairs(aliases)),
    )
    pairs = join_on(
        candidates.where("spelt_alike"),
        known_links.withColumn("known", lit(True)),
        ["src", "dst"],
        "left",
    )
    scored = fit_classifier(pairs.fillna(False, ["known"]), _FEATURES, "known")(
        candidates
    )
    discount = when(col("spelt_alike"), 1).otherwise(_FUZZY_MATCH_THRESHOLD)
    scored = scored.select(
        "src", "dst", (col("probability") * discount).alias("probability")
    )
    links = scored.where(col("probability") >= min_probability).union(
        known_links.withColumn("probability", lit(1.0))
    )

    endpoints = links.select(explode(array("src", "dst")).alias("id"), "probability")
    all_accounts = events.select("id").unionByName(endpoints, allowMissingColumns=True)
    max_probabilities = all_accounts.groupBy("id").agg(
        F.max("probability").alias("link_probability")
    )
    accounts = materialize_as_parquet(with_component(max_probabilities, links))
    people = accounts.groupBy("component").agg(
        F.min("id").alias("person_id"), count("*").alias("person_accounts")
    )
    return join_on(accounts, people, ["component"]).select(
        "id", "person_id", "person_accounts", "link_probability"
    )


def daily_unique_people(events: DataFrame, people: DataFrame) -> DataFrame:
    """Count distinct usernames, accounts and people per day, given the result of :func:`link_accounts`."""
    daily_users = (
        with_event_day(events)
        .where(col("id") != "")
        .select("event_day", "id", "username")
        .distinct()
    )
    return (
        join_on(daily_users, people, ["id"], "left")
        .groupBy("event_day")
        .agg(
            count_distinct("username").alias("unique_usernames"),
            count_distinct("id").alias("unique_accounts"),
            count_distinct(coalesce("person_id", "id")).alias("unique_people"),
        )
    )


def _extract_aliases(events: DataFrame) -> DataFrame:
    """Return one row per account and alias, with its source flags, organisation hash and first and last day seen."""
    raw_aliases = create_map(
        lit(True), "username", lit(False), _email_local_part(address())
    )
    day = truncate_to_day("received_at")
    return (
        events.select("*", explode(raw_aliases).alias("is_name", "spelling"))
        .groupBy("id", _words(col("spelling")).alias("alias"))
        .agg(
            bool_or("is_name").alias("as_name"),
            bool_or(~col("is_name")).alias("as_mailbox"),
            F.min(xxhash64("organization_name")).alias("organization"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )


def _link_by_own_address(events: DataFrame, aliases: DataFrame) -> DataFrame:
    addresses = get_account_addresses(events).withColumn(
        "alias", _words(_email_local_part(col("address")))
    )
    return build_address_edges(
        join_on(addresses, aliases.where("as_name"), ["id", "alias"], "semi")
    ).distinct()


def _assign_blocking_keys(aliases: DataFrame) -> DataFrame:
    """Assign each distinct ``alias`` an exact-match ``block``, plus one per deletion variant shared with another."""
    distinct_aliases = aliases.select(col("alias").alias("text")).distinct()
    variants = generate_deletion_variants(
        distinct_aliases.where(length("text") >= _MIN_FUZZY_MATCH_LENGTH), 1
    ).select("text", "remainder")
    shared_variants = with_group_size(
        variants.distinct(), ["remainder"], "spellings"
    ).where(col("spellings") > 1)
    exact_blocks = distinct_aliases.select(
        col("text").alias("alias"), concat(lit("="), "text").alias("block")
    )
    return exact_blocks.union(shared_variants.select("text", "remainder"))


def _build_candidate_pairs(aliases: DataFrame) -> DataFrame:
    """Pair adjacent records of different accounts in each block and compute features. ``src`` is the greater id."""

    def count_flag_in_pair(flag: str) -> Column:
        return col(flag).cast("int") + col(f"other.{flag}").cast("int")

    def pair_with_previous(*order_by: str) -> DataFrame:
        return (
            ChunkedKeyedWindow.of(records, ["block"], order_by)
            .with_previous("other", struct(*records.columns))
            .rows
        )

    block_members = materialize_as_parquet(
        join_on(aliases, _assign_blocking_keys(aliases), ["alias"])
    )
    records = materialize_as_parquet(
        with_group_size(block_members, ["block"], "accounts").where(col("accounts") > 1)
    )
    # Sort by as_name first so that records matching only on the e-mail local part do not separate username matches.
    sort_cols = ("as_name", "first_day", "id", "alias")
    neighbours = (
        pair_with_previous(*sort_cols)
        .union(pair_with_previous("organization", *sort_cols))
        .distinct()
    )
    days_apart = datediff(
        greatest("first_day", "other.first_day"), least("last_day", "other.last_day")
    )
    return neighbours.where(col("id") != col("other.id")).select(
        greatest("id", "other.id").alias("src"),
        least("id", "other.id").alias("dst"),
        (col("alias") == col("other.alias")).alias("spelt_alike"),
        least(size(split("alias", " ")), lit(2)).alias("words"),
        least("accounts", lit(_COMMON_ALIAS_THRESHOLD)).alias("crowd"),
        count_flag_in_pair("as_name").alias("as_names"),
        count_flag_in_pair("as_mailbox").alias("as_mailboxes"),
        (col("organization") == col("other.organization")).alias("same_organization"),
        floor(log(4.0, greatest(days_apart, lit(0)) + 1)).alias("time_apart"),
    )


def _email_local_part(email: Column) -> Column:
    return substring_index(email, "@", 1)


def _words(text: Column) -> Column:
    """Normalise text to sorted, lowercase letter tokens: ``Lee, Ann`` and ``ann.lee7`` both become ``ann lee``."""
    return array_join(
        sort_array(regexp_extract_all(lower(text), lit(r"([\p{L}\p{M}]+)"))), " "
    )
