"""Map-side prefilter that separates out documents whose ids are definitely not in an id list.

Joining against a list that is too large to broadcast shuffles all document text. A bitmap of the id hashes has a
bounded size, so it can always be broadcast, and only the documents that match it need the exact join.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# Spark builds bitmaps in pages of 2 ** 15 bits.
_PAGE_SIZE_BITS = 15
_PAGE_BYTES = 2**_PAGE_SIZE_BITS // 8
_BYTES_PER_ID = 4


class PrefilterResult(NamedTuple):
    """Possible matches and definite non-matches, with all input columns. Each input row is in exactly one."""

    maybe_listed: DataFrame
    unlisted: DataFrame


def prefilter_by_id(
    docs: DataFrame, ids_df: DataFrame, *, max_bytes: int = 128 * 2**20
) -> PrefilterResult:
    """Split documents by whether their ``doc_id`` may be in ``ids_df``, which should be materialized.

    There are no false negatives. The false positive rate is about 3%, and rises if ``max_bytes`` allows fewer than
    four bytes per listed id. Matching is null-safe, and an empty list matches nothing.
    """
    num_pages = max(
        1,
        min(
            math.ceil(_BYTES_PER_ID * ids_df.count() / _PAGE_BYTES),
            max_bytes // _PAGE_BYTES,
        ),
    )

    def hash_to_page_and_bit(doc_id: Column) -> tuple[Column, Column]:
        hashed = xxhash64(doc_id.cast("string"))
        return pmod(shiftright(hashed, _PAGE_SIZE_BITS), num_pages), pmod(
            hashed, 2**_PAGE_SIZE_BITS
        )

    bits = (
        ids_df.select(*hash_to_page_and_bit(col("doc_id")))
        .toDF("page", "bit")
        .distinct()
    )
    # Repartition by page first so that no task builds a sparse copy of the whole bitmap.
    bitmap = (
        bits.repartition("page")
        .groupBy("page")
        .agg(bitmap_construct_agg("bit").alias("bytes"))
    )

    page, bit = hash_to_page_and_bit(docs["doc_id"])
    byte = conv(
        F.hex(substring(bitmap["bytes"], shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = (page == bitmap["page"]) & (bit_get(byte, bit % 8) == 1)
    return PrefilterResult(
        *(
            docs.join(broadcast(bitmap), is_set, how)
            for how in ("left_semi", "left_anti")
        )
    )
