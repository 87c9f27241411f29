"""Link 64-bit fingerprints within a small Hamming distance using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code, so every fingerprint is indexed at a *home* anchor within the
covering radius. It also *probes* every anchor within the radius plus the threshold. By the triangle inequality, this
includes the home anchor of every fingerprint within the threshold, so comparing each anchor's indexed fingerprints
(``residents``) with its probes (``visitors``) has no false negatives.

A single code over all 64 bits would need thousands of probes. The bits are therefore split into blocks, each with
its own code and threshold, chosen so that two near-duplicates are within the threshold in at least one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from stowline.llm import batches
from stowline.llm.corpus import large_literal
from stowline.scratch import materialize_as_parquet

_COVERING_RADIUS = 1
_COMPARISONS_PER_STEP = 2**19
# Shuffling one probe costs about as much as this many comparisons.
_COMPARISONS_PER_PROBE = 200
_ANCHOR_KEY = ["block", "anchor"]
_TILE_KEY = [*_ANCHOR_KEY, "resident_tile", "visitor_tile"]


@dataclass(frozen=True)
class CoveringCode:
    """A Hamming code, lengthened to ``width`` bits, over the fingerprint block that starts at bit ``shift``."""

    shift: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        """The maximum number of parity checks for which every nonzero syndrome matches a single-bit error."""
        return (self.width + 1).bit_length() - 1

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the cost per fingerprint, in comparisons, assuming uniformly distributed fingerprints."""
        ball_volume = sum(
            math.comb(self.width, distance)
            for distance in range(_COVERING_RADIUS + self.threshold + 1)
        )
        indexed_per_anchor = num_fingerprints / 2 ** (self.width - self.check_bits)
        return (
            ball_volume
            / 2**self.check_bits
            * (_COMPARISONS_PER_PROBE + indexed_per_anchor)
        )

    def stays(self, fingerprint: Column) -> Column:
        """Return an array of ``(block, anchor, at_home)``: the home anchor, then all probed anchors including it."""
        word = shiftrightunsigned(fingerprint, self.shift).bitwiseAND(2**self.width - 1)
        syndrome = lit(0)
        for check_bit in range(self.check_bits):
            parity_mask = sum(
                1 << bit
                for bit in range(self.width)
                if self._syndrome_of(bit) >> check_bit & 1
            )
            syndrome += shiftleft(
                bit_count(word.bitwiseAND(parity_mask)) % 2, check_bit
            )

        def build_assignment(flip_mask: Column, index: Column) -> Column:
            anchor = word.bitwiseXOR(flip_mask)
            return struct(
                lit(self.shift).alias("block"),
                anchor.alias("anchor"),
                (index == 0).alias("at_home"),
            )

        flip_masks = [[masks[0], *masks] for masks in self._flips()]
        return transform(
            large_literal(flip_masks, "array<array<long>>")[syndrome], build_assignment
        )

    def _syndrome_of(self, bit: int) -> int:
        return bit % (2**self.check_bits - 1) + 1

    def _flips(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks that map a word to each anchor it probes, fewest set bits first."""
        flip_masks = [[] for _ in range(2**self.check_bits)]
        for distance in range(_COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), distance):
                flip_masks[reduce(xor, map(self._syndrome_of, bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return flip_masks


def build_covering_codes(max_distance: int, blocks: int) -> list[CoveringCode]:
    """Build codes for 2 to 64 blocks so that any pair within ``max_distance`` meets at least one block's threshold."""
    if not 2 <= blocks <= 64:
        raise ValueError("the number of blocks must be from 2 to 64")
    bounds = [64 * block // blocks for block in range(blocks + 1)]
    budgets = [(max_distance + 1 + block) // blocks for block in range(blocks)]
    return [
        CoveringCode(low, high - low, budget - 1)
        for low, high, budget in zip(bounds, bounds[1:], budgets)
        if budget
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    blocks: int | None = None,
    tile_size: int = 2048,
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connected components as all near-duplicate ``fingerprint`` pairs.

    The input should be deduplicated and materialized. The edges form spanning stars rather than all pairs. Neither
    tuning parameter affects the components. Fewer ``blocks`` mean more probes of smaller anchor buckets; the default
    minimizes estimated cost. An anchor with over ``tile_size`` indexed fingerprints or probes is split across tasks.
    """
    num_fingerprints = fingerprints.count()
    block_counts = [blocks] if blocks else range(2, min(max_distance + 2, 64) + 1)
    codes = min(
        (build_covering_codes(max_distance, n) for n in block_counts),
        key=lambda candidate: sum(c.cost(num_fingerprints) for c in candidate),
    )
    assignments = fingerprints.select(
        "fingerprint", inline(concat(*(c.stays(col("fingerprint")) for c in codes)))
    )

    is_indexed = col("at_home")
    fingerprint = col("fingerprint")
    tiles = (
        _split_into_tiles(assignments, tile_size)
        .repartition(*_TILE_KEY)
        .groupBy(*_TILE_KEY)
    )
    tile_members = tiles.agg(
        collect_list(when(is_indexed, fingerprint)).alias("residents"),
        collect_list(when(~is_indexed, fingerprint)).alias("visitors"),
    )
    candidate_tiles = tile_members.where(size("residents") > 0).select(
        "residents", "visitors"
    )
    # The star edges a task emits depend on its row order, so materialize them before any shuffle.
    return materialize_as_parquet(
        candidate_tiles.mapInArrow(
            partial(_compare_tiles, max_distance), "src long, dst long"
        )
    )


def _split_into_tiles(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Salt the indexed and probe rows of skewed anchors into groups, with one tile per combination of groups."""
    is_indexed = col("at_home")
    group_counts = assignments.groupBy(*_ANCHOR_KEY).agg(
        ceil(count_if(is_indexed) / tile_size).cast("int").alias("resident_groups"),
        ceil(count_if(~is_indexed) / tile_size).cast("int").alias("visitor_groups"),
    )
    assignments = assignments.join(
        materialize_as_parquet(group_counts.where(col("visitor_groups") > 1)),
        _ANCHOR_KEY,
        "left",
    )
    for side, is_on_side in (("resident", is_indexed), ("visitor", ~is_indexed)):
        num_groups = greatest(f"{side}_groups", lit(1))
        salt = array(pmod(xxhash64("fingerprint"), num_groups).cast("int"))
        all_salts = sequence(lit(0), num_groups - 1)
        assignments = assignments.withColumn(
            f"{side}_tile", explode(when(is_on_side, salt).otherwise(all_salts))
        )
    return assignments.select(*_TILE_KEY, "at_home", "fingerprint")


def _compare_tiles(
    max_distance: int, tile_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in tile_batches:
        indexed, probes = (column.flatten().to_numpy() for column in tiles.columns)
        indexed_counts, probe_counts = (
            column.value_lengths().to_numpy() for column in tiles.columns
        )
        starts = np.repeat(batches.sizes_to_offsets(probe_counts)[:-1], indexed_counts)
        sizes = np.repeat(probe_counts, indexed_counts)
        star_edges = [np.empty((2, 0), np.int64)]
        for rows in batches.slice_by_size(sizes, _COMPARISONS_PER_STEP):
            left = np.repeat(indexed[rows], sizes[rows])
            right = probes[batches.concat_ranges(starts[rows], sizes[rows])]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left < right)
            star_edges.append(
                _to_star_edges(np.stack([left[is_match], right[is_match]]))
            )
        yield pa.record_batch(
            list(_to_star_edges(np.concatenate(star_edges, axis=1))), ["src", "dst"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[roots]])
    return np.ascontiguousarray(star_edges[:, star_edges[0] != star_edges[1]])
