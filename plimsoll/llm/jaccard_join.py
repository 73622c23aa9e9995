"""An exact Jaccard self-join on word shingles using adaptive prefix filtering.

Shingles are ordered by ascending frequency. If two sets need an overlap of a shingles to be similar,
their prefixes of length size - a + m share at least m (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012). For each document, m is chosen to minimise the estimated cost: a longer prefix
reads more postings but leaves fewer candidates to verify.

Candidate pairs are generated only from short posting lists. A document with c frequent shingles in its
prefix still needs m - c matches on short lists, so a longer prefix usually lets it skip the long lists.
Documents that cannot skip them, such as members of a large near-duplicate group, are verified against
each other in blocks, which emit a spanning forest rather than pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    monotonically_increasing_id,
    struct,
    transform,
)

from plimsoll.llm.components import summarize_components, local_connected_components
from plimsoll.llm.ragged import lengths_to_offsets, to_lists
from plimsoll.llm.shingles import hashed_shingles, shingle_overlaps
from plimsoll.llm.survivors import deduplicate_by_group, text_hash
from plimsoll.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    slice_text_batches,
    with_computed_columns,
)
from plimsoll.llm.totals import sum_partitions
from plimsoll.operators.lookup import Lookup
from plimsoll.storage import checkpoint, discarding_shuffles

# Cost model: verifying this many shingles of a candidate costs about as much as reading one posting.
_SHINGLES_PER_POSTING = 4

# Approximate maximum number of shingles in a block verified by a single task.
_BLOCK_SHINGLES = 1_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The other settings affect only performance, never the result. Shingle frequencies are estimated
    with ``2 ** counter_bits`` counters. A shingle is frequent if its posting list has more than
    ``crowd`` documents. A verification block has about ``block_size`` documents.
    """

    width: int = 5
    threshold: float = 0.8
    counter_bits: int = 22
    crowd: int = 16
    block_size: int = 128

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    def groups(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Compute the connected components of the similarity graph over full texts.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
        forms a single shingle. Returns one row per input row: ``key``, ``n_shingles``, ``component_id``
        (smallest id in the component), ``group_size``, ``kept`` (whether the row has that id) and
        ``text_hash``.

        A null or blank text has no shingles and matches nothing. Duplicate rows match each other, rows
        that share only an id do not, and a null id is the minimum only if the component has no other
        id. Other columns are ignored, and empty input produces empty output.
        """
        return self._components(docs, key, text).drop("component")

    def drop_near_copies(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep exactly one row per component from ``groups``, preserving all columns."""
        return deduplicate_by_group(
            docs, self._components(docs, key, text), "component", key, text
        )

    def _components(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        """Return the ``groups`` output plus a ``component`` key that is unique even when ids are not."""
        rows = docs.select(
            col(key).cast("long").alias("id"), text_hash(text), col(text).alias("text")
        )
        with discarding_shuffles(docs.sparkSession):
            signatures = checkpoint(self._signatures(rows, self._frequencies(rows)))
            non_empty = signatures.filter("size > 0")
            sets = checkpoint(_group_identical_sets(non_empty))
            prefixes = checkpoint(
                self._adapt_prefixes(
                    _shared_postings(_representative_signatures(non_empty, sets))
                )
            )
            candidates = checkpoint(self._meetings(prefixes))
            components = summarize_components(
                sets,
                self._verify(candidates, _lookup_node_texts(candidates, sets, rows)),
            )

        set_components = sets.join(components, "node", "left").selectExpr(
            "digest",
            "coalesce(component, node) AS component",
            "coalesce(component_id, id) AS component_id",
            "coalesce(group_size, copies) AS group_size",
        )
        empty = signatures.filter("size = 0").selectExpr(
            "*", "node AS component", "id AS component_id", "1L AS group_size"
        )
        return (
            non_empty.join(set_components, "digest")
            .unionByName(empty)
            .select(
                col("id").alias(key),
                col("size").alias("n_shingles"),
                "component_id",
                "group_size",
                expr("id <=> component_id AS kept"),
                "text_hash",
                "component",
            )
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _slack(self, size: int) -> int:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        numerator, denominator = self._ratio
        return size * (denominator - numerator) // denominator

    def _most_matches(self, size: int) -> int:
        """Return the maximum m for a set, which lets its prefix grow by about a fifth."""
        return min(4 + self._slack(size) // 5, size - self._slack(size))

    def _frequencies(self, rows: DataFrame) -> np.ndarray:
        """Count the shingles that hash to each counter across all documents."""

        def count_shingles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counters = np.zeros(1 << self.counter_bits, np.float32)
            for batch in slice_text_batches(batches):
                shingles = np.concatenate(hashed_shingles(batch["text"], self.width))
                np.add.at(counters, self._counter_of(shingles), np.float32(1))
            return counters

        return sum_partitions(
            rows.select("text"), count_shingles, 1 << self.counter_bits
        )

    def _counter_of(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(64 - self.counter_bits)).view(np.int64)

    def _signatures(self, rows: DataFrame, frequencies: np.ndarray) -> DataFrame:
        """Compute each row's shingle set ``digest`` and ``size``, and the longest ``prefix`` any pair needs.

        The first ``rare`` shingles of the prefix have counts low enough to be explained by hash collisions.
        """
        broadcast_frequencies = rows.sparkSession.sparkContext.broadcast(frequencies)
        median_count = float(np.median(frequencies))
        rare_limit = median_count + 8 * math.sqrt(median_count) + self.crowd

        def build_prefix(shingles: np.ndarray) -> tuple[np.ndarray, int]:
            max_candidate_size = math.ceil(len(shingles) / self.threshold)
            length = self._slack(len(shingles)) + self._most_matches(max_candidate_size)
            counters = broadcast_frequencies.value[self._counter_of(shingles)]
            # Shingles are already sorted by hash, so a stable sort breaks ties consistently across sets.
            prefix_idx = counters.argsort(kind="stable")[:length]
            return shingles[prefix_idx].view(np.int64), np.count_nonzero(
                counters[prefix_idx] <= rare_limit
            )

        def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_text_batches(batches):
                sets = hashed_shingles(batch["text"], self.width)
                digests, (prefixes, rare_counts) = list(
                    map(xxhash.xxh3_128_digest, sets)
                ), zip(*map(build_prefix, sets))
                prefix_lists = to_lists(
                    np.concatenate(prefixes),
                    lengths_to_offsets(list(map(len, prefixes))),
                )
                yield batch["id"], batch["text_hash"], digests, list(
                    map(len, sets)
                ), prefix_lists, rare_counts

        schema = "id long, text_hash long, digest binary, size long, prefix array<long>, rare int"
        return map_partitions(rows, compute_signatures, schema).withColumn(
            "node", monotonically_increasing_id()
        )

    def _adapt_prefixes(self, postings: DataFrame) -> DataFrame:
        """Add ``matches`` (each set's m) and ``need`` (the matches required on short posting lists)."""

        def choose_prefixes(sets: pa.ListArray) -> Columns:
            split_offsets = lengths_to_offsets(sets.value_lengths().to_numpy())[1:-1]
            sizes, positions, lengths = (
                np.split(x.to_numpy(), split_offsets) for x in sets.flatten().flatten()
            )
            return list(
                zip(
                    *map(
                        self._cheapest_prefix,
                        (int(x[0]) for x in sizes),
                        positions,
                        lengths,
                    )
                )
            )

        postings_agg = collect_list(
            struct("position", "shingle", "length", "leader")
        ).alias("postings")
        cost_inputs = transform(
            "postings",
            lambda posting: struct("size", posting["position"], posting["length"]),
        )
        grouped = (
            postings.groupBy("node", "size")
            .agg(postings_agg)
            .withColumn("costs", cost_inputs)
        )
        prefixes = with_computed_columns(
            grouped, "costs", choose_prefixes, "matches long, need long"
        )
        return prefixes.select("node", "size", "matches", "need", inline("postings"))

    def _cheapest_prefix(
        self, size: int, positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[int, int]:
        """Choose m from the prefix positions and posting list lengths of a set's shared shingles."""
        matches = np.arange(1, self._most_matches(size) + 1)
        last_positions = self._slack(size) + matches - 1
        is_frequent = lengths > self.crowd

        def sum_over_prefixes(weights: np.ndarray) -> np.ndarray:
            return np.bincount(positions, weights, last_positions[-1] + 1).cumsum()[
                last_positions
            ]

        required = matches - sum_over_prefixes(is_frequent)
        num_postings = sum_over_prefixes((lengths - 1) * ~is_frequent)
        num_lists = sum_over_prefixes(~is_frequent)
        # Each candidate accounts for ``required`` postings, each from a different posting list.
        num_filtered = (num_lists >= required) * (
            num_postings // np.maximum(required, 1)
        )
        num_candidates = np.where(
            required > 0, num_filtered, sum_over_prefixes(lengths - 1)
        )
        cost = num_postings + num_candidates * (1 + size / _SHINGLES_PER_POSTING)
        best = np.lexsort([cost, required <= 0])[0]
        return int(matches[best]), int(required[best])

    def _meetings(self, prefixes: DataFrame) -> DataFrame:
        """Assign sets to candidate groups so that every similar pair shares at least one group.

        A group is keyed by the leader of a posting list. The lists of near-duplicate documents usually
        share a leader, so a text is shuffled to few groups regardless of how many candidates it has.
        """
        short_postings = prefixes.filter(col("length") <= self.crowd)
        x, y = (
            short_postings.select("shingle", struct("*").alias(side)) for side in "xy"
        )
        numerator, denominator = self._ratio
        min_overlap = f"(({numerator} * (x.size + y.size) + {numerator + denominator - 1}) div {numerator + denominator})"
        # The shingle is in both pair-specific prefixes for any m greater than its depth.
        depth = f"greatest(x.position - x.size, y.position - y.size) + {min_overlap}"
        candidates = (
            x.join(y, "shingle")
            .filter(f"x.node < y.node AND least(x.size, y.size) >= {min_overlap}")
            .filter(f"{depth} < greatest(x.matches, y.matches)")
            .groupBy(
                *(
                    col(f"{s}.{name}").alias(f"{s}_{name}")
                    for s in "xy"
                    for name in ("node", "size")
                )
            )
            .agg(
                F.min("x.leader").alias("leader"),
                *(
                    expr(
                        f"count_if({depth} < {s}.matches) >= min({s}.need) AS {s}_agrees"
                    )
                    for s in "xy"
                ),
            )
            .filter("x_agrees AND y_agrees")
            .selectExpr(
                "leader", "stack(2, x_node, x_size, y_node, y_size) AS (node, size)"
            )
        )
        # If neither of two similar sets can skip the long lists, their first shared shingle groups them.
        fallback_candidates = prefixes.filter(
            f"need <= 0 AND length > {self.crowd} AND position <= size * {denominator - numerator} div {denominator}"
        )
        return candidates.unionByName(
            fallback_candidates.select("leader", "node", "size")
        ).distinct()

    def _verify(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) that preserve the connectivity of each candidate group's similar pairs.

        A group is split into blocks, each verified together with the leader. Sets in the leader's
        component are already connected, so only the rest are compared against other blocks. A group of
        near-duplicates that are all similar to their original therefore takes linear time.
        """
        num_blocks = ceil(
            greatest(count("*") / self.block_size, F.sum("size") / _BLOCK_SHINGLES)
        )
        large_groups = (
            candidates.groupBy("leader")
            .agg(num_blocks.alias("blocks"))
            .filter("blocks > 1")
        )
        with_block_counts = (
            Lookup.of(large_groups, ["leader"]).attach(candidates).fillna({"blocks": 1})
        )
        block_rows = checkpoint(
            with_block_counts.join(texts, "node").withColumn(
                "block", expr("pmod(xxhash64(node), blocks)")
            )
        )
        other_blocks = explode(
            expr("filter(sequence(0L, blocks - 1), other -> other != block)")
        )

        def verify_tiles(tiles: DataFrame, *keys: str) -> DataFrame:
            tiles = tiles.select(*keys, "node", "text")
            return map_groups(
                tiles, keys, self._link_tile, "leader long, node long, root long"
            )

        leaders = block_rows.filter("node = leader").withColumn("block", other_blocks)
        local_edges = checkpoint(
            verify_tiles(block_rows.unionByName(leaders), "leader", "block")
        )

        multi_block_rows = block_rows.filter("blocks > 1")
        leader_edges = local_edges.filter("root = leader")
        unresolved = checkpoint(
            multi_block_rows.filter("node != leader").join(
                leader_edges, ["leader", "node"], "anti"
            )
        )
        if unresolved.isEmpty():
            return local_edges.selectExpr("node AS a", "root AS b")
        query_block_counts = Lookup.of(
            unresolved.groupBy("leader").agg(num_blocks.alias("parties")), ["leader"]
        )
        query_rows = query_block_counts.attach(unresolved).withColumns(
            {"party": expr("pmod(xxhash64(node, 1), parties)"), "block": other_blocks}
        )
        index_rows = query_block_counts.attach(multi_block_rows, "inner").withColumn(
            "party", expr("explode(sequence(0L, parties - 1))")
        )
        cross_block_edges = verify_tiles(
            index_rows.unionByName(query_rows), "leader", "block", "party"
        )
        return (
            local_edges.unionByName(cross_block_edges)
            .selectExpr("node AS a", "root AS b")
            .distinct()
        )

    def _link_tile(self, tile: pa.RecordBatch) -> Columns:
        """Link each set to its component root: the leader if connected to it, otherwise the lowest node id."""
        leader, (numerator, denominator) = tile["leader"][0].as_py(), self._ratio
        order = np.lexsort([tile["node"].to_numpy(), tile["node"].to_numpy() != leader])
        nodes = tile["node"].to_numpy()[order]
        overlaps = shingle_overlaps(tile["text"].take(order), self.width)
        unions = overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
        is_similar = np.triu(denominator * overlaps >= numerator * unions, 1)
        roots = nodes[local_connected_components(len(nodes), *np.nonzero(is_similar))]
        is_non_root = roots != nodes
        return (
            np.full(is_non_root.sum(), leader),
            nodes[is_non_root],
            roots[is_non_root],
        )


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Collapse documents with identical shingle sets into a single ``node``."""
    grouped = signatures.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        F.min(struct("node", "id", "text_hash")).alias("example"),
    )
    return grouped.withColumn("node", col("example.node"))


def _representative_signatures(signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the signature of one representative row per distinct set."""
    representatives = Lookup.of(
        sets.filter("copies > 1").selectExpr("digest", "node AS example"), ["digest"]
    )
    return representatives.attach(signatures).filter(
        "example IS NULL OR example = node"
    )


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Return postings for shingles found in multiple prefixes, with each list's ``length`` and ``leader``.

    Most postings belong to singleton lists of rare shingles. These are shuffled only once and then
    dropped, while potentially long lists go directly to an aggregation. The leader is the set with the
    fewest rarer shingles, which makes it the most likely original.
    """
    postings = sets.selectExpr(
        "node", "size", "rare", "posexplode(prefix) AS (position, shingle)"
    )
    rare, common = (
        postings.filter(f"position {op} rare").drop("rare") for op in ("<", ">=")
    )
    shared_rare = rare.withColumn(
        "length", count("*").over(Window.partitionBy("shingle"))
    ).filter("length > 1")
    pruned_postings = checkpoint(common.unionByName(shared_rare.drop("length")))
    list_stats = pruned_postings.groupBy("shingle").agg(
        count("*").alias("length"),
        F.min(struct("position", "node"))["node"].alias("leader"),
    )
    return pruned_postings.join(checkpoint(list_stats.filter("length > 1")), "shingle")


def _lookup_node_texts(
    candidates: DataFrame, sets: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return one ``text`` for each ``node`` that belongs to a candidate group."""
    representatives = sets.join(candidates, "node", "semi").select("example.*")
    matched_rows = Lookup.of(representatives, ["id", "text_hash"]).attach(rows, "inner")
    return matched_rows.select("node", "text").dropDuplicates(["node"])
