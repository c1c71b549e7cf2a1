"""Exact Jaccard similarity self-join on word n-gram sets, using a forest of signature trees.

In a single tree over the whole corpus, the bitmaps near the root would be all ones and prune
nothing. Trees are therefore built per *block* (the ``grove`` column), and blocks are chosen so
that matching sets always share one:

1. Deduplicate identical sets. The threshold limits how many unmatched tokens a set can have, so
   drop any set with more tokens than that which occur in no other set.
2. Apply prefix filtering. Tokens that occur in the same sets define one block. Each set joins the
   blocks of its rarest tokens, up to one token more than it may leave unmatched. This prefix
   always includes the rarest shared token of a matching pair.
3. Index each set in its largest block only, in trees of bounded size that all include the block's
   centre. The resulting edges merge any number of near-duplicates into initial *clusters* (the
   ``family`` column) in linear time.
4. Partition blocks that still span multiple clusters into trees, and compare every pair of trees
   that could connect different clusters.

Nothing is approximated or truncated. Each task returns only a spanning forest of the edges it
finds, which avoids listing all pairs in a component. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photomill.llm import arrays, signature_tree
from photomill.llm.components import connected_components, local_connected_components
from photomill.llm.corpus import (
    Materializer,
    broadcast_if_small,
    doc_id,
    join_results,
    settle,
    shares,
    text_hash,
    sanitize_text,
    workspace,
)
from photomill.llm.hyperminhash import shingle_sets
from photomill.operators.joins import join_lookup_table

SLICE_BYTES = 1 << 20

# The unique-token prefilter samples this multiple of the token fraction that may go unmatched.
PROBE_FACTOR = 2.5

# Minimum cost of a set against a tree's token budget, which also bounds the sets per tree.
MIN_SET_COST = 256


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Match documents whose ``words``-word shingles have at least ``percent`` Jaccard similarity.

    ``tree_tokens`` is the token budget per tree; it does not affect the result.
    """

    percent: int = 90
    words: int = 3
    tree_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and words must be positive"
            )


def jaccard_components(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Each output row has ``n_shingles``, ``component_id`` (the component's minimum id),
    ``component_size`` (its row count) and ``kept`` (whether the row has that minimum id).

    Texts are never truncated, and the threshold is inclusive. Null texts, texts without words and
    rows with a null id match nothing. Duplicate rows get the same result, and rows that share only
    an id are evaluated independently. Other columns are not read, and empty input returns no rows.
    """
    with workspace(docs.sparkSession) as materialize:
        rows, candidates = _find_candidates(docs, config, materialize)
        forest = _SignatureForest(
            materialize(_build_token_sets(docs, candidates, config)),
            config,
            materialize,
        )
        groups = candidates.join(forest.components(), "node").select("digest", "least")
        rows = join_lookup_table(rows, groups, ["digest"], "left")
        group_key = F.coalesce(F.col("least").cast("string"), F.hex("digest"))
        rows = materialize(
            rows.select("doc_id", "text_hash", "n_shingles", group_key.alias("group"))
        )
        group_stats = F.min("doc_id").alias("first"), F.count("*").alias("n")
        group_stats = (
            rows.dropna(subset="group")
            .groupBy("group")
            .agg(*group_stats)
            .where("n > 1")
        )
        component_id = F.coalesce("first", "doc_id")
        return settle(
            join_lookup_table(rows, group_stats, ["group"], "left").select(
                *("doc_id", "text_hash", "n_shingles"),
                component_id.alias("component_id"),
                F.coalesce("n", F.lit(1)).alias("component_size"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


class _SignatureForest:
    """Per-block signature trees over ``sets``, with columns ``node``, ``size`` and ``tokens``."""

    def __init__(
        self, sets: DataFrame, config: JaccardJoinConfig, materialize: Materializer
    ):
        self.sets = sets
        self.threshold = config
        self.keep = materialize
        self.members = materialize(self._memberships())

    def components(self) -> DataFrame:
        """Return each ``node`` in a block with the minimum node of its component (``least``)."""
        primary_blocks = self.keep(self._homes())
        clusters = connected_components(
            self._traverse(self._home_trees(primary_blocks)), self.keep
        )
        clusters = primary_blocks.join(clusters, "node", "left").select(
            "node",
            F.xxhash64("grove", "tree").alias("home"),
            F.coalesce("least", "node").alias("family"),
        )
        clusters = self.keep(clusters)
        edges = self._traverse(self._tree_pairs(self.keep(self._contenders(clusters))))
        cluster_edges = self._as_families(edges, clusters)
        merged = connected_components(cluster_edges, self.keep).withColumnRenamed(
            "node", "family"
        )
        merged = join_lookup_table(clusters, merged, ["family"], "left")
        return merged.select("node", F.coalesce("least", "family").alias("least"))

    def _memberships(self) -> DataFrame:
        """Return the blocks of each ``node`` and the maximum set size it can match in each.

        A pair only needs to be found in the block of its rarest shared token. Rarer tokens cannot
        contribute to the overlap there, which tightens the size bound (``limit``).
        """
        postings = self.sets.select("node", F.explode("tokens").alias("token"))
        token_aggs = F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias(
            "grove"
        )
        with workspace(postings.sparkSession) as materialize:
            shared_tokens = materialize(
                postings.groupBy("token").agg(*token_aggs).where("holders > 1")
            )
            blocks = join_lookup_table(postings, shared_tokens, ["token"]).groupBy(
                "node", "holders", "grove"
            )
            blocks = self.keep(blocks.count())
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), F.desc("grove")
        )
        blocks = blocks.withColumn("overlap", F.sum("count").over(frequency_window))
        percent = self.threshold.percent
        return (
            blocks.join(self.sets.select("node", "size"), "node")
            .where(f"100 * overlap >= {percent} * size")
            .withColumn(
                "limit", F.expr(f"{100 + percent} * overlap div {percent} - size")
            )
            .select("grove", "node", "size", "limit")
        )

    def _homes(self) -> DataFrame:
        """Return each node's primary (largest) block, its ``tree`` and the block's ``centre``."""
        centre_rank = F.struct(F.col("limit") / F.col("size"), "node")
        block_stats = self.members.groupBy("grove").agg(
            F.count("*").alias("crowd"), F.max(centre_rank).node.alias("centre")
        )
        primary_blocks = join_lookup_table(
            self.members, block_stats.where("crowd > 1"), ["grove"]
        ).groupBy("node", "size")
        primary_blocks = primary_blocks.agg(
            F.max(F.struct("crowd", "grove", "centre")).alias("home")
        )
        primary_blocks = primary_blocks.select(
            "node", "size", "home.grove", "home.centre"
        )
        tree_counts = primary_blocks.groupBy("grove").agg(
            self._trees_for(F.sum(_set_cost())).alias("trees")
        )
        return join_lookup_table(primary_blocks, tree_counts, ["grove"]).withColumn(
            "tree", _assign_tree(F.col("trees"))
        )

    def _home_trees(self, primary_blocks: DataFrame) -> DataFrame:
        assignments = primary_blocks.select(
            "grove", "tree", F.explode(F.array("node", "centre")).alias("node")
        )
        return assignments.distinct().withColumn("partner", F.col("tree"))

    def _contenders(self, clusters: DataFrame) -> DataFrame:
        """Return members that may match a node from another cluster in the same block.

        This splits each block's tree at the root. One branch is the largest cluster (flagged
        ``major``), which needs no self-comparison, and the other holds all remaining clusters.
        """
        members = self.members.join(clusters, "node")
        is_unresolved = "min(family) < max(family) AND min(home) < max(home)"
        blocks = (
            members.groupBy("grove")
            .agg(F.expr(is_unresolved).alias("open"))
            .where("open")
        )
        members = self.keep(join_lookup_table(members, blocks, ["grove"]))
        cluster_sizes = members.groupBy("grove", "family").count().groupBy("grove")
        largest = cluster_sizes.agg(
            F.max(F.struct("count", "family")).family.alias("largest")
        )
        members = join_lookup_table(members, largest, ["grove"]).selectExpr(
            "*", "family = largest AS major"
        )
        size_bounds = members.groupBy("grove").agg(
            F.expr("struct(min(size) AS size, max(limit) AS limit)").alias("whole"),
            F.expr(
                "struct(min(size) FILTER (WHERE NOT major) AS size,"
                " max(limit) FILTER (WHERE NOT major) AS limit)"
            ).alias("minor"),
        )
        other_bounds = F.expr("if(major, minor, whole)")
        can_match = (other_bounds["size"] <= F.col("limit")) & (
            F.col("size") <= other_bounds["limit"]
        )
        members = join_lookup_table(members, size_bounds, ["grove"]).where(can_match)
        return members.select("grove", "node", "size", "major")

    def _tree_pairs(self, candidates: DataFrame) -> DataFrame:
        """Assign each node a ``tree``, with one row per ``partner`` tree to compare it against."""
        is_major = F.col("major")
        tree_counts = candidates.groupBy("grove").agg(
            self._trees_for(F.sum(F.when(~is_major, _set_cost()))).alias("minors"),
            self._trees_for(F.sum(F.when(is_major, _set_cost()))).alias("majors"),
            F.bool_and(is_major).alias("settled"),
        )
        n_minor = F.col("minors")
        n_major = F.col("majors")
        tree = F.when(is_major, n_minor + _assign_tree(n_major)).otherwise(
            _assign_tree(n_minor)
        )
        partners = F.sequence(
            F.lit(0), F.when(is_major, n_minor).otherwise(n_minor + n_major) - 1
        )
        assignments = join_lookup_table(
            candidates, tree_counts.where("NOT settled"), ["grove"]
        )
        return assignments.withColumn("tree", tree).withColumn(
            "partner", F.explode(partners)
        )

    def _traverse(self, assignments: DataFrame) -> DataFrame:
        """Return spanning-forest edges for the matches within or between the paired trees."""
        percent = self.threshold.percent

        def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, offsets in arrays.rebatch_by_group(batches, "meeting"):
                tree_pairs = map(rows.slice, offsets, np.diff(offsets))
                edges = np.concatenate(
                    [_spanning_edges(pair, percent) for pair in tree_pairs], 1
                )
                yield pa.record_batch(list(edges), ["node", "other"])

        pair_key = "concat_ws(':', grove, least(tree, partner), greatest(tree, partner)) AS meeting"
        rows = assignments.selectExpr(pair_key, "node", "tree", "partner")
        rows = join_lookup_table(rows, self.sets.select("node", "tokens"), ["node"])
        rows = rows.repartition("meeting").sortWithinPartitions("meeting")
        return rows.mapInArrow(find_edges, "node long, other long")

    def _as_families(self, edges: DataFrame, clusters: DataFrame) -> DataFrame:
        lookup = clusters.select("node", "family")
        edges = join_lookup_table(
            join_lookup_table(edges, lookup, ["node"]),
            lookup.toDF("other", "theirs"),
            ["other"],
        )
        return edges.select("family", "theirs")

    def _trees_for(self, total_cost: Column) -> Column:
        return shares(total_cost, self.threshold.tree_tokens)


def _find_candidates(
    docs: DataFrame, config: JaccardJoinConfig, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``digest`` (null if unmatchable), and one row per candidate set.

    Counting every token would shuffle several times the corpus size. Sampling one hash range is
    enough to prove that most sets have too many unique tokens to match; the rest are candidates.
    """
    max_unmatched_percent = 100 - config.percent
    hash_cutoff = np.uint64(
        min(int(PROBE_FACTOR * max_unmatched_percent / 100 * 2**64), 2**64 - 1)
    )

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            sets = shingle_sets(batch["text"], config.words)
            columns = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(tokens) for tokens in sets],
                "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
                "probe": _sets_to_list_array(
                    [tokens[: tokens.searchsorted(hash_cutoff)] for tokens in sets]
                ),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, probe array<long>"
    )
    digest = F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("digest"))
    fingerprints = docs.select(doc_id(), text_hash(), sanitize_text()).mapInArrow(
        fingerprint_batches, schema
    )
    with workspace(docs.sparkSession) as materialize_temp:
        with_node_ids = fingerprints.withColumn("node", F.monotonically_increasing_id())
        rows = materialize_temp(with_node_ids.withColumn("digest", digest))
        by_digest = rows.dropna(subset="digest").groupBy("digest")
        first_nodes = by_digest.agg(
            F.min("node").alias("first"), F.count("*").alias("n")
        ).where("n > 1")
        duplicates = join_lookup_table(
            rows.select("digest", "node"), first_nodes, ["digest"]
        ).where("node > first")
        duplicates = broadcast_if_small(materialize_temp(duplicates.select("node")))
        sets = rows.dropna(subset="digest").join(duplicates, "node", "left_anti")
        by_token = sets.select("node", F.explode("probe").alias("token")).groupBy(
            "token"
        )
        unique_tokens = by_token.agg(
            F.min("node").alias("node"), F.count("*").alias("n")
        ).where("n = 1")
        sets = sets.drop("probe").join(
            unique_tokens.groupBy("node").count(), "node", "left"
        )
        candidates = sets.where(
            100 * F.zeroifnull("count") <= max_unmatched_percent * F.col("n_shingles")
        )
        return materialize(rows.drop("probe", "node")), materialize(
            candidates.drop("count", "n_shingles")
        )


def _build_token_sets(
    docs: DataFrame, candidates: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            tokens = _sets_to_list_array(shingle_sets(batch["text"], config.words))
            yield pa.record_batch({"node": batch["node"], "tokens": tokens})

    candidate_keys = broadcast_if_small(
        candidates.select("doc_id", "text_hash", "node")
    )
    texts = join_results(docs.select(doc_id(), "text"), candidate_keys).select(
        "node", sanitize_text()
    )
    sets = texts.distinct().mapInArrow(tokenise, "node long, tokens array<long>")
    return sets.withColumn("size", F.size("tokens").cast("long"))


def _spanning_edges(tree_pair: pa.Table, percent: int) -> np.ndarray:
    """Return an edge from each non-root node in a tree pair to the root of its local component."""
    nodes, trees, partners = (
        tree_pair[name].to_numpy() for name in ("node", "tree", "partner")
    )
    token_lists = tree_pair["tokens"].combine_chunks()
    tokens = token_lists.flatten().to_numpy()
    offsets = arrays.offsets(token_lists.value_lengths().to_numpy())
    leaves = signature_tree.build_leaves(tokens, offsets)
    # Sets with the same minimum token tend to be similar, so grouping them tightens node bounds.
    order = np.lexsort((leaves.smallest, tokens[offsets[:-1]]))
    left_rows = order[trees[order] <= partners[order]]
    right_rows = order[trees[order] >= partners[order]]
    if not len(left_rows) or not len(right_rows):
        return np.empty((2, 0), np.int64)
    right_leaves = None if trees[0] == partners[0] else leaves.take(right_rows)
    left, right = signature_tree.find_similar_leaf_pairs(
        leaves.take(left_rows), right_leaves, percent
    )
    roots = nodes[
        local_connected_components(len(nodes), left_rows[left], right_rows[right])
    ]
    return np.array([nodes, roots])[:, nodes != roots]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    offsets = arrays.offsets([len(tokens) for tokens in sets])
    return arrays.to_list_array(np.concatenate(sets).view(np.int64), offsets)


def _set_cost() -> Column:
    return F.greatest("size", F.lit(MIN_SET_COST))


def _assign_tree(n_trees: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_trees)
