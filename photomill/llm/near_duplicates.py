"""Near-duplicate detection: HyperMinHash finds candidates, exact Jaccard similarity verifies them.

1. Deduplicate documents with identical shingle sets, keeping the lowest id as the representative.
2. Assign documents that match on a band of registers to the same LSH *bucket*.
3. Compare each document with the most central one it shares a bucket with. Matches form a *cluster*
   (the ``family`` column). This resolves any number of near copies with one comparison per copy.
4. In buckets that still contain multiple clusters, prune documents that have too many unique
   shingles to reach the threshold.
5. While such a bucket is oversized, compare each document with its top few matches among a subset
   of its neighbours. This takes linear work and merges most of the bucket into one cluster.
6. Compare all sketches in a bucket across clusters, in tiles of bounded size, and verify each
   candidate against the partition of the cluster that it matched.
7. Merge clusters joined by a verified edge into connected components.

Buckets are never capped and pairs within a group are never enumerated. Banding and estimation
together miss about one in a million pairs at the default threshold, and far fewer above it.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photomill.llm import arrays, hyperminhash
from photomill.llm.components import connected_components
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
from photomill.llm.hyperminhash import NUM_BUCKETS
from photomill.operators.joins import join_lookup_table

SLICE_BYTES = 1 << 20

# Maximum probability that a pair at the threshold matches in no band. This limits the band width.
MISS_PROBABILITY = 2e-6

# A bucket is oversized if over CIRCLE_SKETCHES members are outside its largest cluster. It is split into groups
# of that size, and each node's top BEST_MATCHES are verified, until a round merges less than WORTHWHILE_SHARE.
CIRCLE_SKETCHES = 64
BEST_MATCHES = 3
WORTHWHILE_SHARE = 0.25

# A probe compares a node in one cluster (family) with one partition (part) of a target cluster (host).
PROBE_COLUMNS = ("node", "family", "host", "part")


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Jaccard similarity threshold (``percent``) and shingle length (``words``) for matching.

    The other fields limit the data held by each task and never affect the result.
    """

    percent: int = 75
    words: int = 5
    tile_sketches: int = 512
    part_shingles: int = 50_000

    @property
    def band_registers(self) -> int:
        """The number of registers in an LSH band."""
        miss_probs = {
            n: (1 - (self.percent / 100) ** n) ** (NUM_BUCKETS // n)
            for n in range(1, 17)
        }
        return max(
            (n for n, miss_prob in miss_probs.items() if miss_prob <= MISS_PROBABILITY),
            default=1,
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the row's component, and ``kept`` marks rows with that id.
    Texts are never truncated, and the threshold is inclusive. Null texts and texts without words
    match nothing. Rows with a null id also match nothing, have no component and are kept. Duplicate
    rows get the same result. Other columns are ignored, and empty input gives empty output.
    """
    with workspace(docs.sparkSession) as materialize:
        sketches = materialize(
            _sketch_documents(
                docs.select(doc_id(), text_hash(), sanitize_text()), config
            )
        )
        search = _NearDuplicateSearch(docs, sketches, config, materialize)
        clusters, candidates = search.thin_crowds(search.form_families())
        components = connected_components(
            search.link_families(clusters, candidates), materialize
        )
        groups = join_lookup_table(
            clusters, components.withColumnRenamed("node", "family"), ["family"], "left"
        )
        groups = search.nodes.select("digest", "node").join(groups, "node", "left")
        component_id = F.coalesce("least", "family", "node", "doc_id")
        return settle(
            join_lookup_table(sketches, groups, ["digest"], "left").select(
                *("doc_id", "text_hash", "n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


class _NearDuplicateSearch:
    """State for one search. A *node* is a distinct shingle set, keyed by its lowest document id.

    ``members`` maps nodes to LSH buckets with at least two members. ``suspects`` holds those nodes
    with their texts and their ``centrality``, the total size of the buckets they belong to.
    """

    def __init__(
        self,
        docs: DataFrame,
        sketches: DataFrame,
        config: NearDuplicateConfig,
        materialize: Materializer,
    ):
        self.likeness, self.keep = config, materialize
        first_doc = F.min(
            F.struct("doc_id", "text_hash", "n_shingles", "registers")
        ).alias("first")
        representatives = (
            sketches.where("digest IS NOT NULL").groupBy("digest").agg(first_doc)
        )
        self.nodes = materialize(
            representatives.select("digest", "first.*").withColumnRenamed(
                "doc_id", "node"
            )
        )
        self.members = materialize(self._shared_buckets())
        self.suspects = materialize(self._suspects(docs))

    def form_families(self) -> DataFrame:
        """Assign each bucketed node a cluster (``family``, its lowest node id) and a ``part`` of it."""
        ranks = self.suspects.select(
            "node", F.struct("centrality", "node").alias("rank")
        )
        ranked = self.members.join(ranks, "node")
        centres = ranked.groupBy("bucket").agg(F.max("rank").alias("rank"))
        pairs = join_lookup_table(self.members, centres, ["bucket"]).where(
            "node != rank.node"
        )
        pairs = pairs.select(
            "node", "rank", F.col("rank.node").alias("host")
        ).distinct()
        sketches = self.suspects.select("node", "registers", "n_shingles")
        pairs = pairs.join(sketches, "node").join(
            sketches.toDF("host", "theirs", "n"), "host"
        )
        pairs = pairs.where(
            _make_candidate_filter(self.likeness)(
                "registers", "theirs", "n_shingles", "n"
            )
        )
        best_centres = pairs.groupBy("node").agg(F.max_by("host", "rank").alias("host"))
        probes = best_centres.selectExpr("node", "node AS family", "host", "0L AS part")
        singletons = self.suspects.selectExpr("node", "node AS family", "0L AS part")
        return self._merged(singletons, self._confirm(probes, singletons))

    def thin_crowds(self, clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Cheaply merge clusters in oversized buckets and return the clusters and their candidates.

        Merging never adds candidates, so they only need to be selected once.
        """
        candidates = self.keep(self._contenders(clusters))
        prev_num_unmerged = math.inf
        for iteration in itertools.count():
            oversized = self.keep(
                _bucket_component_stats(candidates).where(
                    F.col("outsiders") > CIRCLE_SKETCHES
                )
            )
            num_unmerged = oversized.agg(F.zeroifnull(F.sum("outsiders"))).first()[0]
            if not 0 < num_unmerged <= (1 - WORTHWHILE_SHARE) * prev_num_unmerged:
                return clusters, candidates
            num_groups = shares(F.col("outsiders") + F.col("insiders"), CIRCLE_SKETCHES)
            group_id = F.pmod(
                F.xxhash64("node", "bucket", F.lit(iteration)), num_groups
            )
            grouped = join_lookup_table(candidates, oversized, ["bucket"]).withColumn(
                "strip", group_id
            )
            matches = self._compare(
                grouped.withColumn("partner", F.col("strip")), best_only=True
            )
            matches = (
                matches.groupBy(*PROBE_COLUMNS).max("score").toDF(*matches.columns)
            )
            window = Window.partitionBy("node").orderBy(F.desc("score"), "host", "part")
            ranked = matches.withColumn("rank", F.row_number().over(window))
            probes = ranked.where(F.col("rank") <= BEST_MATCHES).drop("score", "rank")
            merges = connected_components(self._confirm(probes, clusters), self.keep)
            clusters = self._merged(clusters, merges)
            prev_num_unmerged = num_unmerged
            candidates = self.keep(
                candidates.select("bucket", "node").join(clusters, "node")
            )

    def link_families(self, clusters: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the pairs of clusters connected by a verified match."""
        probes = self._compare(self._tiles(candidates)).drop("score")
        return self._confirm(probes.distinct(), clusters)

    def _merged(self, clusters: DataFrame, merges: DataFrame) -> DataFrame:
        """Apply the (source, target) pairs in ``merges``, then relabel and repartition the clusters."""
        joined = clusters.join(self.suspects.select("node", "n_shingles"), "node")
        joined = join_lookup_table(
            joined, merges.toDF("family", "centre"), ["family"], "left"
        )
        joined = self.keep(
            joined.selectExpr("node", "n_shingles", "nvl(centre, family) AS centre")
        )
        cluster_stats = joined.groupBy("centre").agg(
            F.min("node").alias("family"),
            shares(F.sum("n_shingles"), self.likeness.part_shingles).alias("parts"),
        )
        part = _hash_partition("node", F.col("parts")).alias("part")
        partitioned = join_lookup_table(joined, cluster_stats, ["centre"]).select(
            "node", "family", part
        )
        return self.keep(partitioned.distinct())

    def _compare(self, members: DataFrame, best_only: bool = False) -> DataFrame:
        """Shuffle sketches into one tile per bucket and ``strip``/``partner`` pair, and compare them."""
        config = self.likeness

        def compare_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, offsets in arrays.rebatch_by_group(batches, "tile"):
                yield _compare_sketches(rows, offsets, config, best_only)

        return (
            members.join(
                self.suspects.select("node", "n_shingles", "registers"), "node"
            )
            .withColumn(
                "tile", F.xxhash64("bucket", F.sort_array(F.array("strip", "partner")))
            )
            .select(
                "tile",
                "strip",
                "partner",
                "node",
                "family",
                "part",
                "n_shingles",
                "registers",
            )
            .repartition("tile")
            .sortWithinPartitions("tile", "strip", F.desc("family"), "part")
            .mapInArrow(
                compare_tiles,
                "node long, family long, host long, part long, score float",
            )
        )

    def _shared_buckets(self) -> DataFrame:
        band_bytes = 2 * self.likeness.band_registers
        bands = self.nodes.withColumn(
            "band", F.explode(F.lit(list(range(2 * NUM_BUCKETS // band_bytes))))
        )
        bucket = F.xxhash64(
            "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
        )
        members = bands.select(bucket.alias("bucket"), "node")
        bucket_sizes = (
            members.groupBy("bucket")
            .agg(F.count("*").alias("crowd"))
            .where("crowd > 1")
        )
        return members.join(broadcast_if_small(self.keep(bucket_sizes)), "bucket")

    def _suspects(self, docs: DataFrame) -> DataFrame:
        centrality = self.members.groupBy("node").agg(
            F.sum("crowd").alias("centrality")
        )
        bucketed_nodes = self.keep(self.nodes.drop("digest").join(centrality, "node"))
        join_keys = broadcast_if_small(
            bucketed_nodes.select(F.col("node").alias("doc_id"), "text_hash")
        )
        texts = join_results(docs.select(doc_id(), "text"), join_keys, "left_semi")
        texts = texts.select(
            F.col("doc_id").alias("node"), text_hash(), sanitize_text()
        ).distinct()
        return bucketed_nodes.join(texts, ["node", "text_hash"]).drop("text_hash")

    def _contenders(self, clusters: DataFrame) -> DataFrame:
        """Return the members of multi-cluster buckets that can still reach the threshold.

        A shingle unique to one candidate cannot be in any intersection, so pruning loses no matches.
        It removes large groups that share a template or original but are not similar enough.
        """
        sized_nodes = clusters.join(self.suspects.select("node", "n_shingles"), "node")
        members = self.members.join(sized_nodes, "node")
        buckets = members.groupBy("bucket").agg(
            (F.min("family") < F.max("family")).alias("mixed"),
            F.min("n_shingles").alias("least"),
        )
        members = self.keep(
            join_lookup_table(members, buckets.where("mixed"), ["bucket"])
        )
        texts = self.suspects.join(
            members.select("node").distinct(), "node", "left_semi"
        )
        shingle = F.explode(_make_shingle_udf(self.likeness)("text")).alias("shingle")
        by_shingle = texts.select("node", shingle).groupBy("shingle")
        doc_freqs = by_shingle.agg(F.min("node").alias("node"), F.count("*").alias("n"))
        unique_counts = (
            doc_freqs.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
        )
        max_intersection = F.col("n_shingles") - F.zeroifnull("own")
        min_union = F.col("n_shingles") + F.greatest(
            F.col("least") - max_intersection, F.lit(0)
        )
        members = members.join(unique_counts, "node", "left")
        candidates = members.where(
            100 * max_intersection >= self.likeness.percent * min_union
        )
        return candidates.select("bucket", "node", "family", "part")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split buckets into strips and replicate each member for every ``partner`` of its ``strip``.

        The largest cluster gets the last strips, which pair with the others but not with each other.
        """
        strip_size = self.likeness.tile_sketches
        in_largest = F.expr("family = largest")
        other_strips = shares(F.col("outsiders"), strip_size)
        largest_strips = shares(F.col("insiders"), strip_size)
        strip = F.when(
            in_largest, other_strips + _hash_partition("node", largest_strips)
        ).otherwise(_hash_partition("node", other_strips))
        partners = F.sequence(
            F.lit(0),
            F.when(in_largest, other_strips).otherwise(other_strips + largest_strips)
            - 1,
        )
        mixed_members = join_lookup_table(
            members, _bucket_component_stats(members).where("outsiders > 0"), ["bucket"]
        )
        return mixed_members.withColumn("strip", strip).withColumn(
            "partner", F.explode(partners)
        )

    def _confirm(self, probes: DataFrame, clusters: DataFrame) -> DataFrame:
        """Verify probes on full shingle sets and return a (``family``, ``host``) edge per match."""
        config = self.likeness

        def verify_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, offsets in arrays.rebatch_by_group(
                arrays.slice_batches(batches, SLICE_BYTES), "meeting"
            ):
                is_match = _verify_candidates(rows, offsets, config)
                yield from rows.select(["family", "host"]).filter(is_match).to_batches()

        groups = self._meetings(probes, clusters).join(
            self.suspects.select("node", "text"), "node"
        )
        groups = groups.repartition("meeting").sortWithinPartitions("meeting")
        return groups.mapInArrow(verify_batches, "family long, host long")

    def _meetings(self, probes: DataFrame, clusters: DataFrame) -> DataFrame:
        """Salt probes into groups of bounded size and replicate the target partition to each."""
        probes = self.keep(
            probes.join(self.suspects.select("node", "n_shingles"), "node")
        )
        num_salts = F.col("sittings")
        join_keys = ["host", "part"]
        salt_counts = probes.groupBy(join_keys).agg(
            shares(F.sum("n_shingles"), self.likeness.part_shingles).alias("sittings")
        )
        salted_probes = join_lookup_table(probes, salt_counts, join_keys).withColumn(
            "sitting", _hash_partition("node", num_salts)
        )
        targets = join_lookup_table(
            clusters.withColumn("host", F.col("family")), salt_counts, join_keys
        )
        targets = targets.withColumn(
            "sitting", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        columns = [
            F.concat_ws(":", *join_keys, "sitting").alias("meeting"),
            "node",
            "family",
            "host",
        ]
        return salted_probes.select(columns).unionByName(targets.select(columns))


def _sketch_documents(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Compute each row's sketch and 128-bit shingle set ``digest`` (null without an id or shingles)."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            shingle_sets = hyperminhash.shingle_sets(batch["text"], config.words)
            columns = {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": [
                    row.tobytes() for row in hyperminhash.compute_sketches(shingle_sets)
                ],
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, registers binary"
    )
    digest = F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("digest"))
    return texts.mapInArrow(sketch_batches, schema).withColumn("digest", digest)


def _make_shingle_udf(config: NearDuplicateConfig) -> Callable[..., Column]:
    @F.arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        batches = arrays.slice_batches([pa.record_batch({"text": texts})], SLICE_BYTES)
        shingle_sets = []
        for batch in batches:
            shingle_sets += hyperminhash.shingle_sets(batch["text"], config.words)
        offsets = arrays.offsets([len(shingles) for shingles in shingle_sets])
        return arrays.to_list_array(
            np.concatenate(shingle_sets).view(np.int64), offsets
        )

    return extract_shingles


def _make_candidate_filter(config: NearDuplicateConfig) -> Callable[..., Column]:
    @F.arrow_udf("boolean")
    def is_candidate(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        match_counts = hyperminhash.count_matches(
            _decode_registers(left), _decode_registers(right)
        )
        sizes = left_size.to_numpy(), right_size.to_numpy()
        return pa.array(
            hyperminhash.may_reach_threshold(
                config.percent / 100, *match_counts, *sizes
            )
        )

    return is_candidate


def _bucket_component_stats(members: DataFrame) -> DataFrame:
    """Return each bucket's ``largest`` cluster and the member counts inside and outside it."""
    cluster_sizes = members.groupBy("bucket", "family").count()
    return cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "family")).family.alias("largest"),
        F.max("count").alias("insiders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )


def _compare_sketches(
    rows: pa.Table, offsets: np.ndarray, config: NearDuplicateConfig, best_only: bool
) -> pa.RecordBatch:
    """Within each tile, pair nodes with partitions of other clusters that have a similar sketch."""
    registers = _decode_registers(rows["registers"])
    strip, partner, cluster, part, size = (
        rows[name].to_numpy()
        for name in ("strip", "partner", "family", "part", "n_shingles")
    )
    matches = []
    for tile in map(np.arange, offsets, offsets[1:]):
        left = tile[strip[tile] <= partner[tile]]
        right = tile[strip[tile] >= partner[tile]]
        num_equal, num_occupied = hyperminhash.count_cross_matches(
            registers[left], registers[right]
        )
        sizes = (size[left, None], size[right])
        score = num_equal / num_occupied
        is_candidate = hyperminhash.may_reach_threshold(
            config.percent / 100, num_equal, num_occupied, *sizes
        )
        is_candidate &= cluster[left, None] != cluster[right]
        if best_only:
            is_candidate &= right == right[(score * is_candidate).argmax(axis=1), None]
        else:
            is_candidate &= left[:, None] < right
        left_idx, right_idx = np.nonzero(is_candidate)
        run_starts = arrays.find_run_starts(
            left_idx, cluster[right[right_idx]], part[right[right_idx]]
        )
        matches.append(
            (
                left[left_idx[run_starts]],
                right[right_idx[run_starts]],
                score[is_candidate][run_starts],
            )
        )
    probe_idx, target_idx, scores = map(np.concatenate, zip(*matches))
    columns = [
        rows["node"].to_numpy()[probe_idx],
        cluster[probe_idx],
        cluster[target_idx],
        part[target_idx],
    ]
    return pa.record_batch([*columns, scores], [*PROBE_COLUMNS, "score"])


def _verify_candidates(
    rows: pa.Table, offsets: np.ndarray, config: NearDuplicateConfig
) -> np.ndarray:
    """Return a mask of the probe rows that match at least one target row in their group."""
    shingle_sets = hyperminhash.shingle_sets(rows["text"], config.words)
    is_target = pc.equal(rows["family"], rows["host"]).to_numpy()
    is_match = np.zeros(len(rows), bool)
    for group_idx in map(np.arange, offsets, offsets[1:]):
        target_idx, probe_idx = (
            group_idx[is_target[group_idx]],
            group_idx[~is_target[group_idx]],
        )
        is_match[probe_idx] = _matches_any(
            [shingle_sets[row] for row in probe_idx],
            [shingle_sets[row] for row in target_idx],
            config.percent,
        )
    return is_match


def _matches_any(
    probe_sets: list[np.ndarray], target_sets: list[np.ndarray], threshold_pct: int
) -> list[bool]:
    sizes = np.array([len(shingles) for shingles in target_sets])
    target_shingles = np.concatenate(target_sets)
    order = np.argsort(target_shingles)
    target_shingles, target_ids = (
        target_shingles[order],
        np.repeat(np.arange(len(target_sets)), sizes)[order],
    )

    def has_match(shingles: np.ndarray) -> bool:
        starts = target_shingles.searchsorted(shingles)
        ends = target_shingles.searchsorted(shingles, "right")
        intersection = np.bincount(
            target_ids[arrays.concat_ranges(starts, ends - starts)],
            minlength=len(target_sets),
        )
        return (
            100 * intersection >= threshold_pct * (len(shingles) + sizes - intersection)
        ).any()

    return [has_match(shingles) for shingles in probe_sets]


def _hash_partition(column: str, num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64(column), num_partitions)


def _decode_registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten(column).data.view("<u2").reshape(-1, NUM_BUCKETS)
