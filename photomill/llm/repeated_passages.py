"""Exact substring deduplication against earlier documents, using run-length indexes.

A *window* is ``min_bytes`` consecutive bytes of a text. The corpus is too large to index in one
task, so texts are partitioned into blocks and each window is checked against one candidate block:

1. A window's *anchor* is its minimizer (lowest-hash substring), so equal windows share an anchor.
2. A shuffle finds each anchor's first document, its *owner*. The block that holds it is the anchor's
   *home*. Windows whose anchor occurs in only one document are unique and are skipped.
3. Each block builds a :class:`RunLengthIndex` of its own windows for which it is the home, and
   passages routed there from other documents probe that index. A matching statistic of
   ``min_bytes`` marks a window as a duplicate.
4. Unmatched windows are rerouted, using the whole window as the anchor, until none remain.

Hashes are only used for routing. Matching compares bytes, so a hash collision adds work but never
changes the result.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from photomill.llm import arrays, packets
from photomill.llm.corpus import (
    Materializer,
    doc_id,
    join_results,
    settle,
    shares,
    text_hash,
    sanitize_text,
    workspace,
)
from photomill.llm.run_length_index import RunLengthIndex
from photomill.session import get_parallelism

BLOCK_BYTES = 3 << 20

# Long texts are split into overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = 1 << 16

ANCHORS_PER_SHARD = 1 << 19

# Maximum number of blocks that send claims for the same anchor to one task.
BLOCKS_PER_GROUP = 1 << 16

ANCHOR_CLAIM_DTYPE = np.dtype(
    [("anchor", "u8"), ("owner", "i8"), ("block", "i4"), ("shared", "?")]
)
ANCHOR_ASSIGNMENT_DTYPE = np.dtype([("anchor", "u8"), ("owner", "i8"), ("home", "i4")])

CHUNK_SCHEMA = "doc_id long, text_hash long, start long, content binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id.

    Returns each input row as the struct ``document``, with ``n_bytes``, the maximal removed
    ``spans`` (``start`` and ``end``, in UTF-8 bytes), ``kept_bytes``, and ``kept_text``, which also
    drops characters split by a span boundary. Windows are matched against the original input.

    Null, empty and short texts have no windows, and very long texts are split into chunks. Rows
    with the same id are not deduplicated against each other, and rows with a null id are neither
    modified nor matched against. Other columns are preserved in ``document``; empty input returns
    no rows.
    """
    matches = find_repeated_spans(docs, min_bytes, block_bytes).groupBy(
        "doc_id", "text_hash"
    )
    matches = matches.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("marks")
    )
    joined = join_results(docs, matches, "left").select(
        F.struct("docs.*").alias("document"),
        sanitize_text("docs.text").cast("binary").alias("content"),
        F.coalesce("verdicts.marks", F.array()).alias("marks"),
    )
    # Matches are never nested, so span boundaries depend only on adjacent matches.
    matches, spans, content = F.col("marks"), F.col("spans"), F.col("content")
    opening = F.filter(
        matches, lambda match, i: (i == 0) | (F.get(matches, i - 1).end < match.start)
    )
    closing = F.filter(
        matches,
        lambda match, i: F.coalesce(
            F.get(matches, i + 1).start > match.end, F.lit(True)
        ),
    )
    merged = F.arrays_zip(opening.start.alias("start"), closing.end.alias("end"))
    return joined.withColumn("spans", merged).select(
        "document",
        F.length(content).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(content, spans).alias("kept_bytes"),
        _remove_spans(content, spans, whole_characters=True)
        .cast("string")
        .alias("kept_text"),
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``start`` and ``end`` byte offsets of window runs that occur in earlier documents."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    chunks = _split_into_chunks(docs, min_bytes)
    parallelism = get_parallelism(docs.sparkSession)
    matches = None
    n_bytes, n_windows = _count_bytes_and_windows(chunks, min_bytes)
    with workspace(docs.sparkSession) as materialize:
        for attempt in count():
            selector = _AnchorSelector(
                min_bytes, min_bytes if attempt else (min_bytes + 1) // 2, attempt
            )
            n_blocks = max(parallelism, n_bytes // block_bytes + 1)
            n_shards = max(
                parallelism, int(n_windows * selector.density) // ANCHORS_PER_SHARD + 1
            )
            passages = materialize(
                _route_passages(chunks, selector, n_blocks, n_shards)
            )
            results = materialize(
                _match_passages(
                    passages, min_bytes, n_bytes // n_blocks + 1, materialize
                )
            )
            new_matches = results.where("content IS NULL").drop("content")
            matches = (
                new_matches if matches is None else matches.unionByName(new_matches)
            )
            chunks = results.where("content IS NOT NULL").drop("end")
            n_bytes, n_windows = _count_bytes_and_windows(chunks, min_bytes)
            if not n_windows:
                return settle(matches)


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects a minimizer of ``length`` bytes from each window of ``window`` bytes."""

    window: int
    length: int
    seed: int

    @property
    def density(self) -> float:
        """The expected number of anchors per window."""
        return 2 / (self.window - self.length + 2)

    def of(self, chunks: pa.Table) -> list[np.ndarray]:
        """Return the anchor, row, offset and length of each run of windows sharing an anchor."""
        runs, row_offset = [], 0
        for batch in arrays.slice_batches(
            chunks.to_batches(), WINDOWS_PER_CHUNK, "content"
        ):
            data, bounds = arrays.flatten(batch["content"])
            hashes = arrays.rolling_hashes(data, self.length, self.seed)
            positions = arrays.sliding_window_argmin(
                hashes, self.window - self.length + 1
            )
            overlap = np.full(len(batch) - 1, self.window - 1)
            positions[arrays.concat_ranges(bounds[1:-1] - overlap, overlap)] = -1
            starts = arrays.find_run_starts(positions)
            in_bounds = positions[starts] >= 0
            starts, lengths = (
                starts[in_bounds],
                np.diff(starts, append=len(positions))[in_bounds],
            )
            rows = arrays.row_indices(np.searchsorted(starts, bounds))
            offsets = starts - bounds[rows]
            runs.append(
                (hashes[positions[starts]], rows + row_offset, offsets, lengths)
            )
            row_offset += len(batch)
        anchors, *rest = (np.concatenate(column) for column in zip(*runs))
        # Rehash the anchors: minimum hashes are small and would skew toward the first shards.
        return [arrays.mix64(anchors), *rest]


def _remove_spans(
    content: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes outside the spans. Only texts with spans to remove are sent to Python.

    A SQL lambda over the spans would copy the whole text once per span.
    """

    def strip_spans(data: bytes, starts: list[int], ends: list[int]) -> bytes:
        parts = (data[start:end] for start, end in zip([0, *ends], [*starts, None]))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @F.arrow_udf("binary")
    def strip_spans_udf(
        contents: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (contents, starts, ends))
        return pa.array(map(strip_spans, *columns), pa.binary())

    unchanged = F.size(spans) == 0
    udf_input = F.when(unchanged, F.lit(b"")).otherwise(content)
    return F.when(unchanged, content).otherwise(
        strip_spans_udf(udf_input, spans.start, spans.end)
    )


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    texts = docs.select(
        doc_id(), text_hash(), sanitize_text().cast("binary").alias("content")
    )
    last_start = F.length("content") - window
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(WINDOWS_PER_CHUNK))
    )
    chunks = texts.where("doc_id IS NOT NULL").withColumn("start", F.explode(starts))
    content = F.substring("content", F.col("start") + 1, WINDOWS_PER_CHUNK + window - 1)
    return chunks.withColumns(
        {"content": content, "start": F.col("start").cast("long")}
    )


def _count_bytes_and_windows(chunks: DataFrame, window: int) -> tuple[int, int]:
    """Return the total byte and window counts across all chunks."""
    n_bytes, n_rows = chunks.agg(
        F.zeroifnull(F.sum(F.length("content"))), F.count("*")
    ).first()
    return n_bytes, n_bytes - n_rows * (window - 1)


def _route_passages(
    chunks: DataFrame, selector: _AnchorSelector, n_blocks: int, n_shards: int
) -> DataFrame:
    """Return passages whose anchors occur in multiple documents, with ``owner`` and ``home``.

    Each block emits one claim per distinct anchor. With very many blocks, claims are pre-aggregated
    per group of blocks, so even an anchor present in every block does not become a hot key.
    """
    n_groups = math.ceil(n_blocks / BLOCKS_PER_GROUP)
    shards_per_group = math.ceil(n_shards / n_groups)

    def group_shard_ids(block: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return block.astype(np.int64) % n_groups * shards_per_group + _anchor_shard_ids(
            anchor, shards_per_group
        )

    def emit_claims(key: tuple, block: pa.Table) -> pa.Table:
        anchors, rows, _, _ = selector.of(block)
        order, starts = arrays.sort_and_group(anchors)
        doc_ids = block["doc_id"].to_numpy()[rows[order]]
        claims = np.empty(len(starts), ANCHOR_CLAIM_DTYPE)
        claims["anchor"], claims["block"] = anchors[order[starts]], key[0].as_py()
        claims["owner"] = np.minimum.reduceat(doc_ids, starts)
        claims["shared"] = np.maximum.reduceat(doc_ids, starts) > claims["owner"]
        return pa.table(
            packets.pack(group_shard_ids(claims["block"], claims["anchor"]), claims)
        )

    def combine_claims(shard: pa.Table) -> pa.Table:
        merged, _, _ = _merge_claims(packets.unpack(shard, ANCHOR_CLAIM_DTYPE))
        return pa.table(
            packets.pack(_anchor_shard_ids(merged["anchor"], n_shards), merged)
        )

    def resolve_claims(shard: pa.Table) -> pa.Table:
        destinations, assignments = _assign_anchors(
            packets.unpack(shard, ANCHOR_CLAIM_DTYPE)
        )
        if n_groups > 1:
            destinations = group_shard_ids(destinations, assignments["anchor"])
        return pa.table(packets.pack(destinations, assignments))

    def fan_out(shard: pa.Table, packed_assignments: pa.Table) -> pa.Table:
        claims = packets.unpack(shard, ANCHOR_CLAIM_DTYPE)
        shared, assignments = _lookup_assignments(claims["anchor"], packed_assignments)
        return pa.table(packets.pack(claims["block"][shared], assignments))

    def extract_passages(
        key: tuple, block: pa.Table, packed_assignments: pa.Table
    ) -> pa.Table:
        anchors, *runs = selector.of(block)
        shared, assignments = _lookup_assignments(anchors, packed_assignments)
        rows, offsets, lengths = (column[shared] for column in runs)
        owners = assignments["owner"]
        homes = assignments["home"]
        starts = arrays.find_run_starts(
            rows, offsets - arrays.offsets(lengths)[:-1], owners, homes
        )
        sizes = np.add.reduceat(lengths, starts) + selector.window - 1
        passages = _slice_chunks(block, rows[starts], offsets[starts], sizes)
        owners, homes = owners[starts], homes[starts]
        indexed = (owners == passages["doc_id"]) & (homes == key[0].as_py())
        return pa.table(
            {**passages, "owner": owners, "home": homes, "indexed": indexed}
        )

    def group_chunks() -> GroupedData:
        block = F.pmod(F.xxhash64("doc_id", "start"), n_blocks)
        return chunks.withColumn("block", block).groupBy("block")

    def group_claims() -> GroupedData:
        return (
            group_chunks()
            .applyInArrow(emit_claims, packets.schema(ANCHOR_CLAIM_DTYPE))
            .groupBy("shard")
        )

    if n_groups == 1:
        assignments = group_claims().applyInArrow(
            resolve_claims, packets.schema(ANCHOR_ASSIGNMENT_DTYPE)
        )
    else:
        merged = (
            group_claims()
            .applyInArrow(combine_claims, packets.schema(ANCHOR_CLAIM_DTYPE))
            .groupBy("shard")
        )
        resolved = merged.applyInArrow(
            resolve_claims, packets.schema(ANCHOR_ASSIGNMENT_DTYPE)
        ).groupBy("shard")
        assignments = (
            group_claims()
            .cogroup(resolved)
            .applyInArrow(fan_out, packets.schema(ANCHOR_ASSIGNMENT_DTYPE))
        )
    schema = f"{CHUNK_SCHEMA}, owner long, home int, indexed boolean"
    return (
        group_chunks()
        .cogroup(assignments.groupBy("shard"))
        .applyInArrow(extract_passages, schema)
    )


def _anchor_shard_ids(anchors: np.ndarray, n_shards: int) -> np.ndarray:
    return ((anchors >> 32) * n_shards >> 32).astype(np.int64)


def _merge_claims(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's home-block claim, the claiming blocks, and the claim count per anchor."""
    order, starts = arrays.sort_and_group(np.ascontiguousarray(claims["anchor"]))
    claims = claims.take(order)
    counts = np.diff(starts, append=len(order))
    merged = claims.take(starts)
    merged["owner"] = np.minimum.reduceat(claims["owner"], starts)
    is_owner = claims["owner"] == np.repeat(merged["owner"], counts)
    merged["block"] = np.maximum.reduceat(
        np.where(is_owner, claims["block"], -1), starts
    )
    merged["shared"] = np.logical_or.reduceat(claims["shared"] | ~is_owner, starts)
    return merged, claims["block"], counts


def _assign_anchors(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the claiming blocks and home assignments for anchors shared by multiple documents."""
    merged, block_ids, counts = _merge_claims(claims)
    shared = merged["shared"]
    assignments = merged[["anchor", "owner", "block"]][shared].astype(
        ANCHOR_ASSIGNMENT_DTYPE
    )
    return block_ids[np.repeat(shared, counts)], np.repeat(assignments, counts[shared])


def _lookup_assignments(
    anchors: np.ndarray, packed_assignments: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return which anchors have an assignment, along with the matching assignments."""
    assignments = packets.unpack(packed_assignments, ANCHOR_ASSIGNMENT_DTYPE)
    assignments = assignments.take(np.argsort(assignments["anchor"]))
    shared, indices = arrays.find(np.ascontiguousarray(assignments["anchor"]), anchors)
    return shared, assignments.take(indices)


def _match_passages(
    passages: DataFrame, window: int, block_bytes: int, materialize: Materializer
) -> DataFrame:
    """Probe each home block's index and return the duplicate and unresolved runs of windows.

    ``content`` is null for duplicates and set for unresolved runs. The index of a hot block is
    replicated across several tasks, which split the probe passages between them.
    """
    probe_side = passages.where("NOT indexed")
    replica_counts = probe_side.groupBy("home").agg(
        shares(F.sum(F.length("content")), block_bytes).alias("copies")
    )
    replica_counts = materialize(replica_counts)
    n_replicas = F.col("copies")
    probe_side = probe_side.join(replica_counts, "home")
    probe_side = probe_side.withColumn(
        "copy", F.pmod(F.xxhash64("start", "doc_id"), n_replicas)
    )
    build_side = passages.where("indexed").join(replica_counts, "home")
    build_side = build_side.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )

    def build_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        indexed = table["indexed"].to_numpy()
        index = RunLengthIndex(
            arrays.flatten(table["content"].filter(indexed).unique())
        )
        yield from _probe_index(index, table.filter(~indexed), window)

    grouped = build_side.unionByName(probe_side).groupBy("home", "copy")
    return grouped.applyInArrow(build_and_probe, f"{CHUNK_SCHEMA}, end long")


def _probe_index(
    index: RunLengthIndex, probes: pa.Table, window: int
) -> Iterable[pa.RecordBatch]:
    encoded = probes["content"].combine_chunks().dictionary_encode()
    patterns = arrays.flatten(encoded.dictionary)
    pattern_ids = encoded.indices.to_numpy()
    matched = index.matching_statistics(patterns, window, at_least=window) == window
    starts = np.union1d(arrays.find_run_starts(matched), patterns.bounds[:-1])
    run_bounds = np.searchsorted(starts, patterns.bounds)
    counts = np.diff(run_bounds)[pattern_ids]
    rows = np.repeat(np.arange(len(probes)), counts)
    runs = arrays.concat_ranges(run_bounds[pattern_ids], counts)
    run_patterns = pattern_ids[rows]
    ends = np.append(starts[1:], len(matched))[runs] + window - 1
    sizes = np.minimum(ends, patterns.bounds[run_patterns + 1]) - starts[runs]
    offsets = starts[runs] - patterns.bounds[run_patterns]
    is_match = matched[starts[runs]]
    after_owner = (probes["doc_id"].to_numpy() > probes["owner"].to_numpy())[rows]
    for mask, with_content in (
        (is_match & after_owner, False),
        (~is_match & (sizes >= window), True),
    ):
        columns = _slice_chunks(
            probes, rows[mask], offsets[mask], sizes[mask], with_content
        )
        yield pa.record_batch({**columns, "end": columns["start"] + sizes[mask]})


def _slice_chunks(
    chunks: pa.Table,
    rows: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    with_content: bool = True,
) -> dict:
    """Return ``CHUNK_SCHEMA`` columns for the chunk slices given by row, byte offset and size."""
    content = pa.nulls(len(rows), pa.binary())
    if with_content:
        data, bounds = arrays.flatten(chunks["content"])
        content = arrays.extract_spans(data, bounds[rows] + offsets, sizes)
    return {
        "doc_id": chunks["doc_id"].to_numpy()[rows],
        "text_hash": chunks["text_hash"].to_numpy()[rows],
        "start": chunks["start"].to_numpy()[rows] + offsets,
        "content": content,
    }
