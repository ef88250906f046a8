"""Near-duplicate clustering by SimHash, using Golay-code keys to find similar fingerprints.

Fingerprints are deduplicated first, so exact copies add no work. They are then bucketed by fuzzy
key. Within each bucket, Hamming distances are verified and only a spanning forest of edges is
kept. Connectivity is preserved, and no task holds more than about `bucket_rows` rows of a bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampside.llm.batches import map_texts
from rampside.llm.golay import MAX_DISTANCE, fuzzy_keys, canonical_pair_key
from rampside.llm.screening import with_bloom_filter_flag
from rampside.llm.text import document_key
from rampside.operators.components import connected_components, to_undirected_edges
from rampside.operators.joins import salted_join
from rampside.session import shuffle_partitions
from rampside.sources.workspace import materialize

_SEED = 42
_SHINGLES_PER_PASS = 60_000
_FINGERPRINTS_PER_PASS = 1024
_PAIRS_PER_PASS = 100_000
_PROBES_PER_BUCKET = 32

Batches = Iterator[pa.RecordBatch]


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than `shingle_words`
    words forms a single shingle, and text with no words returns zero.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == 32)
    starts = np.append(0, space_offsets + 1)
    ends = np.append(space_offsets[shingle_words - 1 :], len(normalized))
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(ends), _SHINGLES_PER_PASS):
        chunk = slice(offset, offset + _SHINGLES_PER_PASS)
        shingles = [
            normalized[a:b]
            for a, b in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(ends)).tobytes(), signed=True
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return each document's `fingerprint` and `component_id` (its component's smallest `doc_id`).

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Texts with
    no words have fingerprint zero and are clustered like any other. `component_id` is null only
    if every `doc_id` in the component is null.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    simhash = map_texts(
        lambda texts: [compute_fingerprint(t, shingle_words) for t in texts], "bigint"
    )
    fingerprints = materialize(docs.select("doc_id", simhash.alias("node")))
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    node_roots = materialize(
        _with_roots(
            nodes, _find_near_duplicate_components(nodes, max_distance, bucket_rows)
        )
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_join(node_roots, component_ids, ["root"]).select(
        "node", "component_id"
    )
    labelled_docs = salted_join(fingerprints, labels, ["node"])
    return labelled_docs.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_simhash` cluster, with all columns.

    Here null ids sort first. Ties on id are broken by a hash of the text, and exact duplicates
    are reduced to one row. A Bloom filter avoids shuffling texts that are certain to be kept.
    """
    key = document_key().alias("doc_id")
    duplicate_keys = materialize(
        cluster_by_simhash(docs.select(key, "text"), **options)
        .groupBy("doc_id", F.expr("doc_id != component_id AS goes"))
        .count()
        .filter("goes OR count > 1")
    )
    keyed_docs = docs.select(key, F.struct("*").alias("document"))
    flagged = with_bloom_filter_flag(keyed_docs, duplicate_keys, ["doc_id"], "doubtful")
    candidates = flagged.filter("doubtful").dropDuplicates(["doc_id"])
    deduplicated = candidates.join(duplicate_keys.filter("goes"), "doc_id", "left_anti")
    return flagged.filter("NOT doubtful").unionByName(deduplicated).select("document.*")


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _components_from_edges(edges: DataFrame) -> DataFrame:
    return connected_components(materialize(to_undirected_edges(edges, [])), [])


def _generate_bucket_keys(nodes: DataFrame) -> DataFrame:
    """Generate bucket keys, repartitioning first since the keys are far larger than the input."""
    repartitioned = nodes.select("node").repartition(
        shuffle_partitions(nodes.sparkSession), "node"
    )
    return repartitioned.mapInArrow(_emit_keys, "key bigint, node bigint")


def _find_near_duplicate_components(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return the component `root` of every fingerprint `node` that has a near duplicate.

    Skewed buckets are detected by sampling and split into sub-buckets; the sample affects only
    performance, never the result. Edges within sub-buckets connect nearly all of a skewed bucket,
    and `_find_cross_component_edges` finds the rest.
    """
    stride = max(1, bucket_rows // _PROBES_PER_BUCKET)
    skewed_buckets = materialize(
        _generate_bucket_keys(nodes.sample(1 / stride, seed=0))
        .groupBy("key")
        .agg(F.ceil(F.count("*") * stride / bucket_rows).alias("parts"))
        .filter("parts > 1")
    )

    def connect_within_buckets(bucketed: DataFrame) -> DataFrame:
        partitioned = bucketed.repartition("key", "part").sortWithinPartitions(
            "key", "part"
        )
        emit_edges = partial(_emit_spanning_edges, max_distance)
        return _components_from_edges(
            partitioned.mapInArrow(emit_edges, "a bigint, b bigint")
        )

    if skewed_buckets.isEmpty():
        return connect_within_buckets(
            _generate_bucket_keys(nodes).withColumn("part", F.lit(0))
        )
    salt = F.expr("int(pmod(xxhash64(node, key), coalesce(parts, 1)))")
    members = (
        _generate_bucket_keys(nodes)
        .join(skewed_buckets, "key", "left")
        .withColumn("part", salt)
    )
    components = connect_within_buckets(members.drop("parts"))
    skewed_members = materialize(_with_roots(members.filter("parts > 1"), components))
    return _components_from_edges(
        components.toDF("a", "b").union(
            _find_cross_component_edges(skewed_members, max_distance)
        )
    )


def _find_cross_component_edges(
    skewed_members: DataFrame, max_distance: int
) -> DataFrame:
    """Find the edges between components that were missed by splitting skewed buckets.

    Each such edge has an endpoint outside its bucket's largest component. Only those few nodes
    are replicated to every sub-bucket, which avoids an all-pairs comparison within the bucket.
    """
    component_sizes = skewed_members.groupBy("key", "root").count()
    largest_components = component_sizes.groupBy("key").agg(
        F.expr("max_by(root, struct(count, root)) AS largest")
    )
    replicated_nodes = (
        salted_join(skewed_members, largest_components, ["key"])
        .filter("root != largest")
        .selectExpr(
            "key", "node visitor", "root a", "explode(sequence(0, int(parts) - 1)) part"
        )
    )
    return (
        replicated_nodes.join(
            skewed_members.selectExpr("key", "part", "node", "root AS b"),
            ["key", "part"],
        )
        .filter(f"a != b AND bit_count(visitor ^ node) <= {max_distance}")
        .select("a", "b")
    )


def _emit_keys(batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), _FINGERPRINTS_PER_PASS):
            nodes = batch["node"].slice(offset, _FINGERPRINTS_PER_PASS).to_numpy()
            keys, node_indices = fuzzy_keys(nodes)
            yield pa.record_batch({"key": keys, "node": nodes[node_indices]})


def _emit_spanning_edges(max_distance: int, batches: Batches) -> Batches:
    """Yield a spanning forest of near-duplicate pairs, using each only under its canonical key."""
    for keys, nodes, bucket_ends in _rebatch_by_bucket(batches):
        parents: dict[int, int] = {}
        for left, right in _find_near_pairs(
            nodes.view(np.uint64), bucket_ends, max_distance
        ):
            is_canonical = canonical_pair_key(nodes[left], nodes[right]) == keys[left]
            pairs = zip(
                nodes[left[is_canonical]].tolist(), nodes[right[is_canonical]].tolist()
            )
            if edges := [pair for pair in pairs if _union_sets(parents, *pair)]:
                yield pa.record_batch(dict(zip("ab", np.array(edges, np.int64).T)))


def _rebatch_by_bucket(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rebatch sorted rows at bucket boundaries, yielding keys, nodes and each row's bucket end."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch[name].to_numpy() for name in ("key", "part", "node")]]
        )
        ends = np.flatnonzero(np.diff(buffer[:2]).any(axis=0)) + 1
        if ends.size:
            complete = buffer[:, : ends[-1]]
            buffer = buffer[:, ends[-1] :]
            yield complete[0], complete[2], np.repeat(ends, np.diff(ends, prepend=0))
    yield buffer[0], buffer[2], np.full(buffer.shape[1], buffer.shape[1])


def _find_near_pairs(nodes: np.ndarray, bucket_ends: np.ndarray, max_distance: int):
    """Yield the indices of near-duplicate pairs within each bucket, in bounded batches."""
    left = np.arange(len(nodes))
    pairs = []
    n_pairs = 0
    for offset in count(1):
        left = left[left + offset < bucket_ends[left]]
        matches = left[
            np.bitwise_count(nodes[left] ^ nodes[left + offset]) <= max_distance
        ]
        pairs.append([matches, matches + offset])
        n_pairs += matches.size
        if n_pairs >= (_PAIRS_PER_PASS if left.size else 1):
            yield np.hstack(pairs)
            pairs, n_pairs = [], 0
        if not left.size:
            return


def _union_sets(parents: dict[int, int], *nodes: int) -> bool:
    """Merge two nodes' sets in a union-find forest, and return whether they were disjoint."""
    roots = []
    for node in nodes:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        roots.append(node)
    parents[max(roots)] = min(roots)
    return roots[0] != roots[1]
