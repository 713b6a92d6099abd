"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated before the search. Any two within Hamming distance ``radius`` match
in at least one of ``radius + 1`` bit blocks, so sharding by each block in turn misses no pair.
Oversized shards are split recursively on the remaining bits. Each shard's tree is then joined to
its probes, using a broadcast if the measured total size of the trees is small and a shuffle
otherwise.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from footfall.llm.bk_tree import BITS, BKTree
from footfall.llm.components import connected_components
from footfall.llm.frames import document_key, stored, text_or_empty, temp_column_name
from footfall.llm.tasks import Columns, map_partitions, with_computed_columns
from footfall.operators.joins import salted_join, union_by_name
from footfall.runtime.parallel import broadcast_if_small

SHINGLE_WORDS = 3
RADIUS = 2
SHINGLE_SEED = 42
SHARD_SIZE = 4096
TREE_BROADCAST_BYTES = 4 * 2**20

# Searching a tree costs far more than building it, so each tree's probes are split across several tasks.
_PROBE_SLICES = 4


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in over half of the shingles' XXH64 hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle, and a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                _compute_simhash(text, shingle_words) for text in texts.to_pylist()
            ]
        }

    return with_computed_columns(
        docs, compute_fingerprints, "fingerprint bigint", text_or_empty().cast("binary")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, and each
    connected component is identified by its smallest id. Texts without words get no special handling.
    Sharing an id does not link rows. ``component_id`` is null only if all ids in the component are null.
    """
    doc_fingerprints, components = _find_components(
        docs, shingle_words, radius, shard_size
    )
    return salted_join(doc_fingerprints, components, ["fingerprint"], "copies").select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, unchanged.

    Ties between different texts with that id are broken by text hash.
    """
    _, components = _find_components(docs, shingle_words, radius, shard_size)
    key_col = temp_column_name(docs)
    canonical_keys = components.filter("is_root").select(col("first").alias(key_col))
    # The join can reuse the dropDuplicates shuffle only if the key type exactly matches the stored keys.
    keyed_docs = docs.withColumn(
        key_col, document_key().cast(canonical_keys.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _min_document_key(key_col: str) -> Column:
    """Return the minimum document key, ordering null ids last."""
    return F.min(struct(col(key_col)["doc_id"].isNull(), col(key_col).alias("key")))[
        "key"
    ]


def _find_components(
    docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint with its component's ``first`` document."""
    keyed_docs = docs.select(document_key().alias("key"), "text")
    doc_fingerprints = stored(with_fingerprints(keyed_docs, shingle_words).drop("text"))
    nodes = stored(
        doc_fingerprints.groupBy("fingerprint").agg(
            _min_document_key("key").alias("key"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        link_fingerprints(nodes.select("fingerprint"), radius, shard_size)
    )
    nodes_with_roots = stored(
        nodes.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    component_stats = nodes_with_roots.groupBy("root").agg(
        _min_document_key("key").alias("first"),
        F.sum("copies").alias("component_size"),
        count("*").alias("fingerprints"),
    )
    components = salted_join(
        nodes_with_roots, stored(component_stats), ["root"], "fingerprints"
    ).select(
        "fingerprint",
        "copies",
        "first",
        "component_size",
        (col("root") == col("fingerprint")).alias("is_root"),
    )
    return doc_fingerprints, stored(components)


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
    broadcast_bytes: int = TREE_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges that give the same connected components as linking all pairs within ``radius``.

    ``fingerprints`` must be distinct and already materialized.
    """
    if not 0 <= radius < BITS or shard_size < 2 ** (radius + 1):
        raise ValueError(
            f"the radius must be from 0 to {BITS - 1}, and a shard must hold 2 ** (radius + 1)"
        )
    assignments = stored(_assign_shards(fingerprints, radius, shard_size))
    sorted_fingerprints = sort_array(collect_set("fingerprint"))
    shards = assignments.groupBy("shard").agg(sorted_fingerprints.alias("nodes"))
    trees = map_partitions(
        shards, _build_trees, "shard bigint, nodes array<bigint>, edges array<bigint>"
    )
    probe_slice = pmod(xxhash64("fingerprint"), lit(_PROBE_SLICES)).alias("slice")
    probes = assignments.groupBy("shard", probe_slice).agg(
        sorted_fingerprints.alias("probes")
    )
    probes_with_trees = probes.join(broadcast_if_small(trees, broadcast_bytes), "shard")
    return map_partitions(
        probes_with_trees,
        partial(_search_trees, radius),
        "fingerprint bigint, other bigint",
    )


def _assign_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``shard`` it belongs to.

    A bucket holds the fingerprints that match outside a mask of ``free`` bits. Buckets larger than
    ``shard_size`` are split until all fit, which is guaranteed once few enough bits are free. Small
    buckets share a shard.
    """
    n_shards = math.ceil(2 * (radius + 1) * fingerprints.count() / shard_size) or 1
    fixed_bits = col("fingerprint").bitwiseAND(bitwise_not("free")).alias("fixed")
    shard = pmod(xxhash64("free", "fixed"), lit(n_shards)).alias("shard")
    pending, masks, assigned = (
        fingerprints.withColumn("free", lit(-1).cast("bigint")),
        {-1},
        [],
    )
    while True:
        submasks = {mask: _leave_one_out_masks(mask, radius + 1) for mask in masks}
        submask_map = create_map(
            *(lit(part) for entry in submasks.items() for part in entry)
        )
        buckets = pending.withColumn("free", explode(submask_map[col("free")])).select(
            "fingerprint", "free", fixed_bits
        )
        oversized = stored(
            buckets.groupBy("free", "fixed").count().filter(col("count") > shard_size)
        )
        masks = {row.free for row in oversized.select("free").distinct().collect()}
        if not masks:
            return union_by_name([*assigned, buckets]).select("fingerprint", shard)
        oversized = broadcast_if_small(oversized)
        assigned.append(buckets.join(oversized, ["free", "fixed"], "left_anti"))
        pending = stored(buckets.join(oversized, ["free", "fixed"], "left_semi"))


def _leave_one_out_masks(mask: int, n_blocks: int) -> list[int]:
    """Split the set bits of a signed mask into blocks, and return the mask with each block cleared in turn."""
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    unsigned_masks = (
        sum(bits) - sum(bits[block::n_blocks]) for block in range(n_blocks)
    )
    return [value - (value >> (BITS - 1) << BITS) for value in unsigned_masks]


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        trees = [BKTree.build(nodes.values.to_numpy()) for nodes in batch["nodes"]]
        yield {
            "shard": batch["shard"],
            "nodes": [tree.nodes for tree in trees],
            "edges": [tree.edges for tree in trees],
        }


def _search_trees(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row in zip(batch["nodes"], batch["edges"], batch["probes"]):
            nodes, edges, probes = (field.values.to_numpy() for field in row)
            fingerprints, roots = _spanning_links(
                *BKTree(nodes, edges).search(probes, radius)
            )
            if len(fingerprints):
                yield {"fingerprint": fingerprints, "other": roots}


def _spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce pairs to one edge from each non-root fingerprint to the minimum of its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]
