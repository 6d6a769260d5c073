"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002), searched exactly with vantage-point trees."""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldseries.llm.arrays import bounds_of, spans
from fieldseries.llm.frames import (
    LAST_ID,
    by_portion,
    document_key,
    spare_name,
    text_of,
)
from fieldseries.llm.hashing import xxh64
from fieldseries.llm.links import Forest
from fieldseries.llm.samples import collect_sample
from fieldseries.llm.vantage_trees import SAMPLE_PER_SHARD, ShardTree, close_pairs
from fieldseries.llm.words import Words
from fieldseries.operators.components import connected_components
from fieldseries.operators.placement import materialise, over_all_cores, task_count

# A shard holds about this many fingerprints at most, and the top of the tree is fitted to at most this many.
MAX_SHARD_SIZE = 2_000_000
MAX_TREE_SAMPLE = 1_000_000

_KEY = "struct<id: bigint, version: int>"
_NODE = "struct<id: bigint, fingerprint: bigint>"
_EACH_BYTE = 0x0101010101010101

_Search = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """A text's 64-bit SimHash: each bit is set if it is in the XXH64 of more than half of the shingles.

    Shingles are runs of ``shingle_words`` words with A to Z in lower case, joined by spaces, repeats included. A
    text with fewer words is one shingle, and a null text or one without words has the fingerprint 0.
    """
    return by_portion(partial(_fingerprints, shingle_words=shingle_words), "bigint")(
        text_of(text_col)
    )


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For each input row just its id, its ``fingerprint`` and ``component_id``, the smallest id that it can reach.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, so all texts without words
    are one group. Copies are merged before the search, so their number does not matter. Null ids come last, and a
    group that has no others has a null ``component_id``.

    A text of any length is read whole by one task, in up to fifty times its size of memory.
    """
    members = _members(docs, max_distance, shingle_words, id_col, text_col)
    own, lowest = (
        F.nullif(F.col(name), F.lit(LAST_ID)) for name in ("key.id", "root.id")
    )
    return members.select(
        own.alias(id_col), "fingerprint", lowest.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row of each of the :func:`near_duplicate_groups`, one with its smallest id."""
    members = _members(docs, max_distance, shingle_words, id_col, text_col)
    name = spare_name(docs)
    firsts = (
        members.filter("key.id = root.id")
        .groupBy("root")
        .agg(F.min("key.version").alias("version"))
    )
    keepers = firsts.select(F.struct("root.id", "version").cast(_KEY).alias(name))
    # With keys of one type on both sides, the window reuses the join's partitioning and texts are shuffled once.
    kept = docs.withColumn(name, document_key(id_col, text_col).cast(_KEY)).join(
        keepers, name
    )
    copy_no = F.row_number().over(Window.partitionBy(name).orderBy(name))
    return kept.withColumn(name, copy_no).filter(f"{name} = 1").drop(name)


def near_pairs(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``left_id <= right_id`` and ``distance`` of all linked pairs of different fingerprints.

    Each fingerprint is represented by its smallest id; :func:`near_duplicate_groups` lists who shares it.
    """
    _, nodes = _fingerprinted(docs, shingle_words, id_col, text_col)
    pairs = _search_shards(nodes, max_distance, _all_links).selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return pairs.distinct().selectExpr(
        f"nullif(a.id, {LAST_ID}) AS left_id",
        f"nullif(b.id, {LAST_ID}) AS right_id",
        "bit_count(a.fingerprint ^ b.fingerprint) AS distance",
    )


def _fingerprinted(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """``key, fingerprint`` of each row, and each distinct ``fingerprint`` with its smallest ``id``."""
    key = document_key(id_col, text_col)
    value = fingerprint(text_col, shingle_words)
    prints = materialise(docs.select(key.alias("key"), value.alias("fingerprint")))
    return prints, materialise(
        prints.groupBy("fingerprint").agg(F.min("key.id").alias("id"))
    )


def _members(
    docs: DataFrame, max_distance: int, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """``key, fingerprint`` of each row, with the lowest node of its group as ``root``."""
    prints, nodes = _fingerprinted(docs, shingle_words, id_col, text_col)
    roots = connected_components(_search_shards(nodes, max_distance, _spanning_links))
    placed = nodes.withColumn("node", F.struct("id", "fingerprint")).join(
        roots, "node", "left"
    )
    return prints.join(
        placed.selectExpr("fingerprint", "coalesce(root, node) AS root"), "fingerprint"
    )


def _search_shards(nodes: DataFrame, radius: int, search: _Search) -> DataFrame:
    """Deal the nodes into overlapping shards, and return the links ``a, b`` that ``search`` finds in each."""
    if not 0 <= radius <= 64:
        raise ValueError("max_distance must be from 0 to 64")
    total = nodes.count()
    # Because shards overlap, making them n times smaller than the whole makes about n ** (4 / 3) of them.
    reduction = max(task_count(nodes.sparkSession) ** 0.75, total / MAX_SHARD_SIZE)
    sample = collect_sample(
        nodes,
        "fingerprint",
        min(ceil(SAMPLE_PER_SHARD * reduction), MAX_TREE_SAMPLE),
        total,
    )
    tree = ShardTree(_unsigned(sample), radius)

    def route(batches):
        for batch in batches:
            rows, shards = tree.route(_unsigned(batch))
            yield batch.take(rows).append_column("shard", pa.array(shards))

    def link(shard: pa.Table) -> pa.Table:
        members = shard.select(["id", "fingerprint"]).to_struct_array()
        left, right = search(_unsigned(shard), radius)
        return pa.table({"a": members.take(left), "b": members.take(right)})

    routed = nodes.mapInArrow(route, "fingerprint bigint, id bigint, shard bigint")
    return (
        over_all_cores(routed, "shard")
        .groupBy("shard")
        .applyInArrow(link, f"a {_NODE}, b {_NODE}")
    )


def _unsigned(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _all_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    left, right = zip(*close_pairs(prints, radius))
    return np.concatenate(left), np.concatenate(right)


def _spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    forest = Forest(len(prints))
    for left, right in close_pairs(prints, radius):
        forest.link(left, right)
    return forest.edges()


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    spaced = words.spaced()
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    firsts = spans(words.bounds[:-1], counts)
    starts = spaced.bounds[firsts]
    ends = spaced.bounds[firsts + np.repeat(widths, counts)] - 1
    ones = _bit_counts(xxh64(spaced.values, starts, ends - starts), counts)
    return pa.array(
        np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _bit_counts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many of each text's hashes have each bit set. One 64-bit sum counts eight bits of up to 255 hashes."""
    groups = -(-counts // 255)
    group_starts = np.repeat(bounds_of(counts)[:-1], groups) + 255 * spans(0, groups)
    ones = np.zeros((len(group_starts) + 1, 64), np.int64)
    for bit in range(8):
        ones[1:, bit::8] = (
            np.add.reduceat((hashes >> bit) & _EACH_BYTE, group_starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
    return np.diff(np.cumsum(ones, axis=0)[bounds_of(groups)], axis=0)
