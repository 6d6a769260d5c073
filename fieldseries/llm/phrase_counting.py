"""Exact counts of all frequent phrases, using dynamic itemset counting (Brin et al., 1997).

The corpus is split into shards, which are scanned cyclically, one per *stop* (iteration). A phrase's counter opens
at the first stop after both of its subphrases reach the threshold, without waiting for their final counts, so
phrases of all lengths are counted concurrently. A counter closes once it has seen every shard.

Counters are keyed by the phrase bytes and exist only for phrases that occur. They are grouped into *cohorts* of
bounded size by language, opening stop and hash bucket, and are shuffled as *packets*: rows holding many counters.
Tasks look up the open counters in a fixed-size :class:`FrequentSince` table. As it fills up, hash collisions open
more counters early or unnecessarily, but each still sees exactly one cycle, so the counts are unaffected.
"""

import typing
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldseries.llm.arrays import (
    Ragged,
    to_list_array,
    factorize,
    find_runs,
    to_struct_array,
)
from fieldseries.llm.frames import CHUNK_BYTES, quoted_col, split_batches, text_of
from fieldseries.llm.phrase_scan import (
    NEVER,
    FrequentSince,
    extendable_hashes,
    iter_piece_chunks,
)
from fieldseries.llm.words import NEWLINE
from fieldseries.operators.placement import MAX_BROADCAST_BYTES, materialise, observed
from fieldseries.sources.files import create_scratch_folder

UNKNOWN_LANGUAGE = "und"

_COHORT_KEY = ("lang", "opened", "bucket")
_PACKET_SCHEMA = "lang string, opened bigint, bucket bigint, phrases binary, counts binary, compressed boolean"
_MERGE_RESULT_SCHEMA = "total bigint, slots array<bigint>, finished array<struct<phrase: string, occurrences: bigint>>"

# Each task buffers about this many bytes of phrase occurrences before pre-aggregating and emitting them.
_FLUSH_BYTES = 32 << 20


@dataclass(frozen=True)
class CountingConfig:
    """Settings for phrase counting. Only the first two fields affect the result.

    Attributes:
        min_count: Minimum number of occurrences within a language for a phrase to be frequent.
        max_words: Maximum phrase length in words.
        shards: Number of stops per cycle. With more shards, counters open sooner but are shuffled more often.
        bucket_bytes: Bytes of input text per hash bucket, which bounds a task's memory use during the merge.
        max_slots: Maximum size in bytes of the broadcast table of frequent phrases.
        portion_bytes: Bytes of text that a task tokenises at a time. Longer texts are processed in chunks.
    """

    min_count: int = 100
    max_words: int = 5
    shards: int = 3
    bucket_bytes: int = 8 << 20
    max_slots: int = MAX_BROADCAST_BYTES
    portion_bytes: int = CHUNK_BYTES

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("all settings of the counting must be positive")
        if self.max_words * self.shards >= NEVER:
            raise ValueError(f"max_words times shards must be below {NEVER}")


@dataclass(frozen=True)
class PhraseCounts:
    """The result of :func:`count_phrases`, backed by materialised tables.

    Attributes:
        frequent: ``lang, phrase, occurrences`` for every frequent word and phrase, plus ``opened``, the stop at
            which its counter opened.
        words: The total word count ``n`` for each ``lang``.
        stops: Number of shard scans performed.
    """

    frequent: DataFrame
    words: DataFrame
    stops: int


def count_phrases(
    docs: DataFrame,
    config: CountingConfig = CountingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> PhraseCounts:
    """Count the frequent phrases in each language, including overlapping occurrences.

    Texts are split into pieces on ``.,;:!?`` and line breaks, then into words on spaces and tabs. ASCII letters are
    lowercased. Null text is treated as empty, a null language as ``und``, and duplicate rows are all counted. Each text,
    however long, is processed by one task, which holds it in memory but tokenises only ``portion_bytes`` at a time.
    """
    spark = docs.sparkSession
    shards, text_bytes = _shard_texts(docs, config.shards, text_col, lang_col)
    num_buckets = max(1, ceil(text_bytes / config.bucket_bytes))
    frequent_since = FrequentSince.empty(
        min(4096 + text_bytes // config.min_count, config.max_slots)
    )

    stop, last_open_stop, merged_dfs = 0, 0, []
    while stop < last_open_stop + config.shards:
        slots_bc = spark.sparkContext.broadcast(frequent_since.slots)
        packets = shards[stop % config.shards].mapInArrow(
            partial(_scan_shard, config, slots_bc, stop, num_buckets), _PACKET_SCHEMA
        )
        if merged_dfs:
            packets = packets.union(
                merged_dfs[-1].filter("phrases IS NOT NULL").select(packets.columns)
            )
        merged_dfs.append(
            materialise(
                _merge_packets(packets, config, stop, len(frequent_since.slots)),
                release_shuffles=True,
            )
        )
        slots_bc.unpersist()
        stop += 1
        # Every extendable phrase has been counted by the last cycle, so any further hash collisions can be ignored.
        if stop <= (config.max_words - 1) * config.shards and frequent_since.mark(
            _collect_marked_slots(merged_dfs[-1]), stop
        ):
            last_open_stop = stop

    closed_df = (
        reduce(DataFrame.union, merged_dfs)
        .filter("phrases IS NULL")
        .select("lang", "opened", "total", "finished")
    )
    closed_df = materialise(closed_df.hint("rebalance"))
    word_counts = (
        closed_df.filter("opened = 0").groupBy("lang").agg(F.sum("total").alias("n"))
    )
    return PhraseCounts(
        closed_df.selectExpr("lang", "inline(finished)", "opened"),
        materialise(word_counts),
        stop,
    )


def _shard_texts(
    docs: DataFrame, num_shards: int, text_col: str, lang_col: str
) -> tuple[list[DataFrame], int]:
    """Write the texts round-robin so each shard is representative, and return the shards and total text bytes."""
    spark = docs.sparkSession
    scratch_dir = create_scratch_folder(docs.sparkSession, "phrase-shards")
    lang = F.when(quoted_col(lang_col).isNull(), UNKNOWN_LANGUAGE).otherwise(
        text_of(lang_col)
    )
    texts = docs.select(lang.alias("lang"), text_of(text_col).alias("text"))
    texts, observation = observed(
        texts, text_bytes="coalesce(sum(octet_length(text)), 0)"
    )
    sharded_df = texts.withColumn("shard", F.monotonically_increasing_id() % num_shards)
    sharded_df.write.parquet(
        scratch_dir, mode="append", partitionBy="shard", compression="zstd"
    )
    stored_df = spark.read.schema("lang string, text string, shard bigint").parquet(
        scratch_dir
    )
    return [
        stored_df.filter(f"shard = {shard}").drop("shard")
        for shard in range(num_shards)
    ], observation.get["text_bytes"]


def _scan_shard(
    config: CountingConfig,
    slots_bc: Broadcast,
    stop: int,
    num_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield packets of partial counts for the phrases whose counters are open at this stop."""
    frequent_since = FrequentSince(slots_bc.value)
    lang_index = {}
    buffer = []
    buffer_bytes = 0
    chunks = (
        (batch, *chunk)
        for batch in split_batches(batches, "text", config.portion_bytes)
        for chunk in iter_piece_chunks(
            batch["text"], config.portion_bytes, config.max_words
        )
    )
    for batch, pieces, num_owned_words in chunks:
        matches = []
        for length, (starts, hashes, opened) in enumerate(
            pieces.activated(frequent_since, config.max_words), start=1
        ):
            open_idx = np.flatnonzero(
                (opened > stop - config.shards) & (starts < num_owned_words)
            )
            matches.append(
                (
                    starts[open_idx],
                    np.full(len(open_idx), length),
                    hashes[open_idx] % num_buckets,
                    opened[open_idx],
                )
            )
        starts, lengths, bucket, opened = (
            np.concatenate(parts).astype(np.int64) for parts in zip(*matches)
        )
        if len(starts):
            lang_codes = np.array(
                [
                    lang_index.setdefault(lang, len(lang_index))
                    for lang in batch["lang"].to_pylist()
                ]
            )
            cohorts = (
                lang_codes[pieces.words.texts()[starts]] * NEVER + opened
            ) * num_buckets + bucket
            buffer.append(
                pa.record_batch(
                    {"cohort": cohorts, "line": pieces.lines(starts, lengths)}
                )
            )
            buffer_bytes += buffer[-1].nbytes
        if buffer_bytes >= _FLUSH_BYTES:
            yield _build_packets(
                pa.concat_batches(buffer), list(lang_index), num_buckets
            )
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _build_packets(pa.concat_batches(buffer), list(lang_index), num_buckets)


def _build_packets(
    occurrences: pa.RecordBatch, languages: list[str], num_buckets: int
) -> pa.RecordBatch:
    (cohort_ids, cohorts), (line_ids, lines) = factorize(
        occurrences["cohort"]
    ), factorize(occurrences["line"])
    keys = np.sort(cohort_ids << 32 | line_ids)
    run_starts, counts = find_runs(keys)
    keys = keys[run_starts]
    cohort_offsets = np.append(find_runs(keys >> 32)[0], len(keys))
    lines = Ragged.of_bytes(lines.take(keys & 0xFFFFFFFF))
    lang, opened, bucket = np.unravel_index(
        cohorts.to_numpy(), (len(languages), NEVER, num_buckets)
    )
    return pa.record_batch(
        {
            "lang": pa.array(languages).take(lang),
            "opened": opened,
            "bucket": bucket,
            "phrases": Ragged(lines.values, lines.bounds[cohort_offsets]).binaries(),
            "counts": Ragged(counts, cohort_offsets).binaries(),
            "compressed": np.zeros(len(cohorts), bool),
        }
    )


def _merge_packets(
    packets: DataFrame, config: CountingConfig, stop: int, table_size: int
) -> DataFrame:
    """Aggregate packets into one row per cohort: its running counts or, after a full cycle, its frequent phrases."""

    def merge_cohort(
        batches: typing.Iterator[pa.RecordBatch],
    ) -> typing.Iterator[pa.RecordBatch]:
        lines = pa.array([], pa.binary())
        counts = np.zeros(0, np.int64)
        for batch in batches:
            cohort_key = batch.select(_COHORT_KEY)[:1]
            lines, counts = _sum_counts(lines, counts, batch)
        is_closing = cohort_key["opened"][0].as_py() + config.shards - 1 == stop
        is_frequent = counts >= config.min_count
        phrases = pc.binary_slice(lines.filter(is_frequent), 0, -1).view(pa.string())
        slots = FrequentSince.slots_of(
            extendable_hashes(phrases, config.max_words), table_size
        )
        frequent_counts = to_struct_array(
            phrase=phrases, occurrences=counts[is_frequent]
        )
        result = {
            "phrases": _compress(None if is_closing else Ragged.of_bytes(lines).values),
            "counts": _compress(None if is_closing else counts),
            "compressed": [True],
            "total": [counts.sum()],
            "slots": _singleton_list(pa.array(slots.ravel())),
            "finished": _singleton_list(
                frequent_counts if is_closing else frequent_counts[:0]
            ),
        }
        yield pa.record_batch(dict(zip(_COHORT_KEY, cohort_key.columns)) | result)

    return packets.groupBy(*_COHORT_KEY).applyInArrow(
        merge_cohort, f"{_PACKET_SCHEMA}, {_MERGE_RESULT_SCHEMA}"
    )


def _sum_counts(
    lines: pa.Array, counts: np.ndarray, packets: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray]:
    def unpack_column(name: str, dtype: type) -> np.ndarray:
        blobs = zip(packets[name].to_pylist(), packets["compressed"].to_pylist())
        return np.frombuffer(
            b"".join(
                zstandard.decompress(blob) if compressed else blob
                for blob, compressed in blobs
            ),
            dtype,
        )

    data = unpack_column("phrases", np.uint8)
    new_lines = Ragged(
        data, np.append(0, np.flatnonzero(data == NEWLINE) + 1)
    ).binaries()
    ids, unique_lines = factorize(pa.concat_arrays([lines, new_lines]))
    totals = np.zeros(len(unique_lines), np.int64)
    np.add.at(totals, ids, np.concatenate([counts, unpack_column("counts", np.int64)]))
    return unique_lines, totals


def _compress(values: np.ndarray | None) -> pa.Array:
    return pa.array(
        [None if values is None else zstandard.compress(values.tobytes(), 1)],
        pa.binary(),
    )


def _singleton_list(values: pa.Array) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))


def _collect_marked_slots(merged_df: DataFrame) -> np.ndarray:
    """Collect the marked slots via a bitmap, so the transfer is bounded by table size rather than phrase count."""
    grouped_slots = merged_df.selectExpr("explode(slots) AS slot").groupBy(
        F.expr("slot div 64 AS word")
    )
    bitmap = grouped_slots.agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    ).toArrow()
    set_bits = np.flatnonzero(
        np.unpackbits(
            bitmap["bits"].to_numpy().astype("<i8").view(np.uint8), bitorder="little"
        )
    )
    return bitmap["word"].to_numpy()[set_bits // 64] * 64 + set_bits % 64
