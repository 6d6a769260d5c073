"""Store a tokenised corpus as wavelet-matrix files that support lookups and counts without decoding."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldseries.llm.arrays import Ragged, sizes_to_offsets, chunk_slices
from fieldseries.llm.byte_bpe import ENCODING_CHUNK_BYTES, ByteBpe
from fieldseries.llm.frames import (
    NULL_ID_SENTINEL,
    quoted_col,
    document_key,
    split_batches,
    cache_per_worker,
    text_of,
    with_prefix_scan,
)
from fieldseries.llm.wavelet_matrix import WaveletMatrix, write_shard
from fieldseries.operators.placement import materialise, repartition_for_compute
from fieldseries.sources.files import list_names, qualified
from fieldseries.sources.storage import create_file, open_file

_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint, first_id bigint, last_id bigint"
_BATCH_TOKENS = 1 << 20
_LOOKUP_STRIDE = 1 << 20


class TokenShards:
    """A folder of token shards, with a ``manifest`` table listing the committed files and their start positions.

    The manifest is written last, so orphaned files from failed or retried tasks are never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = qualified(spark, folder)
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: bytes,
        end_id: int,
        shard_tokens: int = 1 << 23,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "TokenShards":
        """Tokenise each text, append ``end_id``, and write the tokens in ascending document id order.

        ``tokenizer`` is the content of a byte-level tokenizer's JSON file. A shard holds whole documents and is
        closed once it reaches ``shard_tokens`` tokens. Null texts are treated as empty, null ids sort last, duplicate
        rows are preserved, and empty input produces an empty manifest. An existing corpus is never overwritten.
        """
        spark, folder = docs.sparkSession, qualified(docs.sparkSession, folder)
        if "manifest" in list_names(spark, folder):
            raise FileExistsError(f"{folder} already holds token shards")

        get_encoder = cache_per_worker(spark, lambda: ByteBpe(tokenizer))

        def write_files(batches):
            chunks = split_batches(batches, "text", ENCODING_CHUNK_BYTES)
            encoded = (
                (
                    chunk["id"].to_numpy().copy(),
                    get_encoder().encode(chunk["text"], end_id),
                )
                for chunk in chunks
            )
            for shard_index, (doc_ids, tokens) in enumerate(
                _shards(encoded, shard_tokens)
            ):
                file_name = f"{doc_ids[0]}-{uuid.uuid4().hex}.wavelet"
                with create_file(f"{folder}/{file_name}") as stream:
                    write_shard(stream, doc_ids, tokens)
                sizes = {"n_tokens": len(tokens.values), "n_documents": len(doc_ids)}
                id_range = {"first_id": doc_ids[0], "last_id": doc_ids[-1]}
                yield pa.RecordBatch.from_pylist(
                    [{"file": file_name, "number": shard_index, **sizes, **id_range}]
                )

        key = document_key(id_col, text_col)
        texts = docs.select(
            key.id.alias("id"),
            key.version.alias("version"),
            text_of(text_col).alias("text"),
        )
        sorted_texts = texts.repartitionByRange("id", "version").sortWithinPartitions(
            "id", "version"
        )
        shard_files = sorted_texts.mapInArrow(
            write_files, _MANIFEST_SCHEMA.replace("start", "number")
        )
        shard_files = materialise(
            shard_files.withColumn("part", F.spark_partition_id()),
            release_shuffles=True,
        )
        manifest = with_prefix_scan(
            shard_files, ["number"], "sum", start=F.col("n_tokens")
        )
        manifest.drop("part", "number").write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def documents(self, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids`` per document.

        ``token_ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
        """

        def read_documents(shard: WaveletMatrix, shard_start: int):
            values, bounds = shard.tokens()
            for rows in chunk_slices(np.diff(bounds), _BATCH_TOKENS):
                offsets = bounds[rows.start : rows.stop + 1]
                tokens = Ragged(
                    values[offsets[0] : offsets[-1]].astype("<i4"), offsets - offsets[0]
                )
                yield {
                    "doc_id": _to_nullable_ids(shard.document_ids[rows]),
                    "start": shard_start + offsets[:-1],
                    "n_tokens": tokens.sizes,
                    "token_ids": tokens.binaries() if packed else tokens.lists(),
                }

        schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        return self._from_each(self.manifest, read_documents, schema)

    def count(
        self, token_ids: Sequence[int], start: int = 0, end: int = NULL_ID_SENTINEL
    ) -> DataFrame:
        """Return ``token_id, occurrences`` for the given tokens in positions ``[start, end)``, omitting zero counts."""
        query_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: WaveletMatrix, shard_start: int):
            counts = [
                shard.rank(token, end - shard_start)
                - shard.rank(token, start - shard_start)
                for token in query_ids.tolist()
            ]
            yield {"token_id": query_ids, "n": np.array(counts, np.int64)}

        shards = self.manifest.filter(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        counts = self._from_each(
            shards, count_tokens, "token_id bigint, n bigint"
        ).filter("n > 0")
        return counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``offset`` within the document for every occurrence of a token."""

        def find_occurrences(shard: WaveletMatrix, shard_start: int):
            positions = shard.occurrences(token_id)
            rows = np.searchsorted(shard.bounds, positions, "right") - 1
            doc_ids = _to_nullable_ids(shard.document_ids[rows])
            yield {
                "position": shard_start + positions,
                "doc_id": doc_ids,
                "offset": positions - shard.bounds[rows],
            }

        return self._from_each(
            self.manifest,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def tokens_at(
        self, positions: DataFrame, position_col: str = "position"
    ) -> DataFrame:
        """Return ``position, token_id`` for each distinct position, skipping positions outside the corpus."""
        folder = self.folder

        def lookup_tokens(queries: pa.Table) -> pa.Table:
            with open_file(f"{folder}/{queries['file'][0]}") as file:
                token_ids = WaveletMatrix(file).access(
                    queries["position"].to_numpy() - queries["start"].to_numpy()
                )
            return pa.table({"position": queries["position"], "token_id": token_ids})

        strides_expr = f"explode(sequence(start div {_LOOKUP_STRIDE}, (start + n_tokens) div {_LOOKUP_STRIDE})) AS stride"
        return (
            positions.select(quoted_col(position_col).cast("bigint").alias("position"))
            .distinct()
            .selectExpr("position", f"position div {_LOOKUP_STRIDE} AS stride")
            .join(
                self.manifest.selectExpr("file", "start", "n_tokens", strides_expr),
                "stride",
            )
            .filter("position >= start AND position < start + n_tokens")
            .groupBy("file", "stride")
            .applyInArrow(lookup_tokens, "position bigint, token_id bigint")
        )

    def _from_each(
        self,
        shards: DataFrame,
        read_fn: Callable[[WaveletMatrix, int], Iterable[dict]],
        schema: str,
    ):
        folder = self.folder

        def read_files(batches):
            for batch in batches:
                for entry in batch.to_pylist():
                    with open_file(f"{folder}/{entry['file']}") as file:
                        yield from map(
                            pa.record_batch,
                            read_fn(WaveletMatrix(file), entry["start"]),
                        )

        return repartition_for_compute(
            shards.select("file", "start"), "start"
        ).mapInArrow(read_files, schema)


def _to_nullable_ids(ids: np.ndarray) -> pa.Array:
    return pa.array(ids, mask=ids == NULL_ID_SENTINEL)


def _shards(
    encoded: Iterable[tuple[np.ndarray, Ragged]], shard_tokens: int
) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Regroup batches of document ids and tokens into shards."""
    buffered, remaining = [], shard_tokens

    def flush() -> tuple[np.ndarray, Ragged]:
        doc_ids, values, sizes = map(np.concatenate, zip(*buffered))
        buffered.clear()
        return doc_ids, Ragged(values, sizes_to_offsets(sizes))

    for doc_ids, (values, bounds) in encoded:
        values, start = values.astype(np.min_scalar_type(values.max())), 0
        while start < len(doc_ids):
            end = min(
                int(np.searchsorted(bounds, bounds[start] + remaining)), len(doc_ids)
            )
            buffered.append(
                (
                    doc_ids[start:end],
                    values[bounds[start] : bounds[end]],
                    np.diff(bounds[start : end + 1]),
                )
            )
            remaining = remaining - (bounds[end] - bounds[start])
            start = end
            if remaining <= 0:
                yield flush()
                remaining = shard_tokens
    if buffered:
        yield flush()
