"""Exact deduplication using an index of cuckoo filters, sharded by digest.

Texts are compared after ASCII lowercasing, and null is treated as empty. Each task deduplicates
locally before the shuffle, so even a text that makes up a third of the corpus is sent to its shard
once per batch rather than once per copy.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, octet_length, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tidemart.llm.arrays import to_record_batches, slice_texts_by_bytes
from tidemart.llm.corpus import doc_id, ship_package_to_workers, text_or_empty
from tidemart.llm.cuckoo import CuckooIndex, Entry
from tidemart.operators.joins import skew_join
from tidemart.session import measured
from tidemart.sources.tables import create_empty_df

_ENTRY_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "buckets": pa.int64(),
        "slot": pa.int64(),
        "digest": pa.binary(),
        "content": pa.binary(),
        "copies": pa.int64(),
        "keep_id": pa.int64(),
    }
)
_BATCH_BYTES = 4 << 20
_BYTES_PER_ENTRY = 256

_IndexUpdate = Callable[[CuckooIndex, Entry], object]


@dataclass(frozen=True)
class DigestIndex:
    """Index of a corpus's current distinct texts. ``entries`` has one row per text and can be saved as a table.

    Each row holds the text's ``digest``, ``content``, ``copies`` and ``keep_id``, plus its location: the
    ``shard``, the ``slot`` in that shard's filter, and the filter's number of ``buckets``. A task holds one
    shard in memory at a time, so choose ``shards`` to give each a few tens of megabytes of text.
    """

    entries: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> Self:
        return cls(create_empty_df(spark, from_arrow_schema(_ENTRY_SCHEMA)), shards)

    def insert(self, docs: DataFrame) -> Self:
        """Return a new index with these documents added, incrementing ``copies`` for existing texts."""
        return self._changed(docs, CuckooIndex.insert)

    def delete(self, docs: DataFrame) -> Self:
        """Return a new index with all copies of these documents' texts removed. Unknown texts are ignored."""
        return self._changed(docs, CuckooIndex.delete)

    def _changed(self, docs: DataFrame, update_fn: _IndexUpdate) -> Self:
        shards = self.shards

        def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return to_record_batches(
                _deduplicate_batches(batches, shards), _ENTRY_SCHEMA, "content"
            )

        def update_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return to_record_batches(
                _apply_changes(batches, update_fn), _ENTRY_SCHEMA, "content"
            )

        ship_package_to_workers(docs.sparkSession)
        schema = from_arrow_schema(_ENTRY_SCHEMA)
        changes = docs.select(
            doc_id(), text_or_empty().cast("binary").alias("text")
        ).mapInArrow(deduplicate, schema)
        combined = changes.unionByName(self.entries).repartition("shard")
        ordered = combined.sortWithinPartitions("shard", col("slot").isNull(), "digest")
        return replace(self, entries=ordered.mapInArrow(update_shards, schema))


def find_exact_duplicates(docs: DataFrame, shard_bytes: int = 1 << 20) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest``.

    The row with the largest ID in each duplicate group is kept. Null and empty texts form one group,
    and long texts are compared in full. Identical rows are each counted and returned; if they have the
    largest ID, all are marked as kept. Null IDs rank lowest. Other columns are ignored, and empty input
    returns no rows. ``shard_bytes`` is the target text size per index shard and does not affect results.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = pa.array(
                [entry.digest for entry in _entries(batch["text"])], pa.binary()
            )
            yield batch.drop_columns("text").append_column("digest", digests)

    ship_package_to_workers(docs.sparkSession)
    texts = docs.select(doc_id(), _text_bytes(), text_or_empty())
    doc_digests = measured(
        texts.mapInArrow(compute_digests, "doc_id BIGINT, bytes INT, digest BINARY")
    )
    index = DigestIndex.empty(
        docs.sparkSession, _estimate_num_shards(doc_digests, shard_bytes)
    ).insert(docs)
    groups = index.entries.select(
        "digest", "keep_id", col("copies").alias("group_size")
    )
    return skew_join(doc_digests, groups, ["digest"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, shard_bytes: int = 1 << 20) -> DataFrame:
    """Return exactly one kept row, with all its columns, for each ``find_exact_duplicates`` group.

    Full rows are partitioned by shard and sorted by descending ID, and a row is kept if its text is
    not yet in the shard's filter. This takes one shuffle and no joins. Ties on ID are broken by a hash
    of all columns, so the result does not depend on partitioning.
    """
    shards = _estimate_num_shards(docs.select(_text_bytes()), shard_bytes)
    columns = [f"column_{i}" for i in range(len(docs.columns))]
    text_column = columns[[name.lower() for name in docs.columns].index("text")]

    def deduplicate_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = batch.sort_by([("doc_id", "descending"), ("tie", "ascending")])
            index, is_new, shard_ids = CuckooIndex(), [], []
            for entry in _entries(ranked[text_column]):
                is_new.append(index.insert(entry))
                shard_ids.append(_get_shard_id(entry, shards))
            yield ranked.append_column("shard", pa.array(shard_ids, pa.int64())).filter(
                pa.array(is_new, pa.bool_())
            )

    def deduplicate_per_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_shard = index = None
        for batch in batches:
            is_new = []
            for shard, entry in zip(
                batch["shard"].to_pylist(), _entries(batch[text_column])
            ):
                if shard != current_shard:
                    current_shard, index = shard, CuckooIndex()
                is_new.append(index.insert(entry))
            yield batch.select(columns).filter(pa.array(is_new, pa.bool_()))

    ship_package_to_workers(docs.sparkSession)
    keyed = docs.select("*", doc_id(), xxhash64(struct("*").cast("string"))).toDF(
        *columns, "doc_id", "tie"
    )
    sharded = keyed.mapInArrow(
        deduplicate_per_batch, keyed.withColumn("shard", col("tie")).schema
    )
    ordered = sharded.repartition("shard").sortWithinPartitions(
        "shard", desc("doc_id"), "tie"
    )
    return ordered.mapInArrow(
        deduplicate_per_shard, keyed.select(*columns).schema
    ).toDF(*docs.columns)


def _text_bytes() -> Column:
    return octet_length(text_or_empty()).alias("bytes")


def _estimate_num_shards(sizes: DataFrame, shard_bytes: int) -> int:
    return (
        sizes.selectExpr(f"coalesce(sum(bytes + {_BYTES_PER_ENTRY}L), 0)").first()[0]
        // shard_bytes
        + 1
    )


def _get_shard_id(entry: Entry, shards: int) -> int:
    """Derive the shard ID from the digest's last bytes, since each shard's filter uses the first bytes."""
    return int.from_bytes(entry.digest[-8:]) % shards


def _make_entry(text: bytes, document_id: int | None = None) -> Entry:
    content = text.lower()
    return Entry(sha256(content).digest(), content, 1, document_id)


def _entries(texts: pa.Array) -> Iterator[Entry]:
    return (_make_entry(text.as_py() or b"") for text in texts.cast(pa.large_binary()))


def _iter_rows(batch: pa.RecordBatch, text_column: str) -> Iterator[tuple]:
    for chunk in slice_texts_by_bytes(batch[text_column], _BATCH_BYTES):
        yield from zip(*(column.to_pylist() for column in batch[chunk].columns))


def _row(entry: Entry, **location: int) -> dict:
    return {
        "digest": entry.digest,
        "content": entry.content,
        "copies": entry.copies,
        "keep_id": entry.keep_id,
        **location,
    }


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[dict]:
    """Yield one row per distinct text in each batch, with its shard ID."""
    for batch in batches:
        index = CuckooIndex()
        for document_id, text in _iter_rows(batch, "text"):
            index.insert(_make_entry(text, document_id))
        for _, entry in index:
            yield _row(entry, shard=_get_shard_id(entry, shards))


def _apply_changes(
    batches: Iterator[pa.RecordBatch], update_fn: _IndexUpdate
) -> Iterator[dict]:
    """Update each shard. Rows must be sorted by shard, with stored entries (non-null slot) before changes."""
    for shard, rows in groupby(
        (row for batch in batches for row in _iter_rows(batch, "content")),
        itemgetter(0),
    ):
        index = CuckooIndex()
        for _, buckets, slot, *fields in rows:
            if slot is None:
                update_fn(index, Entry(*fields))
                continue
            if buckets != index.buckets:
                index = CuckooIndex(buckets)
            index.restore(slot, Entry(*fields))
        for slot, entry in index:
            yield _row(entry, shard=shard, buckets=index.buckets, slot=slot)
