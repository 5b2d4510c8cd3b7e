"""SimHash near-duplicate detection using a covering family of bit masks instead of random masks.

The masks follow Pagh: Locality-sensitive hashing without false negatives, 2016.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from tidemart.llm.components import connected_components, union_sets
from tidemart.llm.corpus import (
    select_rows_by_key,
    row_key,
    ship_package_to_workers,
    text_or_empty,
)
from tidemart.operators.joins import skew_join
from tidemart.session import measured

SEED = 42
ALL_BITS = -1

_VOTE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Return one row per document with its ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component. ``bucket_size`` caps the number of
    fingerprints compared pairwise; it does not affect the result.

    Null or empty texts have fingerprint 0 and are linked as usual; long texts are hashed in full.
    Duplicate rows are preserved. Rows with null ids are linked too, but ``component_id`` is null only
    if every member's id is null. Other columns are ignored; empty input returns no rows.
    """
    members, representatives = _compute_components(
        docs, shingle_words, radius, bucket_size
    )
    return skew_join(members, representatives, ["fingerprint"]).select(
        "row_key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicates`` component, preserving all columns."""
    _, representatives = _compute_components(docs, shingle_words, radius, bucket_size)
    return select_rows_by_key(
        docs, representatives.filter("leads").select(col("leader").alias("row_key"))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the text's signed 64-bit SimHash, ignoring ASCII case.

    A bit is set if it is set in more than half of the shingle hashes.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes > len(hashes) // 2).view("<i8")[0])


def build_covering_masks(bits: int, radius: int) -> list[int]:
    """Build masks of about half the ``bits`` each, such that any ``radius`` bits are excluded by at least one mask.

    Each bit is labelled with a binary vector of length radius + 1. Each non-zero vector v defines a
    mask: the bits whose label has an odd dot product with v. For any ``radius`` labels, some v is
    orthogonal to all of them, so two fingerprints that differ only in those bits match under its mask.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_values = [*(1 << position for position in range(63)), -(1 << 63)]
    labelled_bits = list(zip((bit for bit in bit_values if bits & bit), cycle(vectors)))
    return [
        sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints, giving the same components as all pairs within ``radius``.

    Fingerprints that match under a mask share a bucket. Buckets larger than ``bucket_size`` are split
    repeatedly, using masks over the bits that vary within the bucket, until none exceeds the limit.
    Each task then emits a spanning forest of its buckets rather than every matching pair.
    """
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_size must be at least 2 ** radius"
        )
    ship_package_to_workers(fingerprints.sparkSession)

    @arrow_udf("ARRAY<BIGINT>")
    def covering_masks_udf(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            [build_covering_masks(bits, radius) for bits in varying_bits.to_pylist()],
            pa.list_(pa.int64()),
        )

    initial_masks = array(
        *(lit(mask).cast("long") for mask in build_covering_masks(ALL_BITS, radius))
    )
    pending = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), initial_masks.alias("masks")
    )
    completed_buckets = []
    while True:
        bucketed = pending.select("*", explode("masks").alias("mask")).selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
        )
        oversized = measured(
            bucketed.groupBy("bucket")
            .agg(
                count("*").alias("size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(col("size") > bucket_size)
        )
        if oversized.isEmpty():
            break
        with_masks = skew_join(
            bucketed,
            oversized.select("bucket", covering_masks_udf("varying").alias("masks")),
            ["bucket"],
            "left",
        )
        with_masks = measured(with_masks)
        completed_buckets.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = with_masks.filter("masks IS NOT NULL")
    buckets = (
        reduce(DataFrame.unionByName, completed_buckets, bucketed)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_find_bucket_edges, radius=radius), "a BIGINT, b BIGINT"
    ).distinct()


def _compute_components(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each fingerprint's component representative.

    ``leader`` is the representative's row key, and ``leads`` is true for that row's own fingerprint.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield pa.record_batch({"row_key": batch["row_key"], "fingerprint": values})

    ship_package_to_workers(docs.sparkSession)
    schema = "row_key STRUCT<doc_id: BIGINT, text_hash: BIGINT>, fingerprint BIGINT"
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    members = measured(texts.mapInArrow(compute_fingerprints, schema))
    min_row_key = F.min(
        struct(col("row_key.doc_id").isNull().alias("nameless"), "row_key")
    ).alias("first")
    distinct_fingerprints = measured(members.groupBy("fingerprint").agg(min_row_key))
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, radius, bucket_size)
    )
    components = components.withColumnRenamed("node", "fingerprint").join(
        distinct_fingerprints, "fingerprint"
    )
    with_min_key = skew_join(
        components,
        components.groupBy("component").agg(F.min("first").alias("least")),
        ["component"],
    )
    representatives = distinct_fingerprints.join(
        with_min_key.select("fingerprint", "least"), "fingerprint", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(least, first).row_key AS leader",
        "coalesce(least = first, true) AS leads",
    )
    return members, representatives


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges from rows sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _build_spanning_forest(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], radius
        )
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _build_spanning_forest(buckets, fingerprints, radius)


def _build_spanning_forest(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    unsigned = fingerprints.view(np.uint64)
    rows = np.arange(len(buckets))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    offset = 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matched_rows = rows[
            np.bitwise_count(unsigned[rows] ^ unsigned[rows + offset]) <= radius
        ]
        roots = union_sets(roots, nodes[matched_rows], nodes[matched_rows + offset])
        offset += 1
    has_parent = roots != np.arange(len(values))
    return pa.record_batch({"a": values[has_parent], "b": values[roots[has_parent]]})
