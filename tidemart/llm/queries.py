"""Queries that run each operator on a full stored table with production settings and return a flat report."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tidemart.llm.corpus import load
from tidemart.llm.decontamination import find_leaks
from tidemart.llm.exact_dedup import find_exact_duplicates
from tidemart.llm.language import fit_language_model, identify_languages
from tidemart.llm.licenses import scan_licenses
from tidemart.llm.packing import pack_documents, explode_pieces
from tidemart.llm.repeats import remove_repeats
from tidemart.llm.secret_scan import BASE_DETECTORS, scan_secrets
from tidemart.llm.simhash import find_near_duplicates
from tidemart.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    assign_weak_labels,
)

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content)
"""


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on weak labels from rules and spam words."""
    pages = load(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(assign_weak_labels(pages, URL_RULES))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind, and its spans (kind:start:end) overall and by verdict.

    A document's source is treated as its owner, and the document itself as the repository.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [detector.kind for detector in BASE_DETECTORS]
    return scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_secrets("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
        format_spans(filter_secrets("verdict", "example")).alias("example_spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the minimum id in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of three.
    """
    components = find_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category, and the ids of its legal sentences."""
    return scan_licenses(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of documents flagged ``held_out`` is excluded from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return piece_manifest(
        pack_documents(load(spark, data_dir, "documents"), default_tokenizer())
    )


def piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of the packed sequences, with a checksum in place of its token ids."""
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed byte and span counts, and a digest of the remaining text.

    A passage is removed if it is at least 50 bytes long and also occurs in a document with a smaller id.
    """
    return remove_repeats(load(spark, data_dir, "documents"), min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    groups = find_exact_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, and matches as item:edits:start:end."""
    return find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(transform(leaks, l -> concat_ws(':', l.item_id, l.edits, l.start, l.end)), ',') AS matches",
    )
