"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "the an ing er st wh ou ly ed sh".split(),
    "de": "sch ung ein keit ü ä ber ge pf tz".split(),
    "ru": "по ни ст ова ль ка ре до чи мы".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key rank first bucket fingerprint digest kept leaks guess score lang_pred block lane shard task "
    "owner matches found id host path rule verdict affix entropy count start length offset ids _lane"
).split()


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def table(
    spark: SparkSession, rows: list[tuple], *columns: str, parts: int = 3
) -> DataFrame:
    """Create a DataFrame with an ID column followed by string columns, in at most ``parts`` partitions."""
    schema = pa.schema(
        {name: pa.string() if i else pa.int64() for i, name in enumerate(columns)}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    ).coalesce(parts)


def documents(spark: SparkSession, rows: list[tuple], parts: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional language and source."""
    return table(spark, rows, "doc_id", "text", "lang", "source").repartition(parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "row"])
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(4)),
        (4, generate_text(4)),
        (5, generate_text(5)),
        (5, generate_text(6)),
        (None, generate_text(5)),
        (None, generate_text(7)),
        (None, None),
        (-8, "😀 é İ 漢字 " + generate_text(8, 60_000)),
    ]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
