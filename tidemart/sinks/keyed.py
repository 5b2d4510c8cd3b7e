"""Tables with one row per key, written by idempotent, order-independent upserts."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tidemart.operators.joins import skew_join
from tidemart.operators.versions import earliest, latest
from tidemart.session import cached
from tidemart.sinks.key_spans import (
    KeySpan,
    build_span_predicate,
    prune_parts_by_spans,
    compute_key_spans,
    assign_key_ranges,
)
from tidemart.sinks.tables import (
    Commit,
    TablePart,
    PartitionFilter,
    Table,
    filter_parts_by_partition,
)

FOLDERS_PER_COMPACTION = 8


@dataclass(frozen=True)
class TableLayout:
    """Key, partitioning and versioning configuration for a keyed table.

    For each key, the row with the highest ``version`` values wins. Nulls sort lowest and ties go to
    the later write. With ``first_wins``, the lowest version and the earlier write win instead.
    Without version columns, keys must be unique within each write.

    ``movable`` allows a key to change partition between versions. ``ranged`` names an integer key
    column that generally increases over time. Its min/max values are recorded per folder for data skipping.
    """

    key: tuple[str, ...]
    partition: str | None = None
    version: tuple[str, ...] = ()
    first_wins: bool = False
    movable: bool = False
    ranged: str | None = None
    schema: str = ""


class KeyedTable(Table):
    """A merge-on-read table: upserts append rows, and readers deduplicate by key.

    Only partitions that may contain multiple versions of a key are deduplicated. Tiered compaction
    merges small folders as they accumulate, so each row is rewritten only a logarithmic number of times.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        super().__init__(spark, path, layout.partition, layout.schema)
        self.layout = layout
        self._pick = earliest if layout.first_wins else latest

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        commit = self._newest()
        return self._current(
            commit, filter_parts_by_partition(commit.parts, partitions)
        )

    def lookup(
        self, keys_df: DataFrame, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on the key columns it contains.

        For a small batch, the table is filtered without a shuffle. Unless ``partitions`` is given,
        an initial pass over ``keys_df`` collects its partitions and key ranges to prune folders
        and row groups.
        """
        commit = self._newest()
        if not commit.parts:
            return (
                self._current(commit, [])
                if commit.schema or self.layout.schema
                else keys_df.limit(0)
            )
        return self._current(commit, *self._locate(commit, keys_df, partitions))

    @contextmanager
    def changes(
        self, updates_df: DataFrame, *retract_columns: str
    ) -> Iterator[DataFrame]:
        """Yield the changelog that upserting ``updates_df`` would produce, for incremental aggregation.

        ``updates_df`` must have one row per key. ``sign`` is 1 for each row that would be applied and
        -1 for each stored row that would be retracted. Retractions contain only the key, the version
        and ``retract_columns``. The result is cached for the duration of the ``with`` block.
        """
        with cached(updates_df):
            if self.is_empty():
                yield updates_df.selectExpr("*", "1 AS sign")
            else:
                with cached(
                    self._compared(updates_df, retract_columns)
                ) as changelog_df:
                    yield changelog_df

    def replace(
        self,
        df: DataFrame,
        partition_filter: PartitionFilter | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite partitions as in ``Table.replace``. ``df`` must have one row per key."""
        super().replace(self._stamped(df, self._newest()), partition_filter, arranged)

    def insert(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        is_expired: PartitionFilter | None = None,
        spans: Sequence[KeySpan] | None = None,
    ) -> None:
        """Append rows whose keys are known to be new, so they can be read without a shuffle.

        The same commit saves ``notes`` and drops existing partitions that match ``is_expired``.
        """
        commit = self._newest()
        retained = [
            part
            for part in commit.parts
            if not (is_expired and is_expired(part.partition))
        ]
        self._add(
            commit._replace(parts=retained),
            self._stamped(df, commit),
            notes,
            overrides=False,
            spans=spans,
        )

    def upsert(
        self, df: DataFrame, notes: Mapping | None = None, removed: str | None = None
    ) -> None:
        """Upsert rows by key and save ``notes`` in the same commit. ``removed`` names a boolean delete flag column."""
        commit = self._newest()
        if not (self.layout.movable and commit.parts):
            if self.layout.version:
                df = self._pick(df, self.layout.key, self._version())
            self._add(commit, self._stamped(df, commit, removed), notes)
            return
        with cached(df):
            spans = self._spans(commit.parts, df)
            candidate_parts = prune_parts_by_spans(commit.parts, spans)
            stored_df = self._with_keys_of(
                df,
                self._scan(commit, candidate_parts).filter(
                    build_span_predicate(self.layout.ranged, spans)
                ),
            )
            merged_df = self._with_moves(
                commit, self._stamped(df, commit, removed), stored_df
            )
            # Tombstones go to the partitions of existing rows, so those folders' key ranges cover them.
            self._add(commit, merged_df, notes, spans=[*spans, *candidate_parts])

    def prepare_load(self, df: DataFrame, batch_column: str) -> DataFrame:
        """Resolve partition moves for multiple batches at once, so ``upsert_prepared`` needs no lookup.

        Each row gets a tombstone in every other partition that holds or will hold its key. The
        batches, identified by ``batch_column``, can then be written in any order and safely replayed.
        """
        commit = self._newest()
        key = self.layout.key
        partition = self.partition
        key_expr = f"struct({', '.join(key)}) AS _key"
        versions_df = df.selectExpr(
            key_expr, partition, f"if(false, {self._version()}, NULL) AS _stored"
        )
        if commit.parts:
            versions_df = versions_df.union(
                self.lookup(df).selectExpr(key_expr, partition, self._version())
            )
        key_partitions_df = versions_df.groupBy("_key").agg(
            expr(f"collect_set(array({partition})) AS _homes"),
            expr("max(_stored) AS _stored"),
        )
        updates_df = self._stamped(
            self._pick(df, [*key, batch_column], self._version()), commit
        )
        return (
            skew_join(
                updates_df.selectExpr("*", key_expr),
                key_partitions_df.filter("size(_homes) > 1"),
                ["_key"],
                "left",
            )
            .filter(
                f"_stored IS NULL OR {self._version()} {'<' if self.layout.first_wins else '>='} _stored"
            )
            .selectExpr(
                "*", f"explode(coalesce(_homes, array(array({partition})))) AS _home"
            )
            .withColumns(
                {
                    "_moved": expr(f"NOT _home[0] <=> {partition}"),
                    partition: expr("_home[0]"),
                }
            )
            .select(*updates_df.columns)
        )

    def upsert_prepared(
        self, df: DataFrame, spans: Sequence[KeySpan] | None = None
    ) -> None:
        """Write one batch from ``prepare_load`` without a shuffle. Do not compact between batches of a load."""
        self._add(self._newest(), df, None, spans=spans, arranged=True)

    def accumulate(self, deltas_df: DataFrame, batch_id: str) -> None:
        """Add ``deltas_df`` to the stored totals for each key. A replay of the last batch is skipped."""
        if self.notes.get("batch") == batch_id:
            return
        key = self.layout.key
        sums = [
            expr(f"sum({column}) AS {column}")
            for column in deltas_df.columns
            if column not in key
        ]
        with cached(deltas_df.groupBy(*key).agg(*sums)) as totals_df:
            self.upsert(
                totals_df.unionByName(self.lookup(totals_df)).groupBy(*key).agg(*sums),
                {"batch": batch_id},
            )

    def compact(self, grace_seconds: float = 0) -> None:
        """Rewrite partitions that have multiple folders or may contain tombstones, dropping superseded rows.

        Replaced files are retained for ``grace_seconds`` so that in-flight reads can finish.
        """
        commit = self._newest()
        folder_counts = Counter(part.partition for part in commit.parts)
        tombstone_partitions = {
            part.partition
            for part in commit.parts
            if part.overrides and self.layout.movable
        }
        parts_to_compact = [
            part
            for part in commit.parts
            if folder_counts[part.partition] > 1
            or part.partition in tombstone_partitions
        ]
        self._merge(commit, parts_to_compact, whole=True)
        self._remove_unused(grace_seconds)

    def _version(self, *tie_breakers: str) -> str:
        return f"struct({', '.join((*self.layout.version, *tie_breakers))})"

    def _stamped(
        self, df: DataFrame, commit: Commit, removed: str | None = None
    ) -> DataFrame:
        projection = f"* EXCEPT ({removed})" if removed else "*"
        return df.selectExpr(
            projection,
            f"{commit.number + 1}L AS _commit",
            f"{removed or 'false'} AS _moved",
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        dedup_columns = dict.fromkeys(
            column for column in (*self.layout.key, self.partition) if column
        )
        return self._pick(df, list(dedup_columns), self._version("_commit"))

    def _current(
        self, commit: Commit, parts: Sequence[TablePart], scan_filter=lambda df: df
    ) -> DataFrame:
        if not parts:
            return self._scan(commit, []).drop("_commit", "_moved")
        folder_counts = Counter(part.partition for part in parts)
        dedup_partitions = {
            part.partition
            for part in parts
            if part.overrides and folder_counts[part.partition] > 1
        }
        clean_parts = [part for part in parts if part.partition not in dedup_partitions]
        result_df = (
            scan_filter(self._scan(commit, clean_parts)) if clean_parts else None
        )
        if dedup_partitions:
            deduped_df = self._winners(
                scan_filter(
                    self._scan(
                        commit, filter_parts_by_partition(parts, dedup_partitions)
                    )
                )
            )
            result_df = result_df.unionByName(deduped_df) if clean_parts else deduped_df
        return result_df.filter("NOT _moved").drop("_commit", "_moved")

    def _compared(
        self, updates_df: DataFrame, retract_columns: Sequence[str]
    ) -> DataFrame:
        key = self.layout.key
        version = self.layout.version
        aliases = {
            column: f"_old_{column}" for column in (*key, *version, *retract_columns)
        }
        stored_df = self.lookup(updates_df).selectExpr(
            *(f"{column} AS {aliases[column]}" for column in aliases), "true AS _found"
        )
        stored_version = f"struct({', '.join(f'{aliases[column]} AS {column}' for column in version)})"
        changelog_exprs = (
            f"if(sign = 1, {column}, {aliases.get(column, 'NULL')}) AS {column}"
            for column in updates_df.columns
        )
        return (
            updates_df.join(
                stored_df,
                expr(" AND ".join(f"{column} <=> {aliases[column]}" for column in key)),
                "left",
            )
            .filter(
                f"_found IS NULL OR {self._version()} {'<' if self.layout.first_wins else '>'} {stored_version}"
            )
            .selectExpr("*", "explode(if(_found, array(1, -1), array(1))) AS sign")
            .selectExpr(*changelog_exprs, "sign")
        )

    def _locate(
        self,
        commit: Commit,
        keys_df: DataFrame,
        partitions: Iterable[str | None] | None = None,
    ) -> tuple[list[TablePart], Callable[[DataFrame], DataFrame]]:
        """Return the parts that may contain the keys in ``keys_df``, and a function that filters a scan to those keys."""
        can_prune_partitions = (
            self.partition in keys_df.columns and not self.layout.movable
        )
        if partitions is not None or not (can_prune_partitions or self.layout.ranged):
            return filter_parts_by_partition(
                commit.parts, partitions
            ), lambda df: self._with_keys_of(keys_df, df)
        spans = self._spans(commit.parts, keys_df)
        parts = filter_parts_by_partition(
            prune_parts_by_spans(commit.parts, spans),
            [span.partition for span in spans] if can_prune_partitions else None,
        )
        return parts, lambda df: self._with_keys_of(
            keys_df, df.filter(build_span_predicate(self.layout.ranged, spans))
        )

    def _spans(self, stored_parts: Sequence[TablePart], df: DataFrame) -> list[KeySpan]:
        return compute_key_spans(
            df,
            self.partition if self.partition in df.columns else None,
            self.layout.ranged,
            stored_parts,
        )

    def _with_keys_of(self, keys_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        join_keys = [column for column in self.layout.key if column in keys_df.columns]
        distinct_keys_df = keys_df.selectExpr(
            *(f"{column} AS _wanted_{column}" for column in join_keys)
        ).distinct()
        return stored_df.join(
            distinct_keys_df,
            expr(
                " AND ".join(f"{column} <=> _wanted_{column}" for column in join_keys)
            ),
            "semi",
        )

    def _with_moves(
        self, commit: Commit, updates_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        """Return updates that supersede all stored versions, plus tombstones for the partitions they move out of."""
        key, partition = self.layout.key, self.partition
        stored_df = stored_df.filter("NOT _moved").selectExpr(
            *key, *self.layout.version, partition, "_commit"
        )
        agg_func = "min_by" if self.layout.first_wins else "max_by"
        winner_expr = f"{agg_func}(struct({', '.join(updates_df.columns)}), {self._version('_commit')}) AS _row"
        partitions_expr = f"collect_set(array({partition})) FILTER (WHERE _commit <= {commit.number}) AS _homes"
        column_exprs = {
            partition: "_home[0]",
            "_moved": f"_row._moved OR NOT _home[0] <=> _row.{partition}",
        }
        return (
            updates_df.unionByName(stored_df, allowMissingColumns=True)
            .groupBy(*key)
            .agg(expr(winner_expr), expr(partitions_expr))
            .filter(f"_row._commit > {commit.number}")
            .selectExpr(
                "_row",
                f"explode(array_union(_homes, array(array(_row.{partition})))) AS _home",
            )
            .selectExpr(
                *(
                    f"{column_exprs.get(column, f'_row.{column}')} AS {column}"
                    for column in updates_df.columns
                )
            )
        )

    def _displace(
        self,
        commit: Commit,
        retained_parts: Sequence[TablePart],
        new_parts: Sequence[TablePart],
    ) -> list[TablePart]:
        """Write tombstones for rows that have moved into an overwritten partition."""
        if not (self.layout.movable and retained_parts and new_parts):
            return []
        new_df = self._scan(commit, new_parts)
        candidates_df = self._scan(
            commit, prune_parts_by_spans(retained_parts, new_parts)
        )
        moved_df = candidates_df.filter("NOT _moved").join(
            new_df, list(self.layout.key), "semi"
        )
        tombstones_df = moved_df.withColumns(
            {"_commit": expr(f"{commit.number + 1}L"), "_moved": lit(True)}
        )
        return self._write(tombstones_df, overrides=True)

    def _write(
        self,
        df: DataFrame,
        *order,
        spans: Sequence[KeySpan | TablePart] | None = None,
        **options,
    ) -> list[TablePart]:
        """Write new parts with key ranges from ``spans``, which must cover ``df``. If omitted, scan the written data."""
        parts = super()._write(df, *order, **options)
        if not (self.layout.ranged and parts):
            return parts
        if spans is None:
            spans = self._spans(
                [], self._scan(self._seen._replace(schema=df.schema.jsonValue()), parts)
            )
        return assign_key_ranges(parts, spans)

    def _add(
        self,
        commit: Commit,
        df: DataFrame,
        notes: Mapping | None,
        overrides: bool = True,
        **options,
    ) -> None:
        parts = commit.parts + self._write(
            df, self.layout.key, overrides=overrides, **options
        )
        self._commit(commit, df.schema.jsonValue(), parts, notes)
        tier_counts = Counter((part.partition, part.merges) for part in parts)
        parts_to_compact = [
            part
            for part in parts
            if tier_counts[part.partition, part.merges] >= FOLDERS_PER_COMPACTION
        ]
        for tier in sorted({part.merges for part in parts_to_compact}):
            self._merge(
                self._newest(),
                [part for part in parts_to_compact if part.merges == tier],
                whole=False,
            )

    def _merge(self, commit: Commit, parts: Sequence[TablePart], whole: bool) -> None:
        """Compact ``parts``. Tombstones can be dropped only when entire partitions are merged (``whole``)."""
        if not parts:
            return
        overrides = any(part.overrides for part in parts)
        df = (
            self._winners(self._scan(commit, parts))
            if overrides
            else self._scan(commit, parts)
        )
        merged_parts = self._write(
            df.filter("NOT _moved") if whole else df,
            self.layout.key,
            overrides=overrides and not whole,
            merges=1 + max(part.merges for part in parts),
            spans=parts,
        )
        replaced_parts = set(parts)
        self._commit(
            commit,
            df.schema.jsonValue(),
            [part for part in commit.parts if part not in replaced_parts]
            + merged_parts,
        )
