"""A request table that supports upserts and deletes, and its incremental hourly report."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailgauge.functions.clock import (
    DAY,
    HOUR,
    in_time_buckets,
    time_bucket_index,
    time_bucket_start,
    utc_day,
    utc_hour,
)
from tailgauge.functions.validity import holds, is_valid, all_not_null
from tailgauge.operators.joins import join_null_safe, join_lookup, looked_up_once
from tailgauge.operators.lineage import materialize
from tailgauge.quality.restatement import get_latest_changes
from tailgauge.reports.standard import (
    HOURLY_METRICS,
    HOURLY_METRICS_SCHEMA,
    aggregate_measures,
)
from tailgauge.schema import REQUEST_SCHEMA, REQUEST_COLUMNS
from tailgauge.sources.stored import MergeOnReadTable, TransactionalTable

_REPORT_INPUT_COLUMNS = ["timestamp", "latency_ms", "is_success", "relevance_score"]


class RequestStore:
    """A request log table, partitioned by UTC day, that accepts late rows and corrections.

    Each row stores the ``change_id`` that wrote it, and deletes leave tombstones, so changes can
    arrive out of order or be replayed. ``changed_in`` is the table version in which the request
    was first changed.

    The base log is either copied into the table by ``create``, or passed as ``over`` and left in
    place (merge-on-read). In that case the table holds only corrected rows, which override the
    base rows at read time. This makes changes much cheaper, at the cost of a join on every read.
    """

    def __init__(
        self, spark: SparkSession, location: str, over: DataFrame | None = None
    ):
        schema = f"{REQUEST_SCHEMA.toDDL()}, change_id long, is_deleted boolean, changed_in long"
        self.table = TransactionalTable(spark, location, schema, utc_day())
        self.beneath = over

    def create(self, requests: DataFrame) -> None:
        """Load the base log into the table, unless the table is already initialized."""
        if self.beneath is not None:
            raise ValueError(
                "this store lies over its original log and needs no copy of it"
            )
        if not self.table.version():
            self.table.commit(_with_default_change_metadata(requests))

    def read(self) -> DataFrame:
        """Read the current snapshot of the log."""
        stored = _drop_tombstones(self.table.read())
        if self.beneath is None:
            return stored
        base_rows = join_lookup(self.beneath, self._changed_ids(), "request_id")
        return stored.union(
            base_rows.filter(~all_not_null("changed_in")).select(*REQUEST_COLUMNS)
        )

    @contextmanager
    def valid_since(
        self, version: int | None, columns: list[str]
    ) -> Iterator[tuple[set[int | None], DataFrame]]:
        """Yield the indices of the hours changed after ``version`` and their current valid rows.

        If ``version`` is None, yields no hours and all valid rows. The rows can be read repeatedly
        within the context. An external base log is shuffled at most once, pruned to ``columns``.
        """
        versions = () if version is None else range(version, self.table.version())
        notes = [self.table.note(prev_version + 1) for prev_version in versions]
        hours, days = (
            {item for note in notes for item in note[key]} for key in ("hours", "days")
        )
        # A row in an external base log can be removed from a day that no later commit touched.
        can_prune_partitions = version is not None and self.beneath is None
        stored = _drop_tombstones(
            self.table.read(days if can_prune_partitions else None)
        )
        df = stored.filter(is_valid()).select(*columns)
        with self._valid_originals(columns) as base_rows:
            df = df.union(
                base_rows.filter(~all_not_null("changed_in")).select(*columns)
            )
            if version is not None:
                hours |= _collect_time_slots(
                    base_rows.filter(F.col("changed_in") > version), HOUR
                )
                df = df.filter(in_time_buckets("timestamp", hours, HOUR))
            yield hours, df

    def apply(self, changes: DataFrame) -> None:
        """Replace or delete all stored rows of each request using its latest change, in one commit.

        Deletes do not carry the request timestamp, so ids are looked up in all day partitions. A
        single join finds both the affected partitions and the rows to retain in them. Only those
        partitions are rewritten. An external base log is not read.
        """
        latest_changes = materialize(_build_upsert_rows(changes))
        incoming_ids = latest_changes.select(
            "request_id", F.col("change_id").alias("offer")
        )
        is_superseded = all_not_null("offer") & ~holds(
            F.col("change_id") >= F.col("offer")
        )
        with looked_up_once(self.table.read(), incoming_ids, "request_id") as stored:
            stored = stored.withColumn("gives_way", is_superseded)
            matches = materialize(
                stored.filter(all_not_null("offer"))
                .withColumn("timestamp", utc_hour())
                .select(
                    "request_id", "timestamp", "is_deleted", "changed_in", "gives_way"
                )
                .distinct()
            )
            upserts = materialize(
                _drop_stale_changes(latest_changes, matches, self.table.version() + 1)
            )
            affected = upserts.unionByName(
                matches.filter("gives_way"), allowMissingColumns=True
            )
            days = self.table.partitions_of(affected)
            if not days:
                return
            note = {
                "hours": list(
                    _collect_time_slots(affected.filter("NOT is_deleted"), HOUR)
                ),
                "days": days,
            }
            retained = stored.filter(
                ~is_superseded
                & in_time_buckets("timestamp", _collect_time_slots(affected, DAY), DAY)
            )
            merged = retained.select(*upserts.columns).union(upserts)
            self.table.commit(merged, replacing=days, note=note)

    def _changed_ids(self) -> DataFrame:
        return self.table.read().select("request_id", "changed_in")

    @contextmanager
    def _valid_originals(self, columns: list[str]) -> Iterator[DataFrame]:
        """Yield the external base log's valid rows, if any. Overridden rows have ``changed_in``."""
        if self.beneath is None:
            yield self.table.read([])
        elif not self.table.version():
            yield _with_default_change_metadata(self.beneath.filter(is_valid()))
        else:
            projected = self.beneath.filter(is_valid()).select("request_id", *columns)
            with looked_up_once(
                projected, self._changed_ids(), "request_id"
            ) as base_rows:
                yield base_rows


def _with_default_change_metadata(requests: DataFrame) -> DataFrame:
    null_long = F.lit(None).cast("long")
    return requests.withColumns(
        {"change_id": null_long, "is_deleted": F.lit(False), "changed_in": null_long}
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT is_deleted").select(*REQUEST_COLUMNS)


def _collect_time_slots(df: DataFrame, width: timedelta) -> set[int | None]:
    return {
        slot
        for (slot,) in df.select(time_bucket_index("timestamp", width))
        .distinct()
        .collect()
    }


def _drop_stale_changes(
    latest_changes: DataFrame, matches: DataFrame, version: int
) -> DataFrame:
    """Return the changes that are newer than all matching stored rows, in the table's schema."""
    existing = matches.groupBy("request_id").agg(
        F.bool_and("gives_way").alias("is_due"), F.min("changed_in").alias("changed_in")
    )
    joined = latest_changes.join(existing, "request_id", "left")
    return (
        joined.fillna({"is_due": True, "changed_in": version})
        .filter("is_due")
        .drop("is_due")
    )


def _build_upsert_rows(changes: DataFrame) -> DataFrame:
    """Convert each request's latest change to a row. Tombstones use ``changed_at`` as timestamp."""
    timestamp = F.when(F.col("is_deleted"), F.col("changed_at")).otherwise(
        F.col("timestamp")
    )
    latest_changes = get_latest_changes(changes).withColumn("timestamp", timestamp)
    return latest_changes.select(*REQUEST_COLUMNS, "change_id", "is_deleted")


class HourlyReport:
    """An incremental hourly report on a stored log. A refresh rewrites only the changed hours.

    The report records which log version it reflects. If a run stops between correcting the log
    and refreshing the report, the next refresh catches up.
    """

    def __init__(self, spark: SparkSession, location: str, log: RequestStore):
        self._spark = spark
        self._log = log
        self.table = MergeOnReadTable(
            spark, location, HOURLY_METRICS_SCHEMA, HOURLY_METRICS.keys
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the report."""
        return HOURLY_METRICS.arrange(self.table.read())

    def refresh(self) -> None:
        """Build the report, or bring it up to date with the log."""
        processed_version = self.table.note().get("log_version")
        log_version = self._log.table.version()
        if processed_version == log_version:
            return
        with self._log.valid_since(processed_version, _REPORT_INPUT_COLUMNS) as (
            changed_hours,
            requests,
        ):
            df = aggregate_measures(
                requests, HOURLY_METRICS.keys, HOURLY_METRICS.measures
            )
            if processed_version is not None:
                df = join_null_safe(self._listed(changed_hours), df, ["hour"], "left")
            self.table.upsert(
                df, F.col("request_count").isNull(), note={"log_version": log_version}
            )

    def _listed(self, hour_indices: set[int | None]) -> DataFrame:
        """Return one row per changed hour, so that hours that are now empty can be deleted."""
        df = self._spark.range(1).select(
            F.explode(F.lit(list(hour_indices))).alias("number")
        )
        return df.select(time_bucket_start(F.col("number"), HOUR).alias("hour"))
