"""Raw archive maintenance: quarantine, compaction and daily summaries."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from crosstick.frames import derive, aggregate_by, union_all
from crosstick.functions.values import is_one_of
from crosstick.operators import estimates, validation
from crosstick.session import map_concurrently
from crosstick.settings import DEFAULTS, Settings
from crosstick.sinks.table import VersionedTable, partition_value_in
from crosstick.sources.archive import Archive, TextArchive
from crosstick.sources.catalog import CatalogArchive
from crosstick.sources.days import ALL_DAYS, DateRange
from crosstick.sources.schemas import DATASETS, TRADES, EventDataset

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ["dataset", "dt"]
_IS_BLANK_SQL = "coalesce(trim(line), '') = ''"
_PARTITION_DATE_SQL = r"if(dt RLIKE r'^\d{4}-\d\d-\d\d\z', try_cast(dt AS date), NULL)"


def summarize_archive(archive: Archive, days: DateRange = ALL_DAYS) -> DataFrame:
    """Return line counts and byte sizes per dataset and day."""
    return aggregate_by(
        archive.scan_all(days),
        _PARTITION_COLUMNS,
        line_count="count(*)",
        empty_lines="count_if(line = '')",
        utf8_bytes="sum(octet_length(line))",
        longest_bytes="bigint(max(octet_length(line)))",
    )


def log_table_preview(catalog: CatalogArchive, dataset: EventDataset) -> None:
    """Log a registered table's date partitions and its first few lines."""
    log.info(
        "%s has the days %s",
        catalog.table_name(dataset),
        ", ".join(catalog.stored_days(dataset)),
    )
    for row in catalog.preview(dataset).collect():
        log.info("  %s %s", row.dt, row.line)


def compact_archive(
    source: Archive, target: TextArchive, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Compact ``days`` into ``target``, dropping blank and duplicate lines, and return reconciliation counts.

    Days already in the target are counted but not rewritten, so an interrupted run is safe to retry.
    The remaining days are copied and counted in a single scan.
    """
    source_counts_df = aggregate_by(
        source.scan_all(days),
        _PARTITION_COLUMNS,
        rows_in="count(*)",
        blank_rows=f"count_if({_IS_BLANK_SQL})",
    )

    def compact_dataset(dataset: EventDataset) -> DataFrame:
        is_new = f"NOT {is_one_of('dt', target.stored_days(dataset))}"
        counts_df = source_counts_df.filter(f"dataset = '{dataset.name}'")
        if observed_counts := _copy_and_count(
            source.scan(dataset, days).filter(is_new), target, dataset
        ):
            observed_counts_df = source.spark.createDataFrame(
                pa.Table.from_pylist(observed_counts), counts_df.schema
            )
            return counts_df.filter(f"({is_new}) IS NOT TRUE").union(observed_counts_df)
        return counts_df

    input_counts_df = union_all(
        map_concurrently(source.spark, DATASETS, compact_dataset).values()
    )
    joined_df = input_counts_df.join(
        summarize_archive(target, days), _PARTITION_COLUMNS, "left"
    ).fillna(0)
    return joined_df.selectExpr(
        *input_counts_df.columns,
        "rows_in - blank_rows - line_count AS repeats_removed",
        "line_count AS lines_out",
        "utf8_bytes AS bytes_out",
    )


def _copy_and_count(
    lines_df: DataFrame, target: TextArchive, dataset: EventDataset
) -> list[dict]:
    """Write each day's deduplicated lines to ``target`` and return ``rows_in`` and ``blank_rows`` per day.

    Returns an empty list if there were no lines to write, or if any ``dt`` is not a valid date.
    """
    # Grouping by a date instead of a string saves as many bytes as the count uses, so counting needs no extra memory.
    dated_df = derive(lines_df, day=_PARTITION_DATE_SQL)
    # Non-date partitions are copied in a separate pass. Spark writes an empty ``dt`` to the null partition.
    has_invalid_date = "day IS NULL AND coalesce(dt, '') != ''"
    # Count each row twice: once under its text (empty for blank lines), and once under null for the daily total.
    stacked_df = dated_df.selectExpr(
        "day",
        f"stack(2, if({has_invalid_date} OR {_IS_BLANK_SQL}, '', line), NULL) AS line",
    )
    line_counts_df = derive(
        aggregate_by(stacked_df, ["day", "line"], copies="count(*)"), dt="string(day)"
    )
    # Observe final aggregates, at most two per day. Collecting them as a set keeps task retries from double counting.
    observation = Observation()
    totals_metric = expr(
        "collect_set(if(line != '', NULL, struct(dt, line, copies))) AS totals"
    )
    written = target.add_days(
        dataset, line_counts_df.observe(observation, totals_metric).filter("line != ''")
    )
    # Spark optimizes away a plan that turns out to be empty, which also discards its observed metrics.
    totals = (
        {(row.dt, row.line): row.copies for row in observation.get["totals"]}
        if written
        else {}
    )
    if not written or (None, None) in totals:
        target.add_days(
            dataset,
            dated_df.filter(f"{has_invalid_date} AND NOT {_IS_BLANK_SQL}")
            .select("dt", "line")
            .distinct(),
        )
        return []
    return [
        {
            "dataset": dataset.name,
            "dt": day,
            "rows_in": row_count,
            "blank_rows": totals.get((day, ""), 0),
        }
        for (day, line), row_count in totals.items()
        if line is None
    ]


class Quarantine:
    """Copies messages that fail schema validation to a quarantine table and counts them by dataset and day."""

    def __init__(self, archive: Archive, output: str, settings: Settings = DEFAULTS):
        self.archive = archive
        self.settings = settings
        messages_schema = "dataset string, msg_id bigint, dt string, reason string, line string, copies bigint"
        counts_schema = (
            "dataset string, dt string, accepted_rows bigint, rejected_rows bigint"
        )
        self.messages = VersionedTable(
            archive.spark, f"{output}/quarantine/messages", messages_schema, ["dt"]
        )
        self.counts = VersionedTable(
            archive.spark, f"{output}/quarantine/counts", counts_schema, ["dt"]
        )

    def run(self, days: DateRange = ALL_DAYS) -> None:
        """Validate ``days`` and overwrite their quarantine partitions. The archive is not modified."""
        partition_filter = partition_value_in("dt", days)
        invalid_df = union_all(self._failures(dataset, days) for dataset in DATASETS)
        self.messages.replace(
            aggregate_by(invalid_df, invalid_df.columns, copies="count(*)"),
            partition_filter,
        )
        # Compute the accepted count as total minus rejected to avoid parsing the lines again.
        increments_df = self.archive.scan_all(days).selectExpr(
            *_PARTITION_COLUMNS, "1L AS seen", "0L AS rejected"
        )
        increments_df = increments_df.union(
            self.messages.read(partition_filter).selectExpr(
                *_PARTITION_COLUMNS, "0L", "copies"
            )
        )
        counts_df = aggregate_by(
            increments_df,
            _PARTITION_COLUMNS,
            accepted_rows="sum(seen - rejected)",
            rejected_rows="sum(rejected)",
        )
        self.counts.replace(counts_df, partition_filter)

    def _failures(self, dataset: EventDataset, days: DateRange) -> DataFrame:
        validated_df = validation.validate_lines(
            self.archive.read(dataset, days), [dataset], self.settings
        )
        invalid_df = validated_df.filter("reason IS NOT NULL")
        return invalid_df.selectExpr(
            f"'{dataset.name}' AS dataset", "msg_id", "dt", "reason", "line"
        )


class TradeSketches:
    """Maintains one compact distinct-count sketch of trades per venue and archive day."""

    def __init__(self, archive: Archive, output: str, settings: Settings = DEFAULTS):
        self.archive = archive
        self.settings = settings
        schema = "exchange string, dt string, messages bigint, sketch binary"
        self.table = VersionedTable(
            archive.spark, f"{output}/trade_sketches", schema, ["dt"]
        )

    def run(self, days: DateRange = ALL_DAYS) -> None:
        """Build sketches for the archived ``days``. Other sketches are retained, even after their raw data is deleted."""
        sketches_df = estimates.build_daily_trade_sketches(
            self.archive.read(TRADES, days), self.settings
        )
        self.table.replace(
            sketches_df,
            partition_value_in("dt", self.archive.stored_days(TRADES, days)),
        )

    def distinct_trades(self, days: DateRange = ALL_DAYS) -> DataFrame:
        """Estimate daily and cumulative distinct trade counts over ``days`` without reading the raw trades."""
        return estimates.estimate_distinct_trades_by_day(
            self.table.read(partition_value_in("dt", days))
        )
