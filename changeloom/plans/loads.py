"""Load the typed target tables from their change logs."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from changeloom.functions.documents import parse_variants
from changeloom.functions.sql import literal
from changeloom.jobs.apply import StagedLoad, LoadOptions, TypeMismatchError
from changeloom.jobs.checkpoints import Checkpoints, get_checkpoint
from changeloom.jobs.load import (
    catch_up,
    load_groups,
    load_table,
    load_tables,
    load_whole_log,
)
from changeloom.jobs.repair import apply_missed
from changeloom.jobs.results import LoadResult, RunReport
from changeloom.jobs.totals import LiveTotals
from changeloom.operators import merge
from changeloom.operators.batches import compute_batch_stats
from changeloom.operators.cells import unpivot_to_cells, empty_cells
from changeloom.plans.business import (
    INVOICE_LINE,
    MAIN_TABLES,
    SUBSCRIPTION,
    read_landing_log,
    open_lakehouse,
)
from changeloom.sources.frames import create_local_df
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.landing import JSON_COLUMNS, LANDING_COLUMNS
from changeloom.tables import TableSpec

COUNT_COLUMNS = "insert_count BIGINT, update_count BIGINT, delete_count BIGINT, record_processed BIGINT"

_TARGET_ROWS = "count(*) AS target_rows"
_LIVE_ROWS = "count_if(NOT is_deleted) AS live_rows"


def process_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending subscription records as upserts and guarded soft deletes, and return the target table."""
    return _load_and_read_target(open_lakehouse(spark, data_dir), SUBSCRIPTION)


def process_table_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the invoice_line table, which has a two-column composite key and no delete guard."""
    return _load_and_read_target(open_lakehouse(spark, data_dir), INVOICE_LINE)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the subscription table from scratch and load the full log in one batch."""
    lake = open_lakehouse(spark, data_dir, inherit=False)
    load_whole_log(lake, SUBSCRIPTION).raise_if_failed()
    return lake.target(SUBSCRIPTION.name).read()


def sync_on_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the device table without a spec by inferring its schema, and return it unpivoted."""
    lake = open_lakehouse(spark, data_dir, inherit=False)
    result = load_whole_log(lake, "device")
    spec = lake.control.lookup("device")
    if not (spec and spec.columns and spec.keys):
        return empty_cells(spark)
    result.raise_if_failed()
    return unpivot_to_cells(lake.target(spec.name).read(), spec, spec.columns)


def replay_from_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the subscription table by replaying the last seven days of records, ignoring the checkpoint."""
    lake = open_lakehouse(spark, data_dir)
    before_cutoff_df = read_landing_log(lake, SUBSCRIPTION).where(
        f"dw_created_date < {literal(lake.now() - timedelta(days=7))}"
    )
    ((bypass_key,),) = before_cutoff_df.selectExpr(
        "coalesce(max(landing_key), 0)"
    ).collect()
    return _load_and_read_target(lake, SUBSCRIPTION, LoadOptions(bypass_key=bypass_key))


def apply_ignoring_stale_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscription without letting a late or redelivered change overwrite newer state."""
    return _load_and_read_target(
        open_lakehouse(spark, data_dir), SUBSCRIPTION, LoadOptions(ignore_stale=True)
    )


def load_native_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the subscription log with uppercase names and VARIANT columns, replay it, and return the target."""
    lake = open_lakehouse(spark, data_dir)
    export_dir = lake.new_output("export")
    variant_df = parse_variants(
        read_landing_log(lake, SUBSCRIPTION).select(*LANDING_COLUMNS), *JSON_COLUMNS
    )
    column_names = (
        name.upper()
        for name in (f"{SUBSCRIPTION.name}_landing_key", *LANDING_COLUMNS[1:])
    )
    variant_df.toDF(*column_names).write.parquet(
        f"{export_dir}/landing_{SUBSCRIPTION.name}.parquet"
    )
    export_lake = Lakehouse(
        spark, data_dir, lake.state.path, lake.now, landing_dir=export_dir
    )
    return _load_and_read_target(export_lake, SUBSCRIPTION, LoadOptions(bypass_key=0))


def process_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every configured table from its own checkpoint and return the status and counts per table."""
    return _build_status_df(spark, load_groups(open_lakehouse(spark, data_dir)))


def replay_selected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full logs of the billing and people groups, leaving other tables unchanged.

    A listed group that is not configured, like ``nonesuch``, is ignored.
    """
    lake = open_lakehouse(spark, data_dir)
    return _build_status_df(
        spark, load_groups(lake, "billing, people, nonesuch", LoadOptions(bypass_key=0))
    )


def apply_strict_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the main tables with strict typing: any type mismatch fails that table's load and leaves it unchanged."""
    lake = open_lakehouse(spark, data_dir)

    def summarize_result(result: LoadResult) -> DataFrame:
        type_error = (
            result.error if isinstance(result.error, TypeMismatchError) else None
        )
        run_info = {
            "table_name": result.table_name,
            "status": result.status,
            "bad_records": type_error.bad_records if type_error else 0,
            "first_bad_key": type_error and type_error.first_bad_key,
            **result.counts.as_dict(),
        }
        return _summarize_run_and_target(lake, result.table_name, run_info, _LIVE_ROWS)

    return _union_all(
        map(
            summarize_result,
            load_tables(
                lake, MAIN_TABLES, LoadOptions(bypass_key=0, strict_types=True)
            ),
        )
    )


def scheduled_apply_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the invoice_line backlog as the last hour's six scheduled runs and summarize each run."""
    lake = open_lakehouse(spark, data_dir)
    live_amount_expr = "CAST(zeroifnull(sum(amount) FILTER (WHERE NOT is_deleted)) AS DECIMAL(22, 2)) AS live_amount"
    summary_dfs = []
    for run_time, result in catch_up(
        lake, INVOICE_LINE, last_hour_schedule(lake.now())
    ):
        result.raise_if_failed()
        run_info = {
            "run_time": run_time,
            "records_read": result.records_read,
            **result.counts.as_dict(),
            "last_landing_key": result.last_landing_key,
        }
        summary_dfs.append(
            _summarize_run_and_target(
                lake,
                INVOICE_LINE.name,
                run_info,
                _TARGET_ROWS,
                _LIVE_ROWS,
                live_amount_expr,
            )
        )
    return _union_all(summary_dfs)


def apply_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a load just before its commit, retry it, then run it again.

    Each row shows the committed state after an attempt: the original table, the batch applied once, no change.
    """
    lake = open_lakehouse(spark, data_dir)

    def inject_failure(_: StagedLoad) -> None:
        raise InterruptedError("recovery drill: stopped before the commit")

    summary_dfs = []
    for attempt, options in enumerate(
        [LoadOptions(before_commit=inject_failure), LoadOptions(), LoadOptions()], 1
    ):
        result = load_table(lake, SUBSCRIPTION, options)
        run_info = {
            "attempt": attempt,
            "status": result.status,
            **result.counts.as_dict(),
            "checkpoint_after": get_checkpoint(lake, SUBSCRIPTION.name),
        }
        summary_dfs.append(
            _summarize_run_and_target(
                lake, SUBSCRIPTION.name, run_info, _TARGET_ROWS, _LIVE_ROWS
            )
        )
    return _union_all(summary_dfs).selectExpr(
        "INT(attempt) AS attempt", "* EXCEPT (attempt)"
    )


def repair_missed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply subscription records that earlier loads skipped, without replaying other keys, and return the target."""
    lake = open_lakehouse(spark, data_dir)
    apply_missed(lake, SUBSCRIPTION).raise_if_failed()
    return lake.target(SUBSCRIPTION.name).read()


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoice_line, commit a change feed of before and after images for downstream readers, and return it."""
    lake = open_lakehouse(spark, data_dir)
    start_commit_number = lake.target(INVOICE_LINE.name).commit.number
    target_df = _load_and_read_target(lake, INVOICE_LINE, LoadOptions(change_feed=True))
    target = lake.target(INVOICE_LINE.name)
    if target.snapshot is None:
        return target_df.selectExpr("'' AS change_type", "*")
    return target.changes_since(start_commit_number).drop("commit_number")


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action for each key in the next subscription load, without committing."""
    lake = open_lakehouse(spark, data_dir)
    pending_df = Checkpoints(lake, [SUBSCRIPTION.name]).pending()
    flagged = compute_batch_stats(pending_df, SUBSCRIPTION).flagged
    return merge.preview_merge(
        lake.target(SUBSCRIPTION.name).read(),
        merge.reduce_batch(pending_df, SUBSCRIPTION, flagged),
    )


def maintain_live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscription and incrementally update the live row count and fee total for each plan."""
    totals = LiveTotals(
        open_lakehouse(spark, data_dir),
        SUBSCRIPTION,
        group="plan_code",
        measure="monthly_fee",
    )
    column_renames = {
        "group_value": "plan_code",
        "total_before": "fee_before",
        "total_after": "fee_after",
    }
    return totals.load().withColumnsRenamed(column_renames)


def last_hour_schedule(now: datetime) -> list[datetime]:
    """Return six run times at ten-minute intervals, ending at ``now``."""
    return [now - timedelta(minutes=minutes) for minutes in range(50, -10, -10)]


def _load_and_read_target(
    lake: Lakehouse, spec: TableSpec, options: LoadOptions = LoadOptions()
) -> DataFrame:
    load_table(lake, spec, options).raise_if_failed()
    return lake.target(spec.name).widened(spec).read()


def _build_status_df(spark: SparkSession, report: RunReport[LoadResult]) -> DataFrame:
    schema = (
        f"table_name STRING, status STRING, {COUNT_COLUMNS}, last_landing_key BIGINT"
    )
    return create_local_df(spark, (result.as_dict() for result in report), schema)


def _summarize_run_and_target(
    lake: Lakehouse, table: str, run_info: dict, *agg_exprs: str
) -> DataFrame:
    """Return one row with the ``run_info`` values followed by aggregates over the current target version."""
    literal_exprs = (
        f"{'BIGINT(NULL)' if value is None else literal(value)} AS {name}"
        for name, value in run_info.items()
    )
    return lake.target(table).read().selectExpr(*literal_exprs, *agg_exprs)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
