"""Streaming jobs that run until they have caught up with the stored logs."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.functions.sql import lookup, quoted
from changeloom.jobs.apply import LoadOptions
from changeloom.operators.cells import unpivot_to_cells
from changeloom.plans.business import (
    INVOICE_LINE,
    MAIN_TABLES,
    SUBSCRIPTION,
    read_landing_log,
    open_lakehouse,
)
from changeloom.plans.loads import COUNT_COLUMNS, last_hour_schedule
from changeloom.sources.frames import create_local_df
from changeloom.sources.targets import TargetTable
from changeloom.streaming.apply import TableStream
from changeloom.streaming.relay import Deduplicator, Router
from changeloom.streaming.replay import batch_id_expr, replay_batches
from changeloom.streaming.service import MultiTableStream
from changeloom.streaming.views import (
    ChangeRatesView,
    CurrentStateView,
    RunHealthView,
    SchemaDriftView,
)


def stream_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the subscription backlog in the last hour's ten-minute micro-batches and return the target table.

    The stream stops halfway and resumes from its checkpoint. A later call on the same state also resumes.
    """
    lake = open_lakehouse(spark, data_dir)
    run_times = last_hour_schedule(lake.now())
    job = TableStream(
        lake,
        SUBSCRIPTION,
        run_times=run_times,
        name=f"backlog_{lake.now():%Y%m%d%H%M%S}",
    )
    replay_batches(
        job,
        read_landing_log(lake, SUBSCRIPTION).where(job.is_new([SUBSCRIPTION.name])),
        run_times[:-1],
    )
    return lake.target(SUBSCRIPTION.name).read()


def stream_sync_then_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the subscription table from a stream with schema evolution, and return the added columns unpivoted.

    The log is split into three micro-batches by landing time, with cutoffs seven and three days ago.
    """
    lake = open_lakehouse(spark, data_dir, inherit=False)
    job = TableStream(lake, SUBSCRIPTION, evolve=True, name="rebuild")
    replay_batches(
        job,
        read_landing_log(lake, SUBSCRIPTION),
        [lake.now() - timedelta(days=days) for days in (7, 3)],
    )
    spec = lake.control.lookup(SUBSCRIPTION.name)
    added_columns = job.added_columns()
    return unpivot_to_cells(
        lake.target(spec.name).read(), spec, list(map(spec.column, added_columns))
    ).selectExpr(
        "BIGINT(row_key) AS subscription_id",
        "column_name",
        "data_type",
        f"INT({lookup('column_name', added_columns)}) + 1 AS added_in_batch",
        "value_text",
        "value_number",
        "is_deleted",
    )


def stream_apply_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shared log's configured tables from one stream and return a summary per table and micro-batch.

    The log is split into two micro-batches at a landing time of seven days ago, with a restart between them.
    The targets are built from scratch in a separate schema.
    """
    lake = open_lakehouse(spark, data_dir)
    log_df = lake.landing.read_shared()
    cutoffs = [lake.now() - timedelta(days=7)]

    def read_log_as_of_batch(batch_id: int, tables: Collection[str]) -> DataFrame:
        return log_df.where(f"{batch_id_expr(cutoffs)} <= {batch_id}").where(
            F.col("table_name").isin(*tables)
        )

    def count_live_rows(target: TargetTable, _: dict) -> dict:
        return {
            "live_rows": (
                target.read().where("NOT is_deleted").count() if target.snapshot else 0
            )
        }

    options = LoadOptions(schema="STREAMED")
    job = MultiTableStream(
        lake,
        lake.configured_tables(),
        options,
        measure=count_live_rows,
        log_at=read_log_as_of_batch,
        name="rebuild",
    )
    replay_batches(job, log_df, cutoffs)
    schema = f"""table_name STRING, batch_no INT, status STRING, {COUNT_COLUMNS},
        waiting_records BIGINT, live_rows BIGINT"""
    return create_local_df(
        spark,
        (outcome for outcome in job.outcomes() if outcome["arrived_records"]),
        schema,
    )


def stream_loader_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader service from 20 minutes ago to 10 minutes from now and return a summary per table and run.

    ``added_values`` counts the non-null values in the columns added by the daily schema sync.
    """
    lake = open_lakehouse(spark, data_dir)
    run_times = [
        lake.now() + timedelta(minutes=minutes) for minutes in (-20, -10, 0, 10)
    ]

    def read_log_as_of_batch(batch_id: int, tables: Collection[str]) -> DataFrame:
        return lake.landing.read(tables).where(
            f"{batch_id_expr(run_times[:-1])} <= {batch_id}"
        )

    def count_added_values(target: TargetTable, outcome: dict) -> dict:
        if not outcome["added_columns"]:
            return {"added_values": 0}
        spec = lake.control.lookup(target.table)
        count_exprs = (
            F.count(quoted(spec.column(name).stored.name))
            for name in outcome["added_columns"]
        )
        return {
            "added_values": sum(
                target.widened(spec).read().select(*count_exprs).first()
            )
        }

    tables = lake.configured_tables()
    stream_name = f"service_{lake.now():%Y%m%d%H%M%S}"
    job = MultiTableStream(
        lake,
        tables,
        measure=count_added_values,
        run_times=run_times,
        log_at=read_log_as_of_batch,
        name=stream_name,
    )
    replay_batches(
        job, lake.landing.read(tables).where(job.is_new(tables)), run_times[:-1]
    )
    schema = """run_time TIMESTAMP_NTZ, table_name STRING, status STRING,
        insert_count BIGINT, update_count BIGINT, delete_count BIGINT,
        last_landing_key BIGINT, waiting_records BIGINT, column_count INT, added_values BIGINT"""
    status_expr = F.expr(
        "IF(status = 'IDLE' AND last_landing_key > 0, 'HEARTBEAT', status)"
    )
    return create_local_df(spark, job.outcomes(), schema).withColumn(
        "status", status_expr
    )


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each subscription, even when changes arrive out of order."""
    lake = open_lakehouse(spark, data_dir)
    view = CurrentStateView(lake, SUBSCRIPTION)
    view.drain(lake.landing.stream([SUBSCRIPTION.name]))
    return view.read()


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the invoice_line stream by dropping redelivered messages."""
    lake = open_lakehouse(spark, data_dir)
    deduplicator = Deduplicator(lake, INVOICE_LINE.name)
    deduplicator.drain(lake.landing.stream([INVOICE_LINE.name]))
    return deduplicator.read().drop("dw_created_date")


def stream_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor all change streams for fields that no schema sync has registered."""
    lake = open_lakehouse(spark, data_dir)
    view = SchemaDriftView(lake, lake.control.specs())
    view.drain(lake.landing.stream())
    return view.read()


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main tables' changes by type in ten-minute windows of source event time."""
    lake = open_lakehouse(spark, data_dir)
    view = ChangeRatesView(lake)
    view.drain([(spec, lake.landing.stream([spec.name])) for spec in MAIN_TABLES])
    return view.read()


def stream_route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the shared stream to one landing directory per configured table and count the records written."""
    lake = open_lakehouse(spark, data_dir)
    router = Router(lake, lake.configured_tables())
    router.drain(lake.landing.stream_shared())
    return router.counts()


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a health status per table and schema from the stream of run events."""
    lake = open_lakehouse(spark, data_dir)
    view = RunHealthView(lake)
    view.drain(lake.run_log.stream())
    return view.read()
