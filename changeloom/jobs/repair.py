"""Apply late-arriving records that became visible only after the checkpoint had advanced past them."""

from datetime import datetime

from changeloom.functions.sql import literal
from changeloom.jobs.apply import LoadOptions, TableLoad
from changeloom.jobs.checkpoints import Checkpoints
from changeloom.jobs.results import LoadResult, Status
from changeloom.operators.batches import filter_by_matching_keys
from changeloom.operators.coverage import checkpointed_runs, find_skipped_logs
from changeloom.sources.lakehouse import Lakehouse
from changeloom.sources.scratch import scratch_scope, materialize
from changeloom.tables import TableSpec

# Commit metadata key for the repair watermark: the load time of the latest missed record applied.
_REPAIRED_UNTIL = "repaired_until"


@scratch_scope()
def apply_missed(
    lake: Lakehouse, spec: TableSpec, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Replay the consumed changes of every key that has a missed change. Return IDLE if nothing needs repair.

    Merging a missed change alone would overwrite newer state; replaying it with the key's
    other changes preserves their order. Unlike a full replay, this rewrites only the affected keys.
    The last checkpoint is used regardless of its age, and is neither advanced nor renewed.
    """
    table_load = TableLoad(lake, spec.name, options)
    checkpoints = Checkpoints(lake, [spec.name], options.schema, lifetime=None)
    consumed_df = unrepaired_df = checkpoints.applied()
    if watermark := table_load.target.commit.marks.get(_REPAIRED_UNTIL):
        unrepaired_df = consumed_df.where(
            f"dw_created_date > {literal(datetime.fromisoformat(watermark))}"
        )
    runs = checkpointed_runs(lake.run_log.read(), [spec.name], options.schema)
    ((_, missed_df),) = find_skipped_logs([(spec, unrepaired_df)], runs)
    ((latest_load_time,),) = missed_df.selectExpr("max(dw_created_date)").collect()
    if latest_load_time is None:
        return LoadResult(
            spec.name, Status.IDLE, last_landing_key=checkpoints.of(table_load.target)
        )
    replay_df = materialize(filter_by_matching_keys(consumed_df, missed_df, spec))
    return table_load.repair(
        replay_df,
        spec,
        {_REPAIRED_UNTIL: latest_load_time.isoformat()},
        checkpoints.of(table_load.target),
    )
