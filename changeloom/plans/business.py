"""Main table specs and lakehouse setup for the subscription business's plans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changeloom.operators.logs import TableLogs
from changeloom.sources.lakehouse import Lakehouse
from changeloom.tables import TableSpec

NOW_SETTING = "spark.changeloom.now"
STATE_DIR_SETTING = "spark.changeloom.stateDir"

# For reproducibility, plans run as of the end of the business's logs by default.
DEFAULT_NOW = datetime(2025, 3, 15)

SUBSCRIPTION = TableSpec.of(
    "subscription",
    keys=["subscription_id"],
    columns={
        "subscription_id": "BIGINT",
        "member_id": "BIGINT",
        "plan_code": "STRING",
        "status": "STRING",
        "seats": "BIGINT",
        "monthly_fee": "DECIMAL(12,2)",
        "auto_renew": "BOOLEAN",
        "start_date": "DATE",
        "notes": "STRING",
        "preferences": "VARIANT",
        "chgts": "TIMESTAMP_NTZ",
    },
)

INVOICE_LINE = TableSpec.of(
    "invoice_line",
    keys=["invoice_id", "line_no"],
    columns={
        "invoice_id": "BIGINT",
        "line_no": "BIGINT",
        "subscription_id": "BIGINT",
        "sku": "STRING",
        "quantity": "DOUBLE",
        "amount": "DECIMAL(12,2)",
        "memo": "STRING",
    },
)

MEMBER = TableSpec.of(
    "member",
    keys=["member_id"],
    columns={
        "member_id": "BIGINT",
        "display_name": "STRING",
        "email": "STRING",
        "phone": "STRING",
        "tier": "STRING",
        "bio": "STRING",
    },
)

MAIN_TABLES = (SUBSCRIPTION, INVOICE_LINE, MEMBER)
MAIN_TABLE_NAMES = tuple(spec.name for spec in MAIN_TABLES)


def open_lakehouse(
    spark: SparkSession, data_dir: str, inherit: bool = True
) -> Lakehouse:
    """Open the lakehouse for one plan, with a fixed clock.

    ``spark.changeloom.now`` sets the current time and ``spark.changeloom.stateDir``
    the state directory. If the latter is unset, every call starts with fresh state.
    """
    now = datetime.fromisoformat(spark.conf.get(NOW_SETTING, DEFAULT_NOW.isoformat()))
    return Lakehouse(
        spark, data_dir, spark.conf.get(STATE_DIR_SETTING, None), lambda: now, inherit
    )


def read_landing_log(lakehouse: Lakehouse, spec: TableSpec) -> DataFrame:
    """Read a table's full landing log."""
    return lakehouse.landing.read([spec.name])


def read_main_logs(lakehouse: Lakehouse) -> TableLogs:
    """Return each main table's spec paired with its full landing log."""
    return [(spec, read_landing_log(lakehouse, spec)) for spec in MAIN_TABLES]
