"""Compare every plan with its brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from changeloom.plans.catalog import all_plans
from tests.comparing import check_plan
from tests.messy import add_boundary_cases, write_empty_folder, write_messy_folder
from tests.naive.world import World

PLANS = all_plans()

# Disable automatic broadcast joins and override session settings that must not affect results.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.variant.writeShredding.enabled": "true",
}


@pytest.fixture(scope="module", params=["sample", "messy", "cluster_like", "empty"])
def checks(request, spark, messy, tmp_path_factory):
    """Run the selected plan checks in a thread pool, since a single check leaves most cores idle."""
    session, data_dir = spark.newSession(), tmp_path_factory.mktemp(request.param)
    if request.param == "cluster_like":
        write_messy_folder(data_dir, seed=2)
        add_boundary_cases(data_dir)
        for name, value in CLUSTER_LIKE_CONF.items():
            session.conf.set(name, value)
    elif request.param == "empty":
        write_empty_folder(data_dir)
    else:
        data_dir = (
            messy.folder
            if request.param == "messy"
            else request.getfixturevalue("sample_tables") / "sf0.001"
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    names = [case["name"] for case in cases if case["checks"] == request.param]
    pool = ThreadPoolExecutor(7)
    yield {
        name: pool.submit(
            lambda plan: check_plan(session, plan, World(data_dir)), PLANS[name]
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_brute_force(checks, name):
    checks[name].result()
