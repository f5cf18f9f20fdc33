"""Tests for the catalog queries. Those with a SQL definition run on the sample tables with edge-case rows mixed in."""

import re

import pytest

from crosstick.plans.catalog import QUERIES
from crosstick.plans.definitions import has_sql_definition
from tests.comparing import get_query_plan
from tests.overlap import submit_test_cases

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]

# These queries produce approximations, models or side effects, and each is tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_trades",
    "approx_feed_latency",
    "approx_roi_quantiles",
    "learn_confirmation",
    "learn_market_regimes",
    "learn_signal_persistence",
    "publish_to_keyed_server",
}


@pytest.fixture(scope="module")
def query_runs(request, spark, mixed_dir):
    def run_query(name: str):
        result_df = QUERIES[name](spark, mixed_dir)
        return result_df, result_df.toArrow()

    yield from submit_test_cases(request, "name", run_query)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_plan_avoids_expensive_operators_and_repeated_parsing(query_runs, name):
    result_df, _ = query_runs[name].result()

    final_plan = get_query_plan(result_df).partition("== Initial Plan ==")[0]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|ExistingRDD", final_plan
    )
    for field in ("bid_price", "bids", "side"):
        assert (
            len(re.findall(rf"from_json\(.*StructField\({field},.*", final_plan)) <= 1
        ), "lines are parsed twice"


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
