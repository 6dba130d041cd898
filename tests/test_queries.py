"""Run every built-in query on dirty and empty feeds and check its physical plan for unscalable operators."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.support import get_physical_plan
from tickloom.catalog import all_queries

QUERIES = all_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class QueryRun(NamedTuple):
    rough: pa.Table
    empty: pa.Table
    plan: str


@pytest.fixture(scope="module")
def runs(
    request, spark, rough_feeds, empty_feeds, written_plans
) -> Iterator[dict[str, Future[QueryRun]]]:
    """Run the selected queries concurrently, since a single query would leave most cores idle."""

    def run_query(name: str) -> QueryRun:
        result_df = QUERIES[name](spark, rough_feeds)
        return QueryRun(
            result_df.toArrow(),
            QUERIES[name](spark, empty_feeds).toArrow(),
            get_physical_plan(result_df),
        )

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    selected_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_unscalable_operators(name, runs):
    plan = runs[name].result().plan
    for operator in UNSCALABLE_OPERATORS:
        assert operator not in plan


def test_write_plans_have_no_unscalable_operators(runs, written_plans):
    for future in runs.values():
        future.result()
    assert [
        plan
        for plan in written_plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ] == []
