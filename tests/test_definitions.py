"""Check that every query with a reference SQL definition matches it on the recorded, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.comparing import assert_matches_reference_sql
from wardbeat.plans.catalogue import all_queries
from wardbeat.plans.definitions import has_definition

QUERIES = {name: query for name, query in all_queries().items() if has_definition(name)}


@pytest.fixture(scope="module")
def outcomes(request, spark, datasets):
    """Yield futures for the selected comparisons, run concurrently because queries on small tables are mostly idle."""

    def compare(name, dataset):
        assert_matches_reference_sql(
            QUERIES[name](spark.newSession(), datasets[dataset]),
            datasets[dataset],
            name,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["dataset"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["recorded", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name, dataset):
    outcomes[name, dataset].result()
