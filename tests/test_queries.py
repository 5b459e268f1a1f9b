"""Run every catalog query on generated, edge-case and empty tables, comparing with reference SQL where available."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tests.parallel import run_in_parallel, get_selected_params
from tillhouse.queries.catalog import all_queries
from tillhouse.queries.statements import has_statement

QUERIES = all_queries()
CASES = [(dataset, name) for dataset in ("small", "odd", "empty") for name in QUERIES]


@pytest.fixture(scope="module")
def outcomes(request, spark, strained, small_dir, odd_dir, empty_dir):
    setups = {
        "small": (spark, small_dir),
        "odd": (strained, odd_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(case: tuple[str, str]) -> None:
        (session, data_dir), name = setups[case[0]], case[1]
        result_df = QUERIES[name](session, data_dir)
        if has_statement(name):
            assert_matches_sql(result_df, data_dir, name)
        else:
            assert result_df.toArrow().num_rows > 0 or data_dir == empty_dir

    return run_in_parallel(check_query, get_selected_params(request, "case"))


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()
