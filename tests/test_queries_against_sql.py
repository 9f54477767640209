"""Check that each query with a SQL equivalent returns the same rows as that SQL on both execution paths."""

from tallymark.queries.catalog import QUERIES
from tallymark.queries.cross_check import has_sql, load_sql
from tests.support import assert_same_rows, parametrize_queries, run_duckdb

_QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if has_sql(query)]
_STEP_QUERIES = [
    name for name in _QUERIES_WITH_SQL if QUERIES[name].__module__.endswith("steps")
]
_JOB_QUERIES = [name for name in _QUERIES_WITH_SQL if name not in _STEP_QUERIES]

# These queries report metadata about their inputs or outputs, so they return rows even when all tables are empty.
_EMPTY_INPUT_ROW_COUNTS = {
    "period_close_run": 5,
    "feed_column_profile": 47,
    "approx_rule_overlap": 6,
}


@parametrize_queries(*_JOB_QUERIES)
def test_query_matches_reference_sql(runs, query, case):
    assert_same_rows(
        runs.rows(query, case), run_duckdb(runs.folder(case), load_sql(QUERIES[query]))
    )


@parametrize_queries(*_STEP_QUERIES, cases=["awkward", "awkward_split"])
def test_step_matches_reference_sql(runs, query, case):
    assert_same_rows(
        runs.rows(query, case), run_duckdb(runs.folder(case), load_sql(QUERIES[query]))
    )
