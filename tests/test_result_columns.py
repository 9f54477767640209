"""Check that the output column names, order and types that users depend on remain stable."""

import re
from pathlib import Path

from tests.support import parametrize_queries

_RESULT_COLUMNS_TEXT = re.sub(
    r"\n +", " ", Path(__file__).with_name("result_columns.txt").read_text()
)
EXPECTED_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMNS_TEXT.splitlines())


@parametrize_queries(*EXPECTED_COLUMNS, cases=["empty", "awkward"])
def test_output_schema_matches_expected(runs, query, case):
    assert (
        ", ".join(map(" ".join, runs.columns(query, case))) == EXPECTED_COLUMNS[query]
    )
