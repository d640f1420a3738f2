"""The quality gate against counts in SQL over the same feeds."""

import pytest

from shoplake.plans.quality_gate import batch_quality_gate
from shoplake.plans.reports_sql import BATCH_QUALITY_GATE_SQL

@pytest.mark.parametrize("tables", ["001", "_odd"])
def test_report_equals_sql(spark, request, tables):
    folder = request.getfixturevalue("sf001" if tables == "001" else "odd_dir")
    want = request.getfixturevalue(f"duck{tables}").execute(BATCH_QUALITY_GATE_SQL).fetchall()
    got = [tuple(r) for r in batch_quality_gate(spark, folder).collect()]
    assert sorted(got) == sorted(want)
