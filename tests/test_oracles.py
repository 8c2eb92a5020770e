"""Each query with a SQL twin must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import SQL_DIR, assert_same, duck_result
from patentlens.plans import biblio, debate, evaluation, features, fields, selection

MODULES = [biblio, evaluation, fields, debate, selection, features]
KEYS = {
    "run_topk_round_metrics": ["run_id", "k_pct"],
    "run_topk_ceil_metrics": ["run_id", "t_pct"],
    "forward_citation_label": ["patent_id", "label_pct"],
    "field_membership": ["patent_id", "field"],
    "debate_confidence_stats": ["trace_id"],
    "narrowing_borda": ["variable"],
    "label_rate_by_threshold": ["label_pct"],
    "prediction_log_profile": ["experiment"],
    "threshold_sweep_delta": ["label_pct", "model", "config", "metric"],
}


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def key_of(name: str, columns: list[str]) -> list[str]:
    return KEYS.get(name) or [c for c in ("run_id", "patent_id", "trace_id") if c in columns][:1]


SQL_NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = query(name)(spark, root)
    expected = duck_result(root, (SQL_DIR / f"{name}.sql").read_text())
    assert_same(df, expected, key_of(name, df.columns))
