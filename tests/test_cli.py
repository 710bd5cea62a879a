"""The command-line entry lists every (spark, data_dir) query and rejects unknown names."""

from __future__ import annotations

import pytest

from concord.__main__ import available, main


def test_lists_queries(capsys):
    names = available()
    assert {"reconciliation_totals", "reconcile_all", "load_register_snapshot", "live_merge_preview"} <= set(names)
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "reconciliation_totals" in out and "Pairs, matches" in out


def test_unknown_query_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_query", "/nowhere"])


def test_sql_only_for_queries_that_take_it(tmp_path):
    sql = tmp_path / "q.sql"
    sql.write_text("SELECT 1")
    with pytest.raises(SystemExit):
        main(["reconciliation_totals", "/nowhere", "--sql", str(sql)])
