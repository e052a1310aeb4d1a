"""Differences between two hand-made runs of the text reports."""

from __future__ import annotations

from tillstat.plans.report_changes import compare_saved_reports
from tillstat.plans.reports import REPORT_FOLDERS


def written(folder, totals, daily):
    """A run with these store totals, each list a file, and these daily lines; the other reports are empty."""
    for report, name in REPORT_FOLDERS.items():
        per_store = report == "daily_target_sales_store_reports"
        path = folder / (f"{name}_root/a" if per_store else name)
        path.mkdir(parents=True)
        files = [daily] if per_store else totals if report == "store_total_sales_report" else [[]]
        for i, lines in enumerate(files):
            (path / f"part-{i}").write_text("".join(f"{line}\n" for line in lines), encoding="utf-8", newline="")
    return str(folder)


def test_only_changed_entries_are_listed(spark, tmp_path):
    saved = written(tmp_path / "saved", [["A\t1", "B\t2", "B\t2"], ["C\t3", "no tab"]], ["2003/01/01\t1\tA\t5", "gone\t1"])
    fresh = written(tmp_path / "fresh", [["no tab", "C\t3"], ["B\t2", "A\t10", "A\t1"]], ["2003/01/01\t1\tA\t6"])
    found = lambda a, b: sorted(tuple(r) for r in compare_saved_reports(spark, a, b).collect())
    daily, total = "daily_target_sales_store_reports", "store_total_sales_report"
    changes = [(daily, "2003/01/01\t1\tA", ["5"], ["6"]), (daily, "gone", ["1"], []), (total, "A", ["1"], ["1", "10"]), (total, "B", ["2", "2"], ["2"])]
    assert found(saved, fresh) == changes
    assert found(fresh, saved) == [(report, entry, new, old) for report, entry, old, new in changes]
    assert found(saved, saved) == []
