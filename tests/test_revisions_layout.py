"""Revisions replace whole files; the year layout keeps every row and prunes."""

from __future__ import annotations

import glob
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from scorebook.plans import archive_jobs, layout, revisions
from scorebook.plans.load_jobs import seeded_warehouse
from scorebook.session import new_scratch_dir
from scorebook.sources.tables import archive, deliveries, matches


def test_revisions_replace_ledger_match_and_deliveries(spark, sf1):
    pending = archive_jobs.pending_revisions(spark, sf1).collect()
    files = {r.file_number for r in pending}
    assert files, "the archive holds newer revisions of stored files"
    wh = seeded_warehouse(spark, sf1)
    before = {t: wh.read(t).count() for t in ("file_processed", "match_outcome", "innings")}
    commit = revisions.apply_revisions(spark, archive(spark, sf1), wh)
    ledger = wh.read("file_processed")
    assert ledger.count() == before["file_processed"]
    stored = {r.file_number: r.revision for r in ledger.where(F.col("file_number").isin(files)).collect()}
    newest = {}
    for r in pending:
        newest[r.file_number] = max(newest.get(r.file_number, 0), r.new_revision)
    assert stored == newest
    m = wh.read("match_outcome")
    assert m.count() == before["match_outcome"]
    assert m.where(F.col("file_number").isin(files)).where(F.col("updt_cnt") >= 1).count() == len(files)
    # The newest revision wins; equal revisions go to the later member.
    chosen = {}
    for r in sorted(pending, key=lambda r: (r.new_revision, r.member_ordinal)):
        chosen[r.file_number] = r.member_ordinal
    extracted = archive_jobs.extract_match_outcomes(spark, sf1).where(
        F.col("member_ordinal").isin(list(chosen.values()))).drop("member_ordinal")
    stored_rows = m.where(F.col("file_number").isin(files)).select(*extracted.columns)
    assert sorted(map(tuple, stored_rows.collect()), key=repr) == sorted(map(tuple, extracted.collect()), key=repr)
    # Deliveries of revised files come only from the revision load, all of them.
    revised_rows = wh.read("innings", with_load_id=True).where(F.col("file_number").isin(files))
    assert [r[0] for r in revised_rows.select("load_id").distinct().collect()] == [commit["load_id"]]
    flat = archive_jobs.flatten_deliveries(spark, sf1).where(
        F.col("member_ordinal").isin(list(chosen.values())))
    assert revised_rows.count() == flat.count()
    # Running again changes nothing.
    assert revisions.apply_revisions(spark, archive(spark, sf1), wh) is None


def test_year_layout_counts_and_sorted_files(spark, sf01):
    out = new_scratch_dir(spark, "by-year-files")
    counts = layout.partition_by_year(spark, matches(spark, sf01), deliveries(spark, sf01), out)
    year_of = {r.file_number: r.match_date and r.match_date.year for r in matches(spark, sf01).collect()}
    expected = Counter(("match_outcome", year) for year in year_of.values())
    expected.update(("innings", year_of.get(r.file_number)) for r in deliveries(spark, sf01).select("file_number").collect())
    assert {(r.table_name, r.match_year): r.row_count for r in counts.collect()} == expected
    files = glob.glob(f"{out.removeprefix('file://')}/innings/*/*.parquet")
    assert files
    for path in files:
        numbers = pq.ParquetFile(path).read(["file_number"]).column(0).to_pylist()
        assert numbers == sorted(numbers)


def test_single_year_report_on_year_layout(spark, sf01):
    from scorebook.operators import batting
    out = new_scratch_dir(spark, "by-year-report")
    layout.partition_by_year(spark, matches(spark, sf01), deliveries(spark, sf01), out)
    m, d = layout.year_tables(spark, out, 2019)
    on_layout = batting.top_strike_rate_batters(m, d, 2019)
    flat = batting.top_strike_rate_batters(matches(spark, sf01), deliveries(spark, sf01), 2019)
    # Rows tied on gender and percentile may come in either order.
    assert sorted(map(tuple, on_layout.collect()), key=repr) == sorted(map(tuple, flat.collect()), key=repr)
    plan = on_layout._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan" in line and "batter_runs" in line)
    assert "PartitionFilters: [isnotnull(match_year" in scan and "= 2019" in scan
