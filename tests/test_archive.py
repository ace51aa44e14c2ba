"""Reading a ZIP archive in parallel gives the members in archive order."""

from __future__ import annotations

import datetime
import os
import tempfile
import zipfile


from scorebook.plans.load import load_archive
from scorebook.sources.archive import read_zip_archive
from scorebook.sources.warehouse import Warehouse
from scorebook.session import new_scratch_dir
from tests import brute


def _zip_from_table(folder: str) -> tuple[str, list[dict]]:
    """Write the members of a stored archive table to a new ZIP, in order."""
    members = brute.members(folder)
    path = os.path.join(tempfile.mkdtemp(prefix="zip-"), "matches.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for m in members:
            info = zipfile.ZipInfo(m["member_name"], date_time=(2024, 5, 6, 7, 8, 10))
            zf.writestr(info, m["content"])
    return path, members


def test_zip_members_round_trip_in_order(spark, sf01):
    path, members = _zip_from_table(sf01)
    df = read_zip_archive(spark, path, members_per_task=5)
    assert df.rdd.getNumPartitions() > 1
    rows = sorted(df.collect(), key=lambda r: r.member_ordinal)
    assert [r.member_ordinal for r in rows] == list(range(len(members)))
    assert [r.member_name for r in rows] == [m["member_name"] for m in members]
    assert [bytes(r.content) for r in rows] == [m["content"] for m in members]
    assert {r.modified_at.replace(tzinfo=None) for r in rows} == {datetime.datetime(2024, 5, 6, 7, 8, 10)}


def test_load_from_zip_equals_load_from_table(spark, sf01):
    path, members = _zip_from_table(sf01)
    # Ordinals in the ZIP are positions; map them back to the table's.
    ordinals = [m["member_ordinal"] for m in members]
    wh = Warehouse(spark, new_scratch_dir(spark, "zip-load"))
    wh.import_tables(sf01)
    report = load_archive(spark, read_zip_archive(spark, path), wh, on_error="skip")
    got = sorted((ordinals[r.member_ordinal], r.file_number, r.status)
                 for r in report.member_statuses().collect())
    expected = sorted(brute.simulate_load(sf01, stop=False)["statuses"])
    assert got == expected
