"""Tests that merge actions are derived from the upsert's results, for any fact table size."""

from datetime import date

import pytest

from milkshed import skew
from milkshed.operators.sheets import SHEET_NAMES
from milkshed.plans import ingest
from milkshed.queries.defaults import SNAPSHOT_DATE
from milkshed.sources.stored_table import BUCKET_ROWS
from tests.builders import make_df
from tests.comparison import assert_same_rows

MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)


@pytest.mark.parametrize("is_large", [False, True])
def test_merge_labels_edge_case_rows_from_candidate_matches(
    spark, warehouse, monkeypatch, is_large
):
    # A saturated key filter yields false positives: rows that pass it but are not replaced.
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    unchanged = [
        (2, 1, MAY, None, "B", 7, None),
        (None, 1, MAY, 3.0, None, 7, None),
    ] * 2
    unchanged += [(1, None, MAY, 4.0, "A", 7, None), (1, 1, None, 5.0, "A", 7, None)]
    existing = unchanged + [(1, 1, MAY, 6.0, "A", 7, 1.0)] * 2
    old_files = set(
        warehouse.fact.append(make_df(spark, "monthly_intake", existing)).inputFiles()
    )
    sheet = {
        (4, 4): str(MAY),
        (4, 5): str(JUNE),
        (5, 2): "1",
        (5, 3): "A",
        (5, 5): "10",
    }
    cells = [
        (1, SNAPSHOT_DATE, SHEET_NAMES["volume"], *pos, text)
        for pos, text in sheet.items()
    ]
    lookup_df = make_df(spark, "area_lookup", [(7, 1, 1, "A", "A", "A")] * 2)

    spark.conf.set(BUCKET_ROWS[0], "200" if is_large else str(BUCKET_ROWS[1]))
    try:
        merged_df = ingest.merge_revisions(
            warehouse, make_df(spark, "sheet_cells", cells * 2), lookup_df
        )
    finally:
        spark.conf.unset(BUCKET_ROWS[0])

    upserted = [
        (1, 1, MAY, None, "A", 7, None, "replaced"),
        (1, 1, JUNE, 10.0, "A", 7, None, "inserted"),
    ]
    assert_same_rows(merged_df, upserted + [(*row, "kept") for row in unchanged])
    if is_large:
        replaced_files = old_files - set(warehouse.fact.read().inputFiles())
        assert replaced_files and replaced_files.isdisjoint(merged_df.inputFiles())
