"""Check that a journal reconstructs its full state from a bounded number of pages."""

from mealmill.session import create_small_df
from mealmill.sources import journal
from tests.support import collect_rows


def test_read_starts_at_latest_full_snapshot_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "FULL_PAGE_EVERY", 3)
    stage_journal = journal.Journal(spark, str(tmp_path), "stage int")
    expected = {}
    for stage, batch_ids in enumerate(["ab", "c", "a", "d", "b", "", "e"]):
        entries = dict.fromkeys(batch_ids, stage)
        stage_journal.record(
            create_small_df(spark, entries.items(), stage_journal.schema)
        )
        expected |= entries
        assert dict(collect_rows(stage_journal.latest())) == expected

    assert {file.split("/")[-2] for file in stage_journal.latest().inputFiles()} == {
        "page=6",
        "page=7",
    }
