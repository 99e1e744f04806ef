"""Tests for month-end gauge snapshots with late-arriving, updated and deleted readings."""

from __future__ import annotations

from datetime import date

import pytest

from campusmeter.plans.storage import month_ends
from campusmeter.plans.storage.gauges import latest_state
from campusmeter.plans.storage.month_ends import MonthEndSnapshots
from campusmeter.settings import Settings
from campusmeter.sinks.folders import Folder
from campusmeter.sinks.store import Store
from tests.support import list_data_files, create_dataframe, collect_sorted_rows

MAY = Settings(history_start=date(2018, 1, 1)).on(date(2018, 5, 20))
READINGS = [
    (1, 1, "2017-06-01 00:00", 10, 1),
    (1, 1, "2018-02-01 00:00", 10, 2),
    (1, 1, "2018-04-30 23:59", 10, None),
    (2, 1, "2018-01-15 00:00", 20, 3),
    (2, 4, "2018-03-03 00:00", None, 4),
    (3, 1, "2018-02-10 00:00", 30, 5),
    (3, 1, "2018-05-02 00:00", 30, 6),
    (None, 1, "2018-03-03 00:00", 1, 1),
]


@pytest.fixture
def refresh(spark, store):
    return lambda rows, settings=MAY: MonthEndSnapshots(store, settings).refresh(
        create_dataframe(spark, "storage_readings", rows)
    )


def test_incremental_refresh_ranks_only_changed_months_and_matches_full_rebuild(
    spark, store, refresh, monkeypatch
):
    assert [month.month for month in refresh(READINGS)] == [1, 2, 3, 4]
    initial_files = list_data_files(store.table("storage_month_ends"))
    assert refresh([*READINGS[::-1], (3, 1, "2018-05-19 00:00", 30, 7)]) == []
    assert list_data_files(store.table("storage_month_ends")) == initial_files

    # February has one duplicated, one deleted and one late-arriving reading. May is now a complete month.
    updated_rows = [
        *READINGS[:5],
        *READINGS[6:],
        READINGS[1],
        (2, 1, "2018-02-28 00:00", 20, 8),
    ]
    readings_df = create_dataframe(spark, "storage_readings", updated_rows)
    june_settings = MAY.on(date(2018, 6, 1))
    ranked_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            month_ends,
            "latest_state",
            lambda *args: ranked_dfs.append(args[0]) or latest_state(*args),
        )
        assert [month.month for month in refresh(updated_rows, june_settings)] == [2, 5]
    assert [df.count() for df in ranked_dfs if not df.inputFiles()] == [4]
    incremental = MonthEndSnapshots(store, june_settings)
    rebuilt = MonthEndSnapshots(Store(spark), june_settings)
    rebuilt.refresh(readings_df)
    assert collect_sorted_rows(incremental.read()) == collect_sorted_rows(
        rebuilt.read()
    )
    march_df = incremental.read().filter("month_end = '2018-03-31'")
    assert collect_sorted_rows(march_df, "collection_id", "provisioned", "used") == [
        (1, 20, 4),
        (2, None, 4),
        (2, 20, 8),
    ]

    recent_df = incremental.readings_from(readings_df, date(2018, 4, 10))
    assert recent_df.count() == 5
    assert collect_sorted_rows(
        latest_state(recent_df, ["used", "unused"])
    ) == collect_sorted_rows(latest_state(readings_df, ["used", "unused"]))


def test_refresh_discards_snapshots_from_interrupted_run(store, refresh, monkeypatch):
    def fail_on_digest_publish(
        folder, name, text, original_publish=Folder.publish_text
    ):
        if folder.path.startswith(f"{store.root}/tables/storage_month_digests/"):
            raise InterruptedError
        original_publish(folder, name, text)

    refresh(READINGS)
    expected = collect_sorted_rows(store.read("storage_month_ends"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", fail_on_digest_publish)
        refresh([*READINGS, (9, 1, "2018-03-01 00:00", 1, 1)])
    refresh(READINGS)
    assert collect_sorted_rows(store.read("storage_month_ends")) == expected
