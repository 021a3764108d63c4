"""Test that SCD Type 2 history is the same regardless of how changes are batched."""

import random

import pytest

from martwright.functions.dates import END_OF_TIME
from martwright.operators.history import as_of
from martwright.plans.activity.tables import load_versioned_activity
from martwright.plans.customers.history import ACCOUNT_CHANGE_LOG, get_history_table
from martwright.sources.schemas import CUSTOMER_CHANGES_SCHEMA
from tests.support import at, to_multiset, list_data_files, frame


def make_change(seq, year, name, customer="C1"):
    return seq, customer, "U" if name else "D", at(f"{year}-01-01"), name, None, None


def replay_changes(changes):
    """Build the expected history by applying the changes sequentially."""
    latest = {
        (customer, ts): name
        for _, customer, _, ts, name, _, _ in sorted(changes, key=lambda row: row[0])
    }
    versions, current = [], {}
    for (customer, ts), name in sorted(latest.items()):
        if customer in current and current[customer][1] != name:
            current.pop(customer)[-1] = ts
        if name and customer not in current:
            current[customer] = [customer, name, None, None, ts, END_OF_TIME]
            versions.append(current[customer])
    return to_multiset(versions)


@pytest.fixture
def changes():
    rng = random.Random(5)
    return [
        make_change(
            seq,
            rng.randrange(2019, 2025),
            rng.choice(["Ann", "Bo", None]),
            f"C{rng.randrange(30)}",
        )
        for seq in range(240)
    ]


def test_merge_next_is_idempotent_and_handles_timestamp_ties_across_batches(
    spark, target, changes
):
    sorted_changes = sorted(changes, key=lambda row: (row[3], row[0]))
    history = get_history_table(spark, target)
    for batch in (
        sorted_changes[:70],
        sorted_changes[70:170],
        sorted_changes[70:170],
        sorted_changes[170:],
    ):
        ACCOUNT_CHANGE_LOG.merge_next(
            history, frame(spark, batch, CUSTOMER_CHANGES_SCHEMA)
        )
    assert to_multiset(history.read()) == replay_changes(changes)


def test_late_arriving_changes_split_merge_and_delete_versions(spark, target, changes):
    random.Random(6).shuffle(changes)
    history = get_history_table(spark, target)
    for start, end in ((0, 150), (140, 230), (230, 240)):
        batch_df = frame(spark, changes[start:end], CUSTOMER_CHANGES_SCHEMA)
        log_df = frame(spark, changes[:end], CUSTOMER_CHANGES_SCHEMA)
        ACCOUNT_CHANGE_LOG.merge_late(history, batch_df, log_df)
        assert to_multiset(history.read()) == replay_changes(changes[:end])


def test_merge_does_not_rewrite_old_closed_versions(spark, target):
    history = get_history_table(spark, target)
    ACCOUNT_CHANGE_LOG.merge_next(
        history,
        frame(
            spark,
            [make_change(1, 2020, "Ann"), make_change(2, 2021, "Bo")],
            CUSTOMER_CHANGES_SCHEMA,
        ),
    )
    [closed_version_file] = list_data_files(history.stored.read(["2021-01-01"]))
    ACCOUNT_CHANGE_LOG.merge_next(
        history, frame(spark, [make_change(3, 2024, None)], CUSTOMER_CHANGES_SCHEMA)
    )
    assert closed_version_file in list_data_files(history.fold().read())

    timestamps = [
        at("2019-12-31"),
        at("2020-01-01"),
        at("2021-01-01"),
        at("2024-01-01"),
    ]
    snapshots_df = as_of(history.read(), timestamps).select("as_of_ts", "name")
    assert to_multiset(snapshots_df) == to_multiset(
        [(timestamps[1], "Ann"), (timestamps[2], "Bo")]
    )


def test_keyless_reload_is_idempotent_and_rejects_backdating(spark, small_dir, target):
    first_load = to_multiset(
        load_versioned_activity(spark, small_dir, at("2024-05-31"), target)
    )
    assert (
        to_multiset(load_versioned_activity(spark, small_dir, at("2024-05-31"), target))
        == first_load
    )
    with pytest.raises(ValueError, match="later load"):
        load_versioned_activity(spark, small_dir, at("2024-05-30"), target)
