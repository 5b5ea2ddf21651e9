"""Check that recording a snapshot shuffles the history only once."""

from tests.shuffles import FORCE_SHUFFLE_CONF, rows_per_shuffle
from tests.support import AS_OF, DAY, make_input_df, participant, collect_rows
from vouchline.plans.history import get_history_table, record_snapshot
from vouchline.sources.stored import StoredTable


def test_each_snapshot_is_compared_with_history_in_one_shuffle(
    spark, configured, store, monkeypatch
):
    configured(FORCE_SHUFFLE_CONF)
    shuffle_counts = []
    original_write = StoredTable._write

    def count_shuffles_and_write(table, df, folder):
        shuffle_counts.append(len(rows_per_shuffle(df)))
        original_write(table, df, folder)

    monkeypatch.setattr(StoredTable, "_write", count_shuffles_and_write)
    for day, copies in enumerate([2, 1, 0, 1, 1]):
        record_snapshot(
            store,
            make_input_df(spark, "participants", [participant("ana")] * copies),
            AS_OF + day * DAY,
        )
    assert max(shuffle_counts) == 1
    assert collect_rows(
        get_history_table(store).read(), "valid_from", "valid_to", "copies"
    ) == [
        (AS_OF, AS_OF + DAY, 2),
        (AS_OF + DAY, AS_OF + 2 * DAY, 1),
        (AS_OF + 3 * DAY, None, 1),
    ]
