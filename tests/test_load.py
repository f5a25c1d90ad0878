from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from itemlake import schemas
from itemlake.jobs import browse, derive, load
from itemlake.operators import admission, lookups, terms
from itemlake.plans.ingest import append_items_strict
from itemlake.sources import dataset
from tests.builders import make_incoming_items, make_df, items, values


def compute_sequential_outcomes(rows, stored_ids):
    """Return each batch's expected outcome when (arrival_id, batch_id, id) rows are appended in batch order."""
    batches = defaultdict(list)
    existing_ids = set(stored_ids)
    outcomes = []
    for _, batch_id, item_id in set(rows):
        batches[batch_id].append(item_id)
    for batch_id, ids in sorted(batches.items()):
        violations = {
            "null_id": None in ids,
            "duplicate_in_batch": len(set(ids)) < len(ids),
            "already_stored": existing_ids & set(ids),
        }
        outcome = next(
            (reason for reason, violated in violations.items() if violated), "accepted"
        )
        written_ids = ids if outcome == "accepted" else []
        existing_ids.update(written_ids)
        outcomes.append((batch_id, outcome, len(ids), len(written_ids)))
    return outcomes


@pytest.mark.parametrize("name", ["sample", "odd", "empty"])
def test_strict_append_matches_sequential_batch_processing(spark, datasets, name):
    rows = values(
        dataset.load(spark, datasets[name], "incoming_items"),
        "arrival_id",
        "batch_id",
        "id",
    )
    stored_ids = values(dataset.load(spark, datasets[name], "forum_items"), "id")
    assert values(
        append_items_strict(spark, datasets[name])
    ) == compute_sequential_outcomes(rows, stored_ids)


@pytest.mark.parametrize("shape", ["chain", "many chains", "tangle", "one hot id"])
def test_conflicting_batches_are_resolved_in_order(spark, shape):
    rng = Random(3)
    make_item_ids = {
        "chain": lambda batch: [batch, batch + 1],
        "many chains": lambda batch: [batch, batch + 12],
        "tangle": lambda batch: rng.sample(range(400), 3),
        "one hot id": lambda batch: [-1, batch],
    }[shape]
    incoming_df = make_incoming_items(
        spark,
        *(
            {"batch_id": batch, "id": item_id}
            for batch in range(300)
            for item_id in make_item_ids(batch)
        )
    )
    expected = compute_sequential_outcomes(
        values(incoming_df, "arrival_id", "batch_id", "id"), [0]
    )
    assert (
        values(admission.validate_batches(incoming_df, items(spark, {"id": 0})))
        == expected
    )


def test_large_conflict_group_is_resolved_in_bounded_ranges(spark, monkeypatch):
    # A single conflict chain in which some ids reappear two ranges later.
    batch_item_pairs = [
        (batch, item_id)
        for batch in range(90)
        for item_id in (batch, batch + 1, -1 - batch % 75)
    ]
    incoming_df = make_incoming_items(
        spark,
        *(
            {"batch_id": batch * 10**4, "id": item_id}
            for batch, item_id in batch_item_pairs
        )
    )
    group_sizes = []
    original_map_in_arrow = type(incoming_df).mapInArrow

    def spy_map_in_arrow(batches_df, *args):
        group_sizes.extend(
            values(
                batches_df.groupBy("group").agg(F.sum(F.size("ids")).alias("n")), "n"
            )
        )
        return original_map_in_arrow(batches_df, *args)

    monkeypatch.setattr(type(incoming_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(admission, "CLAIMS_PER_RANGE", 75, raising=False)
    expected = compute_sequential_outcomes(
        values(incoming_df, "arrival_id", "batch_id", "id"), [0]
    )
    assert (
        values(admission.validate_batches(incoming_df, items(spark, {"id": 0})))
        == expected
    )
    assert max(group_sizes) < 75 + 3


def test_parallel_passes_continue_while_resolving_many_batches_in_large_group(
    spark, monkeypatch
):
    monkeypatch.setattr(admission, "CLAIMS_PER_RANGE", 1, raising=False)
    monkeypatch.setattr(
        admission,
        "_outrun_in_order",
        lambda claims_df: pytest.fail("left the parallel passes"),
    )
    incoming_df = make_incoming_items(
        spark,
        *(
            {"batch_id": batch, "id": batch + offset}
            for batch in range(1, 8)
            for offset in (0, 1)
        )
    )
    expected = compute_sequential_outcomes(
        values(incoming_df, "arrival_id", "batch_id", "id"), [0]
    )
    assert (
        values(admission.validate_batches(incoming_df, items(spark, {"id": 0})))
        == expected
    )


def test_rejected_batch_raises_and_only_accepted_batches_are_written(spark, lake):
    lake.items.append(items(spark, {"id": 1}))
    incoming_df = make_incoming_items(
        spark, {"id": 1}, {"id": 2, "score": 1}, {"id": 2, "score": 2, "batch_id": 2}
    )
    with pytest.raises(load.BatchesRejected) as exc_info:
        load.append_batches(lake, incoming_df.union(incoming_df))
    assert values(exc_info.value.outcomes) == [
        (1, "already_stored", 2, 0),
        (2, "accepted", 1, 1),
    ]
    assert values(lake.items.read(), "id", "score") == [(1, None), (2, 2)]


def test_insert_keeps_first_arrival_and_is_idempotent(spark, lake):
    incoming_df = make_incoming_items(
        spark, {"id": 3, "score": None}, {"id": 3, "score": 7}, {"id": None}
    )
    assert values(load.append_new_items(lake, incoming_df), "id", "score") == [
        (3, None)
    ]
    assert load.append_new_items(lake, incoming_df).count() == 0


def test_upsert_is_crash_safe_and_idempotent(spark, lake, crash_once):
    lake.items.append(items(spark, {"id": 1, "score": 1}, {"id": 2}, {"id": 3}))
    incoming_df = make_incoming_items(
        spark, {"id": 1, "score": 5}, {"id": 1, "kids": []}, {"id": 2}, {"id": 4}
    )
    crash_once("items")
    with pytest.raises(OSError):
        load.refresh_items(lake, incoming_df)
    assert values(lake.items.read(), "id", "score") == [(1, 1), (2, None), (3, None)]

    assert values(load.refresh_items(lake, incoming_df)) == [
        (1, "updated"),
        (4, "inserted"),
    ]
    assert values(load.refresh_items(lake, incoming_df)) == []
    assert values(lake.items.read(), "id", "score") == [
        (item_id, None) for item_id in (1, 2, 3, 4)
    ]


def test_reloading_dump_does_not_duplicate_items_or_rejects(lake, tmp_path):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    # The malformed lines are synthetic test data.
    (dump_dir / "a.jsonl").write_text('{"id":1,"title":"b"}\n{"id":\n\n')
    (dump_dir / "b.jsonl").write_text(
        '{"id":1,"title":"a"}\r\n{"id":2}\n{"id":\n{"by":"ann"}'
    )
    first, second = (load.load_json_lines(lake, str(dump_dir)) for _ in range(2))
    assert values(first.added, "id", "title") == [(1, "a"), (2, None)]
    assert second.added.count() == 0
    assert values(second.rejects) == [
        ("", "empty"),
        ('{"by":"ann"}', "no_id"),
        ('{"id":', "corrupt"),
    ]


def test_merge_sql_rows_reports_inserted_rows_with_malformed_kids(spark, lake):
    lake.items.append(items(spark, {"id": 1, "kids": []}))
    sql_rows_df = make_df(
        spark,
        schemas.SQL_ITEM_SCHEMA,
        [{"id": 1, "kids": "["}, {"id": 2, "kids": "NaN"}, {"id": 3, "kids": "[5, 4]"}],
    )
    first, second = (load.merge_sql_rows(lake, sql_rows_df) for _ in range(2))
    assert values(first.rejects) == values(second.rejects) == [(2, "NaN")]
    assert values(lake.items.read(), "id", "kids") == [
        (1, None),
        (2, None),
        (3, [5, 4]),
    ]


def test_repair_kids_preserves_other_columns_and_is_idempotent(spark, lake):
    replies = [{"id": item_id, "parent": 1} for item_id in (5, 3, 2)]
    lake.items.append(
        items(
            spark,
            {"id": 1, "title": "t", "kids": [9, 3, None, 4, 3]},
            {"id": 4},
            *replies
        )
    )
    assert values(derive.repair_kids(lake)) == [(1, 2, 3)]
    assert values(lake.items.read_range(1, 1), "title", "kids") == [("t", [9, 3, 2, 5])]
    assert values(derive.repair_kids(lake)) == []


def test_vocabulary_updates_incrementally_until_items_are_rewritten(
    spark, lake, monkeypatch
):
    counted_ids = []
    original_count_tokens = terms.count_tokens
    monkeypatch.setattr(
        terms,
        "count_tokens",
        lambda df: counted_ids.extend(values(df, "id")) or original_count_tokens(df),
    )
    for item_id in (1, 2, 2):
        load.append_new_items(
            lake,
            make_incoming_items(spark, {"id": item_id, "time": 0, "text": "a b a"}),
        )
        vocabulary = derive.update_vocabulary(lake)
    assert counted_ids == [1, 2]
    assert values(vocabulary.read(), "token", "n_mentions", "n_items") == [
        ("a", 4, 2),
        ("b", 2, 2),
    ]

    load.refresh_items(lake, make_incoming_items(spark, {"id": 1, "deleted": True}))
    assert values(derive.update_vocabulary(lake).read(), "token", "n_mentions") == [
        ("a", 2),
        ("b", 1),
    ]


def test_pagination_advances_cursor_until_last_page(spark):
    items_df = items(spark, *({"id": item_id} for item_id in (9, -1, 2, 4)))
    cursor = None
    pages = []
    for _ in range(3):
        page = browse.get_next_page(items_df, cursor, size=2)
        cursor = page.next_cursor
        pages.append((values(page.items, "id"), cursor))
    assert pages == [([2, 4], 4), ([9], 9), ([], 9)]


def test_lookups_accept_python_collections_of_ids(spark):
    items_df = items(
        spark,
        {"id": 1, "kids": [2, 2, 9]},
        {"id": 2, "kids": []},
        {"id": 3, "parent": 1},
    )
    assert values(lookups.children_by_kids(items_df, [1]), "id") == [2]
    assert values(lookups.children_by_parent(items_df, {1}), "id") == [3]
    assert values(
        lookups.lookup_items(items_df, [2, 3], only_with_kids=True), "id"
    ) == [2]
