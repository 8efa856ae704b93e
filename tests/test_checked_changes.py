"""Tests for applying the change feed with unique constraints on phone numbers and category names."""

from __future__ import annotations

from decimal import Decimal
from random import Random

from shopscout.plans.catalog_writes import catalog_writes_apply
from shopscout.sources.outputs import Outputs
from shopscout.sources.tables import read_table
from tests.compare import collect_as_dicts
from tests.tables import (
    NOON,
    make_category,
    make_change_event,
    make_seller,
    write_tables,
)

NULL_TIMESTAMPS = {"created_at": None, "updated_at": None}
DEFAULTS = {
    "seller": NULL_TIMESTAMPS | {"name": "", "remark_score": 0, "disabled_flag": 0},
    "category": NULL_TIMESTAMPS | {"name": "", "icon_url": "", "sort_weight": 0},
    "user": NULL_TIMESTAMPS
    | {"telphone": "", "password": "", "nick_name": "", "gender": 0, "age": None},
}
UNIQUE_COLUMNS = {"category": "name", "user": "telphone"}

# Raw cell strings and their expected parsed values, per column. All member details are synthetic.
TIMES = {str(NOON): NOON, "0000-00-00 00:00:00": None}
NUMBERS = {"1": 1, "27": 27, "many": None, None: None}
TEXTS = {" a ": "a", "b": "b", "": "", None: None}
CELL_CASES = dict.fromkeys(NULL_TIMESTAMPS, TIMES) | {
    **dict.fromkeys(["disabled_flag", "sort_weight", "gender", "age"], NUMBERS),
    **dict.fromkeys(["icon_url", "password", "nick_name"], TEXTS),
    "remark_score": {"4.5": Decimal("4.5"), "4.55": None},
    "name": TEXTS | {f"category {key}": f"category {key}" for key in range(8)},
    "telphone": {None: None} | {f"{key} ": str(key) for key in range(400)},
}


def replay_sequentially(initial_rows, writes):
    rows = {key: dict(row) for key, row in initial_rows.items()}
    rejected_seqs = set()
    for seq, table, event_type, key, cells in sorted(writes):
        updates = {
            name: CELL_CASES[name][text]
            for name, text in cells.items()
            if CELL_CASES[name][text] is not None
        }
        old_row = rows.get((table, key))
        if event_type == "DELETE":
            rows.pop((table, key), None)
        elif (old_row is None) == (event_type == "INSERT"):
            new_row, unique_col = (
                old_row or DEFAULTS[table]
            ) | updates, UNIQUE_COLUMNS.get(table)
            existing_values = [
                row[unique_col]
                for (name, _), row in rows.items()
                if name == table and unique_col
            ]
            if (
                unique_col
                and new_row[unique_col] in existing_values
                and (old_row is None or old_row[unique_col] != new_row[unique_col])
            ):
                rejected_seqs.add(seq)
            else:
                rows[table, key] = new_row
    return rows, rejected_seqs


def test_incremental_runs_match_sequential_replay(spark, tmp_path):
    rng, writes = Random(1), []
    tables = {
        "sellers": [make_seller(key) for key in range(20)],
        "categories": [make_category(key) for key in range(5)],
        "members": [
            DEFAULTS["user"] | {"id": key, "telphone": str(key % 140)}
            for key in range(150)
        ],
    }
    initial_rows = {
        (name, row["id"]): {column: row.get(column) for column in DEFAULTS[name]}
        for name, rows in zip(DEFAULTS, tables.values(), strict=True)
        for row in rows
    }
    for seq in rng.sample(range(9999), 900):
        table, id_count = rng.choice(
            [("seller", 40), ("category", 9), ("user", 250), ("user", 250)]
        )
        cells = {
            name: rng.choice(list(CELL_CASES[name]))
            for name in DEFAULTS[table]
            if rng.random() < 0.8
        }
        event_type = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        writes.append((seq, table, event_type, rng.randrange(id_count), cells))

    for count in (400, 900):
        log = [
            make_change_event(seq, table, event_type, {"id": key} | cells)
            for seq, table, event_type, key, cells in writes[:count]
        ]
        log += [
            log[0],
            make_change_event(10_000, "user", "DELETE", {"id": "x"}),
            make_change_event(10_001, "shop", "DELETE", {"id": 1}),
        ]
        data_dir = write_tables(tmp_path / str(count), row_changes=log, **tables)

        result = collect_as_dicts(
            catalog_writes_apply(spark, data_dir, tmp_path / "out")
        )

        expected, rejected_seqs = replay_sequentially(initial_rows, writes[:count])
        reject_tables = map(
            Outputs(spark, tmp_path / "out" / "rejected_changes").table,
            ("categories", "members"),
        )
        assert (
            {row.write_id for table in reject_tables for row in table.read().collect()}
            == rejected_seqs
            != set()
        )
        assert sorted((row["table_name"], row["id"]) for row in result) == sorted(
            expected
        )
        for row in result:
            key = row.pop("table_name"), row.pop("id")
            assert row == dict.fromkeys(row) | expected[key]
    member_ids = {
        row.id for row in read_table(spark, tmp_path / "out", "members").collect()
    }
    assert member_ids == {key for table, key in expected if table == "user"}
