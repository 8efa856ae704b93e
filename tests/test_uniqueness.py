"""Test unique constraint violations on highly contended values against a sequential replay of the writes."""

from __future__ import annotations

from random import Random

import pytest

from shopscout.operators.uniqueness import find_unique_violations
from shopscout.operators.writes import DELETE, INSERT, PATCH


def replay_sequentially(existing_rows, writes):
    names_by_key = dict(existing_rows)
    violation_ids = []
    for write_id, op, key, name in sorted(writes):
        new_name = "" if op == INSERT and name is None else name
        if op == DELETE:
            names_by_key.pop(key, None)
        elif new_name is not None and (key in names_by_key) == (op == PATCH):
            if names_by_key.get(key) != new_name and new_name in names_by_key.values():
                violation_ids.append(write_id)
            else:
                names_by_key[key] = new_name
    return violation_ids


def collect_violation_ids(spark, existing_rows, writes):
    existing_df = spark.createDataFrame(existing_rows, "id bigint, name string")
    writes_df = spark.createDataFrame(
        writes, "write_id bigint, op string, id bigint, name string"
    )
    return sorted(
        row.write_id
        for row in find_unique_violations(existing_df, writes_df, "name").collect()
    )


@pytest.fixture
def replayed(spark, monkeypatch):
    """Record the input row count of each mapInArrow call."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        row_counts.append(df.count())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return row_counts


def test_contended_values_are_resolved_with_minimal_replay(spark, replayed):
    existing_rows = [(-1, "a"), *((key, f"own {key}") for key in range(5000, 6000))]
    existing_rows += [(key, "shared") for key in range(6000, 7000)]
    changes = [(PATCH, -1, "")]
    for key in range(3000):
        changes.append((INSERT, key, None))
        changes += [(DELETE, key - 5, None)] if key % 10 == 9 else []
        changes += [(PATCH, -1, "shared"), (PATCH, -1, "b")] if key == 1500 else []
    changes += [(PATCH, key, "shared" if key % 2 else "") for key in range(5000, 6000)]
    writes = [(i * 100, *change) for i, change in enumerate(changes)]

    assert collect_violation_ids(spark, existing_rows, writes) == replay_sequentially(
        existing_rows, writes
    )
    assert sum(replayed) < 20


def test_violations_match_sequential_replay_when_contended_values_are_reassigned(spark):
    random, existing_rows, changes = Random(1), [], []
    for group in range(300):
        names = [f"{group} {i}" for i in range(3)]
        random_name_prob = random.choice([0, 0.03, 0.3])
        delete_weight = random.choice([0.2, 1, 3])
        for key in range(group * 100, group * 100 + random.randint(2, 30)):
            if random.random() < 0.4:
                existing_rows.append(
                    (
                        key,
                        random.choice(names) if random.random() < 0.2 else f"own {key}",
                    )
                )
            for op in random.choices(
                [INSERT, PATCH, DELETE], [2, 2, delete_weight], k=random.randint(0, 6)
            ):
                changes.append(
                    (
                        op,
                        key,
                        (
                            random.choice(names)
                            if random.random() < random_name_prob
                            else names[0]
                        ),
                    )
                )
    writes = [
        (write_id, *change)
        for write_id, change in zip(
            random.sample(range(1 << 30), len(changes)), changes, strict=True
        )
    ]

    assert (
        collect_violation_ids(spark, existing_rows, writes)
        == replay_sequentially(existing_rows, writes)
        != []
    )
