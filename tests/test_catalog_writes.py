"""Tests for the ordering, persistence and idempotency of catalogue writes."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from shopscout.operators.writes import compute_final_rows
from shopscout.plans import forms, index, shop_writes
from shopscout.sources.outputs import Outputs, StoredTable
from shopscout.sources.schemas import SHOP_VALUES, TEXT
from shopscout.sources.tables import read_table
from shopscout.streaming.members import user_register_stream
from tests.compare import assert_same_rows, run_reference_query, collect_as_dicts
from tests.odd_tables import PASSWORDS, digest, random_write
from tests.tables import (
    NOON,
    make_category,
    make_seller,
    shop,
    read_input_rows,
    write_tables,
)


def replay_sequentially(shops, writes):
    shops_by_id = {row["id"]: dict(row) for row in shops}
    defaults = {
        name: "" if data_type == TEXT else 0 for name, data_type in SHOP_VALUES.items()
    }
    trim_chars = "".join(map(chr, range(33)))
    for write in sorted(writes, key=lambda write: write["write_id"]):
        shop_id, op = write["shop_id"], write["op"]
        updates = {name: write[name] for name in SHOP_VALUES if write[name] is not None}
        if op == "delete":
            shops_by_id.pop(shop_id, None)
        if op == "upsert" and shop_id is not None:
            shops_by_id.setdefault(
                shop_id,
                {"id": shop_id, "created_at": write["submitted_at"], **defaults},
            )
        if shop_id in shops_by_id and (
            op in ("patch", "upsert")
            or (op == "replace" and len(updates) == len(SHOP_VALUES))
        ):
            for name, value in updates.items():
                shops_by_id[shop_id][name] = (
                    value.strip(trim_chars) if isinstance(value, str) else value
                )
            shops_by_id[shop_id]["updated_at"] = write["submitted_at"]
    return shops_by_id


@pytest.mark.parametrize("seed", [1, 2])
def test_mixed_write_log_matches_sequential_replay(spark, tmp_path, seed):
    rng = Random(seed)
    shops = [shop(key) for key in range(150)]
    write_ids = rng.sample(range(9999), 2000)
    writes = [
        random_write(rng, key) | {"shop_id": rng.randrange(300)} for key in write_ids
    ]

    result_df = shop_writes.shop_writes_apply(
        spark, write_tables(tmp_path, shops=shops, shop_writes=writes)
    )

    assert {
        row["id"]: row for row in collect_as_dicts(result_df)
    } == replay_sequentially(shops, writes)


def test_writes_apply_to_any_catalogue_table(spark, odd_dir):
    writes_df = spark.createDataFrame(
        [
            (1, NOON, "patch", 1, None, Decimal("1.5")),
            (2, NOON, "upsert", 50, " new ", None),
            (3, NOON, "delete", 2, None, None),
        ],
        "write_id bigint, submitted_at timestamp_ntz, op string, id bigint, name string, remark_score decimal(2,1)",
    )
    result_df = compute_final_rows(
        read_table(spark, odd_dir, "sellers"), writes_df
    ).drop("created_at", "updated_at")
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "seller 1", Decimal("1.5"), 0),
        (50, "new", 0, 0),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (forms.user_register, "members"),
        (forms.seller_create, "sellers"),
        (forms.category_create, "categories"),
        (shop_writes.shop_create, "shops"),
    ],
)
def test_create_jobs_are_idempotent_and_persist_rejected_forms(
    spark, odd_dir, tmp_path, job, table
):
    job(spark, odd_dir, tmp_path)
    outcomes = collect_as_dicts(job(spark, odd_dir, tmp_path))

    assert_same_rows(outcomes, run_reference_query(odd_dir, job.__name__))
    ids = [
        row["id"]
        for row in read_input_rows(odd_dir, table) + outcomes
        if row["id"] is not None
    ]
    assert sorted(
        row.id for row in read_table(spark, tmp_path, table).collect()
    ) == sorted(ids)
    reasons = [
        row.reason
        for row in Outputs(spark, tmp_path).table(f"rejected_{table}").read().collect()
    ]
    assert sorted(reasons) == sorted(
        row["status"] for row in outcomes if row["status"] != "created"
    )


def test_overlapping_batch_inserts_only_new_writes(spark, tmp_path):
    def write_import_batch(*write_ids):
        writes = [
            {
                "write_id": key,
                "submitted_at": NOON,
                "op": "import",
                "name": f"import {key}",
            }
            for key in write_ids
        ]
        return write_tables(
            tmp_path / str(write_ids), shops=[shop(10)], shop_writes=writes
        )

    shop_writes.shop_bulk_insert(spark, write_import_batch(5, 6), tmp_path / "out")
    result_df = shop_writes.shop_bulk_insert(
        spark, write_import_batch(1, 6, 7), tmp_path / "out"
    )

    names = [row.name for row in result_df.orderBy("id").collect()]
    assert names == ["shop 10", "import 5", "import 6", "import 1", "import 7"]


@pytest.mark.parametrize(
    "job",
    [
        shop_writes.shop_update_full,
        shop_writes.shop_update_selective,
        shop_writes.shop_upsert,
        shop_writes.shop_delete,
    ],
)
def test_edit_jobs_are_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, tmp_path)
    assert_same_rows(
        collect_as_dicts(job(spark, odd_dir, tmp_path)),
        run_reference_query(odd_dir, job.__name__),
    )


def write(write_id, op, shop_id=1, **values):
    return {
        "write_id": write_id,
        "submitted_at": NOON,
        "op": op,
        "shop_id": shop_id,
        **values,
    }


def test_processed_writes_are_not_reapplied_and_late_writes_apply_in_order(
    spark, tmp_path
):
    initial_log = [write(2, "patch", tags="too early"), write(4, "upsert", name="new")]
    extended_log = [*initial_log, write(5, "upsert", 2, name="unrelated")]
    runs = [
        (initial_log, {1: ("new", "")}),
        (initial_log, {1: ("new", "")}),
        (extended_log, {1: ("new", ""), 2: ("unrelated", "")}),
        (
            [write(1, "upsert", name="late")],
            {1: ("new", "too early"), 2: ("unrelated", "")},
        ),
    ]
    for i, (log, expected) in enumerate(runs):
        result_df = shop_writes.shop_writes_apply(
            spark, write_tables(tmp_path / str(i), shop_writes=log), tmp_path
        )
        assert {row.id: (row.name, row.tags) for row in result_df.collect()} == expected


def test_out_of_order_writes_match_sequential_replay_after_crash(
    spark, tmp_path, monkeypatch
):
    rng = Random(3)
    shops = [shop(key) for key in range(60)]
    writes = [
        random_write(rng, key) | {"shop_id": rng.randrange(120)}
        for key in rng.sample(range(9999), 900)
    ]

    def apply_writes(count):
        data_dir = write_tables(
            tmp_path / str(count), shops=shops, shop_writes=writes[:count]
        )
        return shop_writes.shop_writes_apply(spark, data_dir, tmp_path / "out")

    def simulate_crash(*_):
        raise InterruptedError

    apply_writes(300)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", simulate_crash)
        apply_writes(600)
    assert {
        row["id"]: row for row in collect_as_dicts(apply_writes(900))
    } == replay_sequentially(shops, writes)


def test_new_shop_with_reused_id_is_unaffected_by_earlier_edits(spark, tmp_path):
    log = [
        write(1, "delete", 2),
        write(2, "import", None, name="successor"),
        write(3, "patch", 2, tags="open"),
    ]
    jobs = (
        shop_writes.shop_delete,
        shop_writes.shop_bulk_insert,
        shop_writes.shop_writes_apply,
    )
    for count, job in enumerate(jobs, 1):
        data_dir = write_tables(
            tmp_path / str(count), shops=[shop(1), shop(2)], shop_writes=log[:count]
        )
        result_df = job(spark, data_dir, tmp_path)
    assert {row.id: (row.name, row.tags) for row in result_df.collect()} == {
        1: ("shop 1", ""),
        2: ("successor", "open"),
    }


def test_reindex_reports_catalogue_shops_regardless_of_indexed_documents(
    spark, tmp_path
):
    def write_inputs(name, shop_ids, *status_forms):
        posts = [
            {"post_id": i, "submitted_at": NOON, "form": form, "seller_id": 1}
            for i, form in enumerate(status_forms)
        ]
        parent_tables = {"sellers": [make_seller(1)], "categories": [make_category(1)]}
        return write_tables(
            tmp_path / name,
            shops=list(map(shop, shop_ids)),
            form_posts=posts,
            **parent_tables,
        )

    def run_reindex(data_dir):
        reported_ids = sorted(
            row.shop_id
            for row in index.seller_status_reindex(spark, data_dir, tmp_path).collect()
        )
        documents_df = index.get_document_table(Outputs(spark, tmp_path)).read()
        return reported_ids, {
            row.id: row.seller_disabled_flag for row in documents_df.collect()
        }

    index.index_documents_build(spark, write_inputs("earlier", [1, 3]), tmp_path)
    disabled_dir = write_inputs("off", [1, 2], "seller_down")
    assert (
        run_reindex(disabled_dir)
        == run_reindex(disabled_dir)
        == ([1, 2], {1: 1, 2: 1, 3: 0})
    )
    assert run_reindex(
        write_inputs("on again", [1, 2], "seller_down", "seller_up")
    ) == ([], {1: 0, 2: 0, 3: 0})


def test_status_changes_update_stored_sellers_and_documents(spark, odd_dir, tmp_path):
    disabled_flags = {
        row["id"]: row["disabled_flag"]
        for row in run_reference_query(odd_dir, "seller_status_change")
    }
    forms.seller_status_change(spark, odd_dir, tmp_path)
    index.seller_status_reindex(spark, odd_dir, tmp_path)
    outputs = Outputs(spark, tmp_path)

    assert {
        row.id: row.disabled_flag
        for row in read_table(spark, tmp_path, "sellers").collect()
    } == disabled_flags
    base_documents = run_reference_query(odd_dir, "index_documents_build")
    expected = [
        row | {"seller_disabled_flag": disabled_flags[row["seller_id"]]}
        for row in base_documents
    ]
    assert_same_rows(
        collect_as_dicts(index.get_document_table(outputs).read()), expected
    )
    assert {
        row.seller_id
        for row in outputs.table("rejected_status_orders").read().collect()
    } == {None, 99}


def test_delta_refresh_preserves_unaffected_documents(spark, sample_dir, tmp_path):
    document_table = index.get_document_table(Outputs(spark, tmp_path))
    documents_df = index.index_documents_build(spark, sample_dir)
    document_table.replace(
        documents_df.withColumn("price_per_man", documents_df.price_per_man + 1)
    )

    refreshed_ids = {
        row.id
        for row in index.index_delta_refresh(spark, sample_dir, tmp_path).collect()
    }

    expected = [
        row | {"price_per_man": row["price_per_man"] + (row["id"] not in refreshed_ids)}
        for row in collect_as_dicts(documents_df)
    ]
    assert 0 < len(refreshed_ids) < len(expected)
    assert_same_rows(collect_as_dicts(document_table.read()), expected)


@pytest.mark.parametrize("job", [forms.user_register, user_register_stream])
def test_outputs_contain_no_plaintext_passwords(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, tmp_path)

    rows = [
        row
        for path in Path(tmp_path).rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]
    written_values = {value for row in rows for value in row.values()}
    assert written_values >= set(map(digest, PASSWORDS))
    assert not written_values & set(PASSWORDS)
