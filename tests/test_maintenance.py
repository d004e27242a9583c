"""Test that bulk operations are atomic and idempotent, and preserve logs and ID sequences."""

import re
from collections import Counter
from functools import partial
from unicodedata import normalize
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starline.operators.merge import split_by_ids
from starline.plans.ingest.apply import apply_requests
from starline.plans.maintenance import (
    appends,
    deletes,
    ids,
    layout,
    lookalikes,
    upserts,
)
from starline.plans.reporting.quarters import hires_by_quarter, quarter_report
from starline.schema import HIRES
from starline.sources.tables import open_tables
from starline.sources.warehouse import Draft, Warehouse
from starline.statements import load_statement
from tests.support import company, models
from tests.support.company import JUNE, contents, hire, request
from tests.support.data import (
    Dataset,
    assert_matches_sql,
    assert_result,
    assert_same_rows,
    make_df,
    tuples,
    utc,
)

STAGED = [
    (1, 1, 20, "Ivy" + " " * 300, JUNE, 1, 1),
    (2, 1, 21, None, JUNE, 1, 1),
    (3, 2, 22, "Jo", JUNE, 1, 1),
    (4, 2, 6, "Flo", utc("2020-05-05"), 3, 2),
    (5, 3, 22, "Kim", JUNE, 2, 2),
    (6, 4, 23, "x" * 256, JUNE, 9, 1),
    (7, 4, 24, "x" * 256, JUNE, 1, 1),
]


@pytest.fixture
def staged(spark):
    return make_df(spark, "staged_hires", STAGED)


def test_split_keeps_quarantined_rows_unchanged(spark, tmp_path):
    data = Dataset.write(tmp_path, **company.TABLES, staged_hires=STAGED)
    appends.split_valid_rows(spark, data.path, tmp_path / "out")
    quarantine_df = Warehouse(spark, tmp_path / "out").snapshot()[
        appends.QUARANTINED_HIRES
    ]
    assert sorted(tuples(quarantine_df)) == [
        (*STAGED[1], "missing_value"),
        (*STAGED[5], "unknown_reference"),
        (*STAGED[6], "too_long"),
    ]


def test_rerun_appends_batches_exactly_once(warehouse, staged, stopped):
    with stopped():
        appends.append_batches(warehouse, staged)
    appends.append_batches(warehouse, staged.filter("batch_id < 3"))
    after = appends.append_batches(warehouse, staged)
    assert contents(after)[HIRES.name] == [
        *company.HIRES,
        (20, "Ivy".ljust(255), JUNE, 1, 1),
    ]
    assert after[appends.BATCH_LOG].count() == 4
    assert sorted(
        (row.row_no, row.reason) for row in tuples(after[appends.BATCH_REJECTS])
    ) == [
        (2, "missing_value"),
        (4, "stored_id"),
        (5, "repeated_id"),
        (6, "unknown_reference"),
        (7, "too_long"),
    ]


def test_merge_is_atomic_and_idempotent(warehouse, staged, stopped):
    with stopped():
        upserts.merge_staged(warehouse, staged)
    assert contents(warehouse.snapshot()) == company.TABLES

    first_run = upserts.merge_staged(warehouse, staged)
    second_run = upserts.merge_staged(warehouse, staged)
    assert contents(first_run) == contents(second_run)
    outcomes = Counter(
        row.outcome for row in tuples(upserts.merge_outcomes(second_run))
    )
    assert outcomes == {"kept": 7, "unchanged": 3}
    assert second_run[appends.QUARANTINED_HIRES].count() == 3
    assert second_run.next_id(HIRES) == 23


def test_refresh_is_idempotent_and_includes_writes_from_other_jobs(
    spark, warehouse, staged
):
    first_report = tuples(upserts.merge_and_refresh(warehouse, staged))
    assert ("Support", "Manager") not in [row[:2] for row in first_report]
    assert {row[:2] for row in first_report if row.changed} == {
        ("Sales", "Analyst"),
        ("Legal", "Manager"),
    }

    second_report = tuples(upserts.merge_and_refresh(warehouse, staged))
    assert_same_rows(second_report, [(*row[:-1], False) for row in first_report])

    apply_requests(
        warehouse, make_df(spark, "insert_requests", [request(1, HIRES.name, hire())])
    )
    latest_df = upserts.merge_and_refresh(warehouse, staged).drop("changed")
    assert_same_rows(tuples(latest_df), tuples(quarter_report(warehouse.snapshot())))


def test_cascade_is_atomic_and_deleted_ids_are_not_reused(spark, warehouse, stopped):
    deletes_df = make_df(spark, "dimension_deletes", [(4, None)])
    with stopped():
        deletes.delete_parents(warehouse, deletes_df)
    assert contents(warehouse.snapshot()) == company.TABLES

    deletes.delete_parents(warehouse, deletes_df)
    log = [
        request(1, "departments", {"department": "Training"}),
        request(2, HIRES.name, hire()),
    ]
    after = contents(apply_requests(warehouse, make_df(spark, "insert_requests", log)))
    assert [row.id for row in after["departments"]] == [1, 2, 3, 5]
    assert [row.id for row in after[HIRES.name]] == [1, 2, 3, 4, 5, 6, 7, 9]


@pytest.mark.parametrize("query", [deletes.cascade_delete, deletes.cascade_impact])
def test_deleting_unknown_id_does_not_cascade_to_orphaned_hires(spark, tmp_path, query):
    tables = company.TABLES | {"departments": company.DEPARTMENTS[1:]}
    data = Dataset.write(tmp_path, **tables, dimension_deletes=[(1, 2)])
    assert_matches_sql(query(spark, data.path), data, query)


def test_subsequent_loads_resume_from_stored_id_sequences(spark, warehouse, tmp_path):
    legacy_data = Dataset.write(
        tmp_path / "old", jobs=[(70, "Pilot")], departments=[(1, "Sales")]
    )
    ids.init_id_sequences(spark, legacy_data.path, warehouse.root)
    log = [
        request(1, "jobs", {"job": "Cook"}),
        request(2, "departments", {"department": "Design"}),
    ]
    after = contents(apply_requests(warehouse, make_df(spark, "insert_requests", log)))
    assert (after["jobs"][-1], after["departments"][-1]) == (
        (71, "Cook"),
        (5, "Design"),
    )


def hire_files(tables):
    return set(tables[HIRES.name].inputFiles())


def test_update_moves_hire_across_years_and_rewrites_only_affected_partitions(
    warehouse, staged
):
    before = warehouse.snapshot()
    after = upserts.merge_staged(warehouse, staged)
    hires_2020_df = layout.find_hires(after, period=("2020-01-01", "2021-01-01"))
    assert sorted(row.name for row in tuples(hires_2020_df)) == ["Flo", "Hal"]
    assert all(
        "hire_year=2021" in file for file in hire_files(before) - hire_files(after)
    )


def test_merge_shuffles_changes_instead_of_full_table(
    spark, warehouse, staged, as_on_a_cluster, shuffled_rows
):
    existing_rows = [
        (n, f"Hire {n}", JUNE, 1 + n % 4, 1 + n % 3 % 2) for n in range(21, 5021)
    ]
    warehouse.publish(
        HIRES.name,
        make_df(spark, HIRES.name, existing_rows).selectExpr("*", "7 AS batch_id"),
    )
    assert 0 < shuffled_rows(lambda: upserts.merge_staged(warehouse, staged)) < 100

    after = warehouse.snapshot()
    assert 0 < shuffled_rows(lambda: tuples(upserts.merge_outcomes(after))) < 100
    expected = {row[0]: (*row, 7) for row in [*existing_rows, STAGED[4][2:]]}
    expected |= {
        6: (*STAGED[3][2:], None),
        20: (20, "Ivy".ljust(255), JUNE, 1, 1, None),
    }
    merged_df = after.with_provenance(HIRES.name).select(*HIRES.columns, "batch_id")
    assert_same_rows(tuples(merged_df), expected.values())
    for file in hire_files(after):
        keys = tuples(
            pq.ParquetFile(urlparse(file).path).read(["department_id", "job_id"])
        )
        assert keys == sorted(keys)


def test_merge_scans_hires_once_to_match_and_once_to_rewrite(
    spark, warehouse, staged, scanned_rows
):
    existing_rows = [(n, f"Hire {n}", JUNE, 1, 1) for n in range(5000)]
    warehouse.publish(HIRES.name, make_df(spark, HIRES.name, existing_rows))
    assert scanned_rows(lambda: upserts.merge_staged(warehouse, staged)) < 2.1 * len(
        existing_rows
    )


def test_merge_preserves_hires_on_bloom_filter_false_positives(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upserts, "split_by_ids", partial(split_by_ids, words=2))
    hires = {n: (n, "Stored", utc(f"{2019 + n % 3}-06-01"), 1, 1) for n in range(600)}
    warehouse.publish(HIRES.name, make_df(spark, HIRES.name, hires.values()))
    newer = {n: (n, "Newer", JUNE, 2, 2) for n in range(0, 900, 18)}
    older = {n: (n, "Older", JUNE, 3, 1) for n in range(0, 900, 12)}
    for row_offset, updates in ((1000, newer), (0, older)):
        rows = [(row_offset + n, 1, *row) for n, row in updates.items()]
        after = upserts.merge_staged(warehouse, make_df(spark, "staged_hires", rows))
    assert_same_rows(tuples(after[HIRES.name]), (hires | older | newer).values())
    assert after.with_provenance(HIRES.name).columns == [*HIRES.columns, "hire_year"]


def test_merge_handles_null_ids_duplicates_and_empty_input(spark, warehouse):
    unmatched_rows = [(None, "Ana", JUNE, 1, 1), *[(2, None, JUNE, 1, 1)] * 2]
    warehouse.publish(
        HIRES.name, make_df(spark, HIRES.name, [*unmatched_rows, (3, None, JUNE, 1, 1)])
    )
    valid_rows = [(3, "Cy", JUNE, 1, 1), (4, "Di", JUNE, 1, 1)]
    null_id_row = (3, 1, None, "Ed", JUNE, 1, 1)
    rows = [
        (1, 1, *valid_rows[0]),
        (1, 1, *valid_rows[0]),
        (2, 1, *valid_rows[1]),
        null_id_row,
    ]
    for batch in ([], rows, [], rows):
        after = upserts.merge_staged(warehouse, make_df(spark, "staged_hires", batch))
    assert_same_rows(tuples(after[HIRES.name]), [*unmatched_rows, *valid_rows])
    assert tuples(after[appends.QUARANTINED_HIRES]) == [(*null_id_row, "missing_value")]


def test_noop_changes_do_not_rewrite_hire_files(spark, warehouse):
    before = warehouse.snapshot()
    upserts.merge_staged(
        warehouse, make_df(spark, "staged_hires", [(1, 1, *company.HIRES[0])])
    )
    deletes.delete_parents(warehouse, make_df(spark, "dimension_deletes", [(99, 99)]))
    assert hire_files(lookalikes.merge_duplicate_dimensions(warehouse)) == hire_files(
        before
    )


def test_refresh_reads_only_existing_counts_and_merge_changes(
    warehouse, staged, monkeypatch
):
    input_files, original_replace = {}, Draft.replace

    def record_input_files(draft, name, df):
        input_files[name] = df.inputFiles()
        return original_replace(draft, name, df)

    monkeypatch.setattr(Draft, "replace", record_input_files)
    upserts.merge_and_refresh(warehouse, staged)
    tables_read = {file.split("/")[-3] for file in input_files["quarter_counts_2021"]}
    assert tables_read == {"quarter_counts_2021", upserts.HIRE_CHANGES}


def test_layout_sorts_within_files_and_prunes_year_partitions(
    spark, datasets, tmp_path
):
    data, target = datasets("sf0.001"), str(tmp_path)
    for _ in range(2):
        layout.table_layout(spark, data.path, target)
    files = list(tmp_path.glob("hired_employees/*/hire_year=*/part-*"))
    assert len({file.parent.name for file in files}) > 4
    for file in files:
        keys = tuples(pq.ParquetFile(file).read(["department_id", "job_id"]))
        assert keys == sorted(keys)
        if file.parent.name != "hire_year=2021":
            # Corrupt the file so the query fails unless this partition is pruned.
            file.write_text("not Parquet")
    hires_2021_df = layout.find_hires(
        open_tables(spark, target), period=("2021-01-01", "2022-01-01")
    )
    assert_same_rows(
        tuples(hires_2021_df),
        [r for r in data[HIRES.name] if r.hire_datetime.year == 2021],
    )
    assert tuples(hires_by_quarter(spark, target)) == tuples(
        hires_by_quarter(spark, data.path)
    )


def test_lookups_find_hires_by_their_merged_values(run, data):
    lookups = {
        "department": lambda row: row.department_id == 7,
        "job": lambda row: row.job_id == 641,
        "period": lambda row: utc("2020-10-01")
        <= row.hire_datetime
        < utc("2021-04-01"),
    }
    merged = tuples(data.sql(load_statement(upserts.upsert_hires)))
    assert_result(
        run(layout.lookup_hires),
        f"lookup string, {models.HIRE_SCHEMA}",
        [
            (name, *row[:5])
            for name, predicate in lookups.items()
            for row in merged
            if predicate(row)
        ],
    )


def test_dimension_deduplication_remaps_hires_to_smallest_id(run, data):
    canonical_ids, expected = {}, []
    for table in models.PARENT_OF.values():
        min_id_by_name = {}
        for id_, name in sorted(data[table]):
            normalized_name = re.sub(" +", " ", normalize("NFC", name).lower()).strip(
                " "
            )
            canonical_ids[table, id_] = min_id_by_name.setdefault(normalized_name, id_)
            if canonical_ids[table, id_] == id_:
                expected.append((table, id_, name, None, None, None, False))
    for row in data[HIRES.name]:
        parent_ids = tuple(
            canonical_ids[parent, getattr(row, key)]
            for key, parent in models.PARENT_OF.items()
        )
        expected.append((HIRES.name, *row[:3], *parent_ids, parent_ids != row[3:]))
    schema = f"table_name string, {models.HIRE_SCHEMA}, moved boolean"
    assert_result(run(lookalikes.merge_lookalike_dimensions), schema, expected)
