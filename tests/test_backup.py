"""Tests for backups, restores and database copies."""

import pytest
from pyspark.sql import DataFrameWriter

from starline.plans.backup import changes, drill, recovery, restore
from starline.plans.maintenance.deletes import delete_parents
from starline.plans.reporting.quarters import hires_by_quarter
from starline.schema import HIRES, JOBS
from starline.sources import scratch
from starline.sources.avro import AVRO, BackupFolder
from starline.sources.jdbc import Database, embedded_database_url, create_table_sql
from tests.support import company
from tests.support.company import JUNE, contents
from tests.support.data import Dataset, assert_same_rows, make_df, tuples


@pytest.fixture
def backups(spark, tmp_path):
    return BackupFolder(spark, tmp_path / "backups")


def statuses(results):
    return [result.status for result in results]


def test_restore_reads_the_backup_once(spark, warehouse, backups, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    modified_df = make_df(
        spark, HIRES.name, [(1, "Renamed", JUNE, 2, 2), *company.HIRES[1:]]
    )
    backup_tables = {HIRES.name: modified_df.mapInArrow(count_rows, modified_df.schema)}
    monkeypatch.setattr(backups, "read", lambda version: backup_tables)
    assert restore.restore(warehouse, backups, [HIRES.name])[0].changed_rows == 1
    assert rows_read.value == len(company.HIRES)


@pytest.mark.parametrize("second_id, status", [(4, "restored"), (3, "aborted")])
def test_restore_from_standalone_file_with_32_bit_ids(
    spark, warehouse, backups, second_id, status
):
    jobs_df = spark.sql(
        f"SELECT * FROM VALUES (3, 'Pilot'), ({second_id}, 'Cook') AS t (id, job)"
    )
    jobs_df.write.format(AVRO).save(backups.folder / "jobs_backup.avro")
    assert statuses(restore.restore(warehouse, backups, ["jobs"])) == [status]


def test_recovery_is_idempotent(spark, warehouse):
    backup = warehouse.snapshot()
    delete_parents(warehouse, make_df(spark, "dimension_deletes", [(2, None)]))
    recovered = tuples(recovery.recover_departments(warehouse, backup))
    assert sorted(row.id for row in recovered) == [4, 5]
    assert recovery.recover_departments(warehouse, backup).isEmpty()
    assert contents(warehouse.snapshot()) == company.TABLES


def test_drill_fails_if_the_tables_cannot_be_rebuilt(spark, tmp_path):
    data = Dataset.write(tmp_path, **company.TABLES | {"jobs": company.JOBS[:1]})
    with pytest.raises(drill.DrillFailed):
        drill.backup_restore_drill(spark, data.path)


def test_incremental_backup_restores_a_lost_table(spark, datasets, tmp_path):
    data = datasets("awkward-1")
    for _ in range(2):
        changes.incremental_backup(spark, data.path, f"{tmp_path}/increment")
    backup_only = Dataset.write(
        tmp_path, hired_employees_backup=data["hired_employees_backup"]
    )
    restored_df = changes.restore_from_increment(
        spark, backup_only.path, f"{tmp_path}/increment"
    )
    assert_same_rows(tuples(restored_df), data[HIRES.name])


def test_ddl_declares_unique_names_and_cascading_foreign_keys():
    assert create_table_sql(JOBS) == (
        'CREATE TABLE jobs ("id" BIGINT NOT NULL, "job" VARCHAR(255) NOT NULL, '
        'PRIMARY KEY ("id"), UNIQUE ("job"))'
    )
    assert create_table_sql(HIRES).endswith(
        'FOREIGN KEY ("department_id") REFERENCES departments ("id") ON DELETE CASCADE, '
        'FOREIGN KEY ("job_id") REFERENCES jobs ("id") ON DELETE CASCADE)'
    )


@pytest.fixture
def database(spark):
    return Database(spark, embedded_database_url(spark), connections=4)


def test_jdbc_write_retried_after_commit_creates_no_duplicates(
    spark, database, monkeypatch
):
    write = DataFrameWriter.jdbc
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *args: (write(*args), write(*args))
    )
    database.create_table(HIRES)
    database.append(HIRES, make_df(spark, HIRES.name, company.HIRES))
    assert sorted(tuples(database[HIRES.name])) == company.HIRES


def test_jdbc_read_partitions_are_balanced_despite_outlier_ids(spark, database):
    ids = [-(2**63), *range(20_000), 2**63 - 1]
    database.create_table(HIRES)
    database.append(
        HIRES, make_df(spark, HIRES.name, [(id_, "", JUNE, 1, 1) for id_ in ids])
    )
    df = database[HIRES.name].selectExpr("id", "spark_partition_id() AS part")
    assert sorted(row.id for row in tuples(df)) == ids
    assert max(size for _, size in tuples(df.groupBy("part").count())) <= 0.375 * len(
        ids
    )
