"""Schema contracts, row checks and the load sequences of the batch tables."""

import pytest
from pyspark.sql import functions as F

from stratalake.operators.quality import (
    SchemaContractError,
    check_columns,
    check_types,
    count_invalid_rows,
    rule_failure_counts,
)
from stratalake.plans.trips import SILVER_SCHEMA, silver_rules
from stratalake.sinks.tables import load_batches, overwrite_table, register_table


def silver_like(spark):
    return spark.createDataFrame([], SILVER_SCHEMA)


def test_missing_columns_named(spark):
    df = silver_like(spark).drop("trip_id", "tip_amount")
    with pytest.raises(SchemaContractError) as err:
        check_columns(df, SILVER_SCHEMA)
    assert "trip_id" in str(err.value) and "tip_amount" in str(err.value)


def test_extra_and_reordered_columns_pass(spark):
    df = silver_like(spark)
    df = df.select(*reversed(df.columns)).withColumn("extra", F.lit(1))
    check_columns(df, SILVER_SCHEMA)
    check_types(df, SILVER_SCHEMA)


def test_bigint_vendor_is_a_type_error(spark):
    df = silver_like(spark).withColumn("vendor_id", F.col("vendor_id").cast("bigint"))
    with pytest.raises(TypeError):
        check_types(df, SILVER_SCHEMA)


def test_null_in_ruled_column_counts_invalid_and_trip_id_has_no_rule(spark):
    row = (2, None, 74, 75, 1, 1, 2.5, 13.5, 12.0, None, 2024, 1, 7, 8, 5, 1, None, 12.5)
    df = spark.createDataFrame([row], SILVER_SCHEMA)
    (r,) = count_invalid_rows(df, silver_rules()).collect()
    assert (r.total_rows, r.invalid_rows) == (1, 1)
    fails = {x.rule: x.failed_rows for x in rule_failure_counts(df, silver_rules(), []).collect()}
    assert fails["tip_amount"] == 1 and sum(fails.values()) == 1


def fact_rows(spark, batch, n, extra=None):
    rows = [(i, batch[0], batch[1]) for i in range(n)]
    df = spark.createDataFrame(rows, "v int, batch_year int, batch_month int")
    return df if extra is None else df.withColumn(*extra)


def test_replace_append_and_reload(spark, scratch_dir):
    path, table = f"{scratch_dir}/fact", "gold_test.fact_a"
    load_batches(spark, fact_rows(spark, (2024, 1), 3), table, path, [(2024, 1)])
    load_batches(spark, fact_rows(spark, (2024, 2), 2), table, path, [(2024, 2)])
    load_batches(spark, fact_rows(spark, (2024, 1), 3), table, path, [(2024, 1)])
    assert spark.table(table).count() == 5
    load_batches(spark, fact_rows(spark, (2024, 1), 3), table, path, [(2024, 1)], mode="append")
    assert spark.table(table).where("batch_month = 1").count() == 6
    load_batches(spark, fact_rows(spark, (2024, 1), 0), table, path, [(2024, 1)])
    assert spark.table(table).where("batch_month = 1").count() == 0
    assert spark.table(table).count() == 2


def test_new_column_reads_null_and_conflict_fails(spark, scratch_dir):
    path, table = f"{scratch_dir}/fact", "gold_test.fact_b"
    load_batches(spark, fact_rows(spark, (2024, 1), 2), table, path, [(2024, 1)])
    load_batches(spark, fact_rows(spark, (2024, 2), 2, ("fee", F.lit(0.75))), table, path, [(2024, 2)])
    got = {(r.batch_month, r.fee) for r in spark.table(table).collect()}
    assert got == {(1, None), (2, 0.75)}
    with pytest.raises(TypeError):
        load_batches(spark, fact_rows(spark, (2024, 3), 2, ("fee", F.lit("x"))), table, path, [(2024, 3)])
    assert spark.table(table).count() == 4


def test_lost_catalog_entry_registers_existing_files(spark, scratch_dir):
    path, table = f"{scratch_dir}/fact", "gold_test.fact_c"
    load_batches(spark, fact_rows(spark, (2024, 1), 4), table, path, [(2024, 1)])
    spark.sql(f"DROP TABLE {table}")
    load_batches(spark, fact_rows(spark, (2024, 2), 1), table, path, [(2024, 2)])
    assert spark.table(table).count() == 5


def test_overwrite_table_keeps_schema(spark, scratch_dir):
    path, table = f"{scratch_dir}/dim", "gold_test.dim_a"
    overwrite_table(spark, spark.createDataFrame([(1, "a")], "k int, d string"), table, path)
    overwrite_table(spark, spark.createDataFrame([(2, "b"), (3, "c")], "k int, d string"), table, path)
    assert spark.table(table).count() == 2
    with pytest.raises(ValueError):
        overwrite_table(spark, spark.createDataFrame([(1, "a", 1)], "k int, d string, e int"), table, path)
    register_table(spark, table, path)
    assert spark.table(table).count() == 2


def test_batches_are_published_in_one_step(spark, scratch_dir):
    from stratalake.sinks.versions import create_versioned_table, publish_batches, stage_batches

    def rows(*values):
        return spark.createDataFrame([(v, 2024, m) for v, m in values], "v int, batch_year int, batch_month int")

    def seen():
        return sorted((r.v, r.batch_month) for r in spark.table("gold.versions_case").collect())

    january, both = [(2024, 1)], [(2024, 1), (2024, 2)]
    create_versioned_table(spark, "gold.versions_case", scratch_dir, rows((0, 0)))
    publish_batches(spark, "gold.versions_case", stage_batches(rows((1, 1), (2, 2)), scratch_dir, both), both)
    version = stage_batches(rows((7, 1), (8, 1)), scratch_dir, january)
    create_versioned_table(spark, "gold.versions_case", scratch_dir, rows((0, 0)))
    assert seen() == [(1, 1), (2, 2)]
    publish_batches(spark, "gold.versions_case", version, january)
    assert seen() == [(2, 2), (7, 1), (8, 1)]
    publish_batches(spark, "gold.versions_case", stage_batches(rows(), scratch_dir, january), january)
    assert seen() == [(2, 2)]
