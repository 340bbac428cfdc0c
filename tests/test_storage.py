import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from pharmalake.plans.lake import Lake
from pharmalake.plans.model import (
    intermediate,
    landed_table,
    resolve_lineage,
    mart,
    staging,
)
from pharmalake.sources.constants import constant_rows
from pharmalake.storage.copies import replacing
from pharmalake.storage.csv_files import read_csv, write_csv
from pharmalake.storage.folders import exists
from pharmalake.storage.merged import MergedTable
from pharmalake.storage.scratch import materialize, get_scratch_root, temporary_tables
from tests.comparison import to_multiset, collect_multiset


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, lake):
    warehouse = lake.warehouse
    warehouse.replace("raw/numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "raw/numbers", spark.range(8).filter(assert_true(col("id") < 7).isNull())
        )
    assert ids(warehouse.read("raw/numbers")) == [0, 1]
    warehouse.replace(
        "raw/numbers", warehouse.read("raw/numbers").selectExpr("id + 10 AS id")
    )
    assert ids(warehouse.read("raw/numbers")) == [10, 11]


def test_appended_rows_are_retained_until_table_is_replaced(spark, lake):
    warehouse = lake.warehouse
    warehouse.append("raw/numbers", spark.range(1))
    warehouse.append("raw/numbers", spark.range(1, 2))
    assert ids(warehouse.read("raw/numbers")) == [0, 1]
    previous_paths = warehouse.paths("raw/numbers")
    assert warehouse.superseded() == []
    warehouse.replace("raw/numbers", spark.range(5, 6), run_id="2024.12")
    assert ids(warehouse.read("raw/numbers")) == [5]
    assert warehouse.superseded() == sorted(previous_paths)
    assert warehouse.last_run_id("raw/numbers") == "2024.12"


def test_current_row_counts_use_parquet_footers_and_preserve_session_config(
    spark, lake
):
    warehouse = lake.warehouse
    original_conf = spark.conf.getAll
    warehouse.replace("raw/numbers", spark.range(100))
    warehouse.replace("raw/numbers", spark.range(8).filter("id > 4"))
    warehouse.append("raw/numbers", spark.range(2))
    count_df = warehouse.row_counts("raw/numbers")["raw/numbers"]
    assert count_df.collect() == [(5,)]
    assert (
        "PushedAggregation: [COUNT(*)]"
        in count_df._jdf.queryExecution().executedPlan().toString()
    )
    assert spark.conf.getAll == original_conf


def test_run_id_must_be_valid_in_directory_name(lake):
    with pytest.raises(ValueError, match="run id"):
        lake.warehouse.next_path("raw/numbers", run_id="../2024-12-31T05:00")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "é",
        "\U0001f48a",
    ]
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in "ab")
        for _ in range(500)
    ]
    rows += [(None, None), ("a", "b")]
    df = constant_rows(spark, rows, "a string, b string")
    write_csv(df, f"{tmp_path}/copy")
    assert collect_multiset(
        read_csv(spark, f"{tmp_path}/copy", df.schema)
    ) == to_multiset(rows)


def test_scratch_root_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"


def test_resumed_run_builds_only_unfinished_tables(spark, lake):
    computed_models = []
    pending_errors = [RuntimeError("stopped")]
    numbers = landed_table("numbers", "Test input.", "id:bigint")

    @intermediate(numbers)
    def doubled(df):
        computed_models.append("doubled")
        return df.selectExpr("id * 2 AS id")

    @staging(doubled)
    def positive(df):
        return df.filter("id > 0")

    @mart(positive, doubled)
    def both(positive_df, doubled_df):
        computed_models.append("both")
        if pending_errors:
            raise pending_errors.pop()
        return positive_df.union(doubled_df)

    assert resolve_lineage(both) == [numbers, doubled, positive, both]
    spark.range(2).write.parquet(lake.landed_path(numbers))
    with pytest.raises(RuntimeError, match="stopped"):
        lake.store(both, doubled, run_id="week-1")
    assert not lake.is_stored(both)

    resumed_lake = Lake(spark, lake.data_dir, lake.warehouse.root).store(
        both, doubled, run_id="week-1"
    )
    assert ids(resumed_lake.get(both)) == [0, 2, 2]
    assert computed_models == ["doubled", "both", "both"]


def test_input_override_propagates_to_already_resolved_models(spark, lake):
    numbers = landed_table("numbers", "Test input.", "id:bigint")
    shifted = staging(numbers)(lambda df: df.selectExpr("id + 1 AS id"))
    assert ids(lake.use(numbers, spark.range(1)).get(shifted)) == [1]
    assert ids(lake.use(numbers, spark.range(5, 6)).get(shifted)) == [6]


def test_resumed_run_rebuilds_tables_with_reloaded_inputs(spark, lake):
    numbers = landed_table("numbers", "Test input.", "id:bigint")

    @intermediate(numbers)
    def copied(df):
        return df

    for row_count in (1, 2):
        reopened_lake = Lake(spark, warehouse_dir=lake.warehouse.root).load(
            {numbers: spark.range(row_count)}
        )
        assert ids(reopened_lake.store(copied, run_id="same").get(copied)) == list(
            range(row_count)
        )


def test_merged_table_appends_batches_and_compacts_periodically(spark, lake):
    table = MergedTable("current/ids", lambda df: df.distinct(), compact_every=2)
    path_counts = []
    for start in range(4):
        table.upsert(lake.warehouse, spark.range(start, start + 2))
        path_counts.append(len(lake.warehouse.paths(table.table)))
        assert ids(table.read(lake.warehouse)) == list(range(start + 2))
    assert path_counts == [1, 2, 1, 2]


def test_copy_is_replaced_only_after_successful_write(spark, tmp_path):
    def write(df) -> None:
        with replacing(spark, f"{tmp_path}/copy") as new_path:
            df.write.parquet(new_path)

    write(spark.range(1))
    with pytest.raises(PySparkException):
        write(spark.range(8).filter(assert_true(col("id") < 7).isNull()))
    assert ids(spark.read.parquet(f"{tmp_path}/copy")) == [0]
    write(spark.range(5, 6))
    assert ids(spark.read.parquet(f"{tmp_path}/copy")) == [5]


def test_cleanup_removes_only_temporary_tables(spark):
    with temporary_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(2))
        result_df = materialize(temp_df)
    assert not exists(spark, temp_df.inputFiles()[0]) and ids(result_df) == [0, 1]
