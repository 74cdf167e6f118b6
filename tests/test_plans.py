from types import SimpleNamespace

import pytest
from millrace.plans.lineage import IncrementalUnion, get_checkpoint_dir
from millrace.plans.shaping import repartition_small_scan
from millrace.session import local_shuffle_settings
from tests.support import assert_rows_equal


def get_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("master", "chosen", "expected"),
    [("local[3]", None, ["3"]), ("local[3]", "50", []), ("yarn", None, [])],
)
def test_shuffle_partitions_are_reduced_only_in_local_mode_when_unset(
    master, chosen, expected
):
    context = SimpleNamespace(master=master, defaultParallelism=3)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.shuffle.partitions": chosen}
    )
    assert list(local_shuffle_settings(session).values()) == expected


def test_incremental_union_keeps_plan_small(spark, capsys):
    union = IncrementalUnion()
    for i in range(70):
        union.add(spark.range(i, i + 1, numPartitions=1))
    assert_rows_equal(union.rows(), [(i,) for i in range(70)])
    assert get_plan(union.rows(), capsys).count(") Range") == 6


def test_scan_with_enough_partitions_is_not_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=parallelism).write.parquet(str(tmp_path / "wide"))
    scan_df = spark.read.parquet(str(tmp_path / "wide"))
    assert repartition_small_scan(scan_df) is scan_df
