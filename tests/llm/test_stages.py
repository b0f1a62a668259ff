"""Test resuming a multi-stage pipeline and invalidating its saved outputs."""

import pytest

from ledgerspark.llm.stages import run_stages
from tests.support.frames import collect_rows


def even(spark, docs, data_dir):
    return docs.filter("id % 2 = 0")


def allowed(spark, docs, data_dir):
    return docs.join(spark.read.parquet(f"{data_dir}/banned.parquet"), "id", "anti")


def broken(spark, docs, data_dir):
    return docs.selectExpr("if(id = 8, raise_error('stopped'), id) as id")


STAGES = [("even", even), ("allowed", allowed)]


@pytest.fixture
def run(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/numbers.parquet")
    spark.range(3).write.parquet(f"{tmp_path}/banned.parquet")
    return lambda stages: list(
        run_stages(
            spark, stages, str(tmp_path), ["numbers", "banned"], f"{tmp_path}/out"
        )
    )


def summarize_results(results):
    return [(result.rows, result.is_reused) for result in results]


def test_resume_after_write_failure_reruns_only_failed_stage(spark, run):
    with pytest.raises(Exception, match="stopped"):
        run([("even", even), ("allowed", broken)])
    resumed = run(STAGES)
    assert summarize_results(resumed) == [(5, True), (3, False)]
    assert sorted(collect_rows(spark.read.parquet(resumed[-1].path))) == [
        (4,),
        (6,),
        (8,),
    ]
    assert summarize_results(run(STAGES)) == [(5, True), (3, True)]


def test_changed_input_reruns_all_stages_and_preserves_previous_output(
    spark, run, tmp_path
):
    before = run(STAGES)
    spark.range(3, 10).write.mode("append").parquet(f"{tmp_path}/banned.parquet")
    after = run(STAGES)
    assert summarize_results(after) == [(5, False), (0, False)]
    assert [
        spark.read.parquet(results[-1].path).count() for results in (before, after)
    ] == [3, 0]


def test_changed_stage_list_reruns_all_stages(run):
    run(STAGES)
    assert summarize_results(run([("first", allowed), ("allowed", allowed)])) == [
        (7, False),
        (7, False),
    ]
