import pytest

from quotelake.llm.stages import run_stages
from tests.llm.corpus import documents


@pytest.fixture
def data_dir(spark, tmp_path):
    documents(spark, [(n, "text") for n in range(6)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def test_interrupted_run_resumes_from_failed_stage(spark, data_dir):
    work_dir = f"{data_dir}/work"
    failing_stage = make_filter_stage("assert_true(doc_id != 5, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            [("one", make_filter_stage("doc_id > 1")), ("two", failing_stage)],
            data_dir,
            work_dir,
        )

    stages = [("one", failing_stage), ("two", make_filter_stage("doc_id < 5"))]
    checkpoints = run_stages(spark, stages, data_dir, work_dir)
    assert [(checkpoint.stage, checkpoint.rows) for checkpoint in checkpoints] == [
        ("one", 4),
        ("two", 3),
    ]
    assert sorted(row.doc_id for row in checkpoints[-1].read(spark).collect()) == [
        2,
        3,
        4,
    ]
    assert run_stages(spark, stages, data_dir, work_dir) == checkpoints


def test_rejects_checkpoint_built_from_different_input(spark, data_dir):
    stages = [
        ("one", make_filter_stage("doc_id > 1")),
        ("two", make_filter_stage("false")),
    ]
    assert run_stages(spark, stages, data_dir, f"{data_dir}/work")[-1].rows == 0
    with pytest.raises(ValueError, match="holds two of"):
        run_stages(spark, stages[1:], data_dir, f"{data_dir}/work")


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_resume_fails_after_corpus_changes(spark, data_dir, mode):
    stages = [("one", make_filter_stage("doc_id > 1"))]
    run_stages(spark, stages, data_dir, f"{data_dir}/work")
    documents(spark, [(6, "late")]).write.parquet(f"{data_dir}/documents.parquet", mode)
    with pytest.raises(ValueError, match="holds one of"):
        run_stages(spark, stages, data_dir, f"{data_dir}/work")


def test_preserves_user_defined_metadata_column(spark, tmp_path):
    docs = documents(spark, [(1, "text")]).selectExpr("*", "'own' AS _metadata")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (checkpoint,) = run_stages(
        spark, [("one", make_filter_stage("true"))], str(tmp_path), f"{tmp_path}/work"
    )
    assert checkpoint.read(spark).collect() == docs.collect()
