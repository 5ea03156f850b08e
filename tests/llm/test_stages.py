import pytest
from pyspark.sql.functions import length, raise_error, repeat

from flyby.llm.stages import run_stages, stage_report
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns


def test_job_resumes_after_failure_and_reruns_on_new_input(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/results"
    calls = []

    def append_documents(texts):
        with_conflicting_columns(make_documents_df(spark, texts)).write.mode(
            "append"
        ).parquet(f"{data_dir}/documents.parquet")

    def drop_empty_texts(spark, docs, data_dir):
        calls.append("texts")
        return docs.filter(length("text") > 0)

    def repeat_text(spark, docs, data_dir):
        calls.append("doubled")
        return docs.withColumn("text", repeat("text", 2))

    def fail_while_writing(spark, docs, data_dir):
        return docs.withColumn("text", raise_error("stopped").cast("string"))

    append_documents(["a", "é", "", None])
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            data_dir,
            [("texts", drop_empty_texts), ("doubled", fail_while_writing)],
            output_dir,
        )
    stages = [("texts", drop_empty_texts), ("doubled", repeat_text)]
    for _ in range(2):
        assert collect_sorted_rows(
            run_stages(spark, data_dir, stages, output_dir), "text"
        ) == [("aa",), ("éé",)]
        assert calls == ["texts", "doubled"]

    append_documents(["b"])
    assert collect_sorted_rows(
        run_stages(spark, data_dir, stages, output_dir), "text"
    ) == [("aa",), ("bb",), ("éé",)]
    report = stage_report(spark, ["texts", "doubled"], output_dir).collect()
    assert [row[:4] for row in report] == [(1, "texts", 3, 4), (2, "doubled", 3, 8)]
    assert (
        spark.read.parquet(report[-1].path).columns
        == spark.read.parquet(f"{data_dir}/documents.parquet").columns
    )
