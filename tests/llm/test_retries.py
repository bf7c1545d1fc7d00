"""Test that results are unchanged when tasks fail late and are retried, as after executor loss."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

import corpus_pipeline
from tillhouse.llm import queries
from tillhouse.session import build_session, map_concurrently

JOBS = {
    "pipeline": corpus_pipeline.run,
    "archives": queries.archived_pages,
    "embeddings": queries.embedding_duplicates,
}


def test_task_retries_do_not_change_results(spark, small_extract, tmp_path):
    # Local task retries can only be set in the master URL, so this needs a second Spark application.
    command = [sys.executable, "-m", __name__, small_extract, str(tmp_path)]
    root = Path(corpus_pipeline.__file__).parent
    with subprocess.Popen(command, cwd=root) as retry_process:
        baselines = map_concurrently(
            spark, lambda job: job(spark, small_extract), JOBS.values()
        )
    assert retry_process.returncode == 0

    for name, expected_df in zip(JOBS, baselines):
        assert list(tmp_path.glob(f"died-{name}-*"))
        retried_df = spark.read.parquet(str(tmp_path / name))
        assert sorted(retried_df.collect()) == sorted(expected_df.collect()) != []


def run_with_task_failures(corpus_dir: str, output_dir: str) -> None:
    """Run the jobs, failing each mapInArrow task's first attempt after it emits its output."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": f"{output_dir}/shared",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[4,2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failures(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            task = TaskContext.get()
            if task.attemptNumber() == 0:
                Path(
                    output_dir,
                    f"died-{task.getLocalProperty('job')}-{task.taskAttemptId()}",
                ).touch()
                raise OSError("a failure made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty("job", name)
        JOBS[name](spark, corpus_dir).write.parquet(f"{output_dir}/{name}")

    dataframe_cls.mapInArrow = map_in_arrow_with_failures
    map_concurrently(spark, run_job, JOBS)


if __name__ == "__main__":
    run_with_task_failures(*sys.argv[1:])
