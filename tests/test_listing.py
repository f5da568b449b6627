"""Tests for feed file discovery."""

from tests.builders import write_feed_file
from tickloom.streaming.loading import LiveIngestion, read_feed_stream


def test_stream_does_not_launch_one_task_per_file(spark, tmp_path):
    for file_index in range(100):
        write_feed_file(
            tmp_path, f"csv/today/{file_index}.txt", ["a line made up for the test"]
        )
    ingestion = LiveIngestion(spark, str(tmp_path / "log"))
    tracker = spark.sparkContext.statusTracker()
    query = ingestion.start(
        read_feed_stream(spark, {"csv": str(tmp_path / "csv")}), availableNow=True
    )
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id)
        for spark_job in jobs
        for stage_id in spark_job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 100
    assert ingestion.result().count() == 100
