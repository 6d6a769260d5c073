"""Tests for streaming from a download directory with many subdirectories."""

from fieldseries.streaming.stations import tower_file_stream
from tests.building import table, make_tower_attributes, collect_sorted, write_files


def test_file_listing_batches_multiple_directories_per_task(spark, tmp_path):
    num_dirs = 100 + 4 * spark.sparkContext.defaultParallelism
    files = {
        f"{i}/T_A_METEO_01.csv": "TIMESTAMP_START,P\n201901010000,1\n"
        for i in range(num_dirs)
    }
    attributes = table(spark, "site_attributes", make_tower_attributes("A"))
    stream = tower_file_stream(
        write_files(tmp_path / "download", files), attributes, str(tmp_path / "stream")
    )
    query = stream.start(availableNow=True)
    tracker = spark.sparkContext.statusTracker()
    query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) < num_dirs / 2
    assert collect_sorted(stream.table.read(), "readings") == [(num_dirs,)]
