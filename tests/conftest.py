"""Shared fixtures, including the Spark session and the test datasets."""

import os
import uuid
from types import SimpleNamespace

import pytest

from ledgerloom.runtime.folders import Folder
from ledgerloom.runtime.session import build_session
from ledgerloom.sources.lake import Lake
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ledgerloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Dataset paths: realistic data at two scale factors, small edge-case tables, and empty tables."""
    base_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{base_dir}/sf0.001",
        "medium": f"{base_dir}/sf0.01",
        "awkward": made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def records_moved(spark):
    """Return a function that runs an action and reports its Spark stage metrics.

    The metrics are input records, shuffle write records, the peak execution memory (sorts and aggregations) of
    stages that write output, the task count of each shuffle-read stage, the largest stage result size in bytes, and
    the highest records-per-task ratio among stages that used execution memory.
    """
    sc = spark.sparkContext

    def measure(action):
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        stages = [
            store.lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]
        buffering_stages = [stage for stage in stages if stage.peakExecutionMemory()]
        records_per_task = [
            (stage.inputRecords() + stage.shuffleReadRecords()) / stage.numTasks()
            for stage in buffering_stages
        ]
        return SimpleNamespace(
            read=sum(stage.inputRecords() for stage in stages),
            shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
            writers_memory=sum(
                stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
            ),
            reducers=[
                stage.numTasks() for stage in stages if stage.shuffleReadRecords()
            ],
            collected=max((stage.resultSize() for stage in stages), default=0),
            held_per_task=max(records_per_task, default=0),
        )

    return measure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
