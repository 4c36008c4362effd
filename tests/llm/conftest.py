"""Fixtures for the corpus operator tests: small corpora and simulated executor loss."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm import corpora


@pytest.fixture(scope="session")
def texts():
    return corpora.generate_edge_case_texts()


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, texts):
    """Directory of corpus tables built from ``texts``."""
    return corpora.write_tables(tmp_path_factory.mktemp("corpus"), texts)


@pytest.fixture
def lose_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks on call and after each Parquet write."""
    spark_env = spark._jsc.sc().env()
    original_write = DataFrameWriter.parquet

    def simulate_executor_loss():
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    return simulate_executor_loss
