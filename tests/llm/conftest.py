"""Fixtures for the corpus operators."""

import pytest

from signalstate.llm.tokenizer import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    """Load the default byte-level tokenizer vocabulary."""
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def corpus_dir(fleet_dir) -> str:
    """Return the path to the sample dataset, which includes a 1,000-document corpus."""
    return fleet_dir


@pytest.fixture(autouse=True, scope="package")
def roomier_batches(spark):
    """Raise the Arrow batch size limit to fit several texts, but not a whole group."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, 2**17)
    yield
    spark.conf.set(config_key, original_value)
