"""The streaming fleet overview applies status changes incrementally, without a full recompute."""

import pytest
from pyspark.sql import DataFrame

from signalstate.signals import state_schema
from signalstate.sources.tables import KeyedTable
from signalstate.streaming.job import BatchContext
from signalstate.streaming.state import FleetStatus


def make_states(spark, **vehicles: dict) -> DataFrame:
    rows = [{"did": did, **values} for did, values in vehicles.items()]
    return spark.createDataFrame(rows, state_schema()).coalesce(1)


def test_batch_retry_is_idempotent_after_failure_between_writes(
    spark, folder, monkeypatch
):
    job = FleetStatus(folder)
    job.seed(
        make_states(
            spark,
            a={"ignition": 0, "soc": 80},
            b={"ignition": 1, "speed": 9, "soc": 40},
        )
    )
    changes_df = make_states(spark, a={"ignition": 1, "speed": 5}, c={"soc": 255})
    batch = BatchContext("s", "", 0)

    def fail(*_):
        raise OSError("The write was refused")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="refused"):
        patch.setattr(KeyedTable, "upsert", fail)
        job.write(changes_df, batch)
    # From here on, fail if the job recomputes totals for the whole fleet.
    monkeypatch.setattr("signalstate.streaming.state.fleet_totals", fail)
    for _ in range(2):
        job.write(changes_df, batch)
        assert sorted(job.overview.read().collect()) == [
            ("moving", 2, 60.0),
            ("unknown", 1, None),
        ]

    job.write(
        make_states(spark, b={"speed": 0}, c={"ignition": 0, "soc": 10}),
        BatchContext("s", "", 1),
    )
    expected = [("idle", 1, 40.0), ("moving", 1, 80.0), ("off", 1, 10.0)]
    assert sorted(job.overview.read().collect()) == expected
