"""As-of join of each speed reading to the latest odometer reading at or before it.

A stream-stream join would produce every pair within the tolerance before the nearest could be
selected, and cannot update a row when a closer match arrives. This job stores both sides by day,
vehicle and minute, and recomputes the join only for the minutes that a batch affects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, last, lit, sequence, struct, when

from signalstate.folders import Folder
from signalstate.functions.readings import is_signal
from signalstate.functions.times import DAY_MS, MINUTE_MS, SECOND_MS, period_start
from signalstate.operators.keyed import SALT, with_salt
from signalstate.operators.readings import (
    filter_signal_readings,
    filter_valid_event_times,
)
from signalstate.schemas import (
    ARRIVAL,
    BIGINT,
    DOUBLE,
    INT,
    LOG_POSITION,
    STRING,
    schema,
)
from signalstate.signals import ODOMETER, SPEED
from signalstate.sources.tables import KeyedTable
from signalstate.streaming.job import BatchContext, StreamJob, cached

_MINUTE_KEY = ("day", "did", "minute")
_INSTANT_KEY = (*_MINUTE_KEY, "instant")
_READING = schema(
    LOG_POSITION, day=BIGINT, did=STRING, minute=BIGINT, instant=BIGINT, reading=DOUBLE
)
_PAIR = schema(_READING, odo_instant=BIGINT, odo=DOUBLE)


class SpeedOdometerJoin(StreamJob):
    """Left-joins each speed reading to the latest odometer reading at most ``reach_ms`` older."""

    def __init__(self, folder: Folder, reach_ms: int = 10 * SECOND_MS):
        super().__init__(folder)
        self.reach_ms = reach_ms
        self._odometers = KeyedTable(
            folder / "odometers", _READING, _INSTANT_KEY, ARRIVAL
        )
        self._pairs = KeyedTable(folder / "pairs", _PAIR, (*_MINUTE_KEY, *ARRIVAL))

    def pairs(self) -> DataFrame:
        """Return one row per processed speed reading, with its best odometer match so far."""
        return self._pairs.read().select(
            *LOG_POSITION.fieldNames(),
            "did",
            col("instant").alias("speed_instant"),
            col("reading").cast(INT).alias("speed"),
            "odo_instant",
            "odo",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Bucket readings by minute, copying odometer readings to every bucket they can match."""
        is_speed = is_signal(SPEED)
        event_time = col("instant")
        valid_to = when(is_speed, event_time).otherwise(event_time + self.reach_ms)
        minutes = sequence(
            period_start(event_time, MINUTE_MS),
            period_start(valid_to, MINUTE_MS),
            lit(MINUTE_MS),
        )
        exploded_df = filter_valid_event_times(
            filter_signal_readings(stream, [SPEED, ODOMETER])
        ).withColumn("minute", explode(minutes))
        bucketed_df = exploded_df.withColumn("day", period_start("minute", DAY_MS))
        return bucketed_df.select(*_READING.fieldNames(), is_speed.alias("is_speed"))

    def write(self, batch_df: DataFrame, batch: BatchContext) -> None:
        columns = _READING.fieldNames()
        with cached(batch_df):
            self._odometers.upsert(batch_df.filter(~col("is_speed")), batch.tag)
            affected_keys_df = batch_df.select(*_MINUTE_KEY)
            odometer_df = self._odometers.lookup(affected_keys_df, prune_by="day")
            stored_df = self._pairs.lookup(affected_keys_df, prune_by="day")
            speed_df = (
                batch_df.filter("is_speed")
                .select(columns)
                .union(stored_df.select(columns))
            )
            self._pairs.upsert(self._pair(speed_df, odometer_df), batch.tag)

    def _pair(self, speed_df: DataFrame, odometer_df: DataFrame) -> DataFrame:
        """As-of join speed readings to odometer readings.

        To limit skew, speed readings from the same millisecond enter the window once per salt.
        """
        salted_df = with_salt(speed_df)
        join_keys = [*_INSTANT_KEY, SALT]
        candidates_df = odometer_df.select(
            *_INSTANT_KEY, struct("instant", "reading").alias("offer")
        )
        timeline_df = candidates_df.unionByName(
            salted_df.select(join_keys).distinct(), allowMissingColumns=True
        )
        is_speed = col("offer").isNull()
        window_spec = Window.partitionBy(*_MINUTE_KEY).orderBy("instant", is_speed)
        matches_df = (
            timeline_df.withColumn(
                "partner", last("offer", ignorenulls=True).over(window_spec)
            )
            .filter(
                is_speed & (col("instant") - col("partner.instant") <= self.reach_ms)
            )
            .select(
                *join_keys,
                col("partner.instant").alias("odo_instant"),
                col("partner.reading").alias("odo"),
            )
        )
        return salted_df.join(matches_df, join_keys, "left")
