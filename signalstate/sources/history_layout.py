"""History layout optimized for lookups: partitioned by vehicle hash bucket and sorted by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from signalstate.folders import Folder
from signalstate.operators.keyed import cluster_by_keys
from signalstate.schemas import HISTORY, HISTORY_KEY, INT, schema

_BUCKET_COLUMN = "vehicle_bucket"


@dataclass(frozen=True)
class BucketedHistory:
    """A history table that supports partition pruning and page skipping for vehicle lookups.

    Files are split on the full key, so a high-volume vehicle does not produce one oversized file.
    """

    folder: Folder
    buckets: int = 32

    def write(self, history_df: DataFrame) -> None:
        """Write the bucketed history. The folder must not already contain one."""
        clustered_df = cluster_by_keys(
            self._with_bucket(history_df), [_BUCKET_COLUMN, *HISTORY_KEY]
        )
        self.folder.publish(self._name, clustered_df, _BUCKET_COLUMN)

    def for_vehicles(self, vehicles_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets that the ``did`` values in ``vehicles_df`` hash to."""
        bucket_ids = [
            row[0]
            for row in self._with_bucket(vehicles_df)
            .select(_BUCKET_COLUMN)
            .distinct()
            .collect()
        ]
        reader = self.folder.spark.read.schema(schema(HISTORY, **{_BUCKET_COLUMN: INT}))
        history_df = reader.parquet((self.folder / self._name).path)
        return history_df.filter(col(_BUCKET_COLUMN).isin(bucket_ids)).drop(
            _BUCKET_COLUMN
        )

    @property
    def _name(self) -> str:
        # Put the bucket count in the path so a mismatched reader fails instead of missing rows.
        return f"in-{self.buckets}-buckets"

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _BUCKET_COLUMN, pmod(xxhash64("did"), self.buckets).cast(INT)
        )
