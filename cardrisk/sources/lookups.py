"""Hash-partitioned lookup tables that use partition pruning to read only the files for the requested keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from cardrisk.operators.joins import apply_bloom_filter
from cardrisk.sources.scratch import materialize, scratch_scope

# Session config key for the target number of rows per bucket file in a new lookup table.
BUCKET_ROWS_SETTING = "spark.cardrisk.lookupBucketRows"
_DEFAULT_BUCKET_ROWS = 250_000
_MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class LookupTable:
    """A Parquet table partitioned by the hash bucket of its key columns."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    buckets: int
    schema: dict

    @classmethod
    def write(cls, rows: DataFrame, path: str, keys: Sequence[str]) -> "LookupTable":
        """Write `rows` as a lookup table at a new path. Assumes a small number of rows per key."""
        spark = rows.sparkSession
        with scratch_scope(spark):
            rows = materialize(rows)
            num_buckets = math.ceil(
                rows.count()
                / int(spark.conf.get(BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS)))
            )
            table = cls(
                spark,
                path,
                keys,
                min(max(num_buckets, 1), _MAX_BUCKETS),
                rows.schema.jsonValue(),
            )
            rows.withColumn("_bucket", table._bucket).repartition(
                "_bucket"
            ).write.partitionBy("_bucket").parquet(path)
        return table

    def read(self) -> DataFrame:
        return self._files.drop("_bucket")

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, reading only their buckets. May include Bloom filter false positives."""
        df = self._files
        if self.buckets > 1:
            bucket_ids = [
                str(bucket)
                for (bucket,) in keys_df.select(self._bucket).distinct().collect()
            ]
            df = df.filter(f"_bucket IN ({', '.join(bucket_ids) or 'NULL'})")
        return apply_bloom_filter(df.drop("_bucket"), keys_df, *self.keys)

    @property
    def _bucket(self) -> Column:
        return pmod(F.hash(*self.keys), lit(self.buckets))

    @cached_property
    def _files(self) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self.schema).add("_bucket", "integer")
        ).parquet(self.path)
