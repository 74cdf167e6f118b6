"""Size thresholds that select execution strategies. Each is a Spark setting; exact results never depend on them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ConfigLimit:
    name: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the session of `df`, or the default if unset."""
        return int(df.sparkSession.conf.get(self.name, str(self.default)))


# Maximum size in bytes of the broadcast side of a join.
BROADCAST_BYTES = ConfigLimit("spark.millrace.broadcastBytes", 32 * 1024 * 1024)

# Skewed join keys that produce more rows than this are split across multiple tasks.
ROWS_PER_TASK = ConfigLimit("spark.millrace.rowsPerTask", 1_000_000)

# Target rows per task for large aggregations; the shuffle partition count is increased to match.
GROUPED_ROWS = ConfigLimit("spark.millrace.groupedRows", 1_000_000)

# Maximum number of rows that a Python task holds in memory as one block.
BLOCK_ROWS = ConfigLimit("spark.millrace.blockRows", 20_000)
