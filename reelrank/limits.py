"""Per-task memory and workload limits. Jobs measure their input and partition the work to stay within them.

Limits never affect results: work that exceeds a limit is split across more tasks, never dropped.
"""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class ConfigurableLimit:
    """A limit whose default can be overridden with the Spark config key ``name``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum bytes of vectors held in memory by one task.
TASK_BYTES = ConfigurableLimit("spark.reelrank.taskBytes", 256 << 20)
# Maximum bytes of vectors or dictionary entries per broadcast; larger inputs use a shuffle join.
BROADCAST_BYTES = ConfigurableLimit("spark.reelrank.broadcastBytes", 64 << 20)
# Maximum vector pairs scored by one task.
MAX_SCORES_PER_TASK = ConfigurableLimit("spark.reelrank.taskScores", 1 << 33)
# Maximum rows per join key handled by one task.
MAX_ROWS_PER_KEY = ConfigurableLimit("spark.reelrank.keyRows", 200_000)
# Maximum files per streaming micro-batch.
MAX_FILES_PER_BATCH = ConfigurableLimit("spark.reelrank.batchFiles", 1000)


def pieces(total: float, limit: float) -> int:
    """Return the number of chunks, at least one, needed to split ``total`` so that none exceeds ``limit``."""
    return max(1, math.ceil(total / limit))


def round_up_to_core_multiple(spark: SparkSession, num_tasks: int) -> int:
    """Round a task count up to a multiple of the core count, so that no core is idle in the last wave."""
    num_cores = spark.sparkContext.defaultParallelism
    return pieces(num_tasks, num_cores) * num_cores
