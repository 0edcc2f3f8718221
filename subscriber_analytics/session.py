"""Session settings the jobs are tuned for.

Adaptive execution re-plans joins from measured sizes (broadcasting a side only once its
shuffle output proves small), coalesces small shuffle partitions and splits skewed ones,
which matters when one shared account holds a large share of all viewing rows.

At cluster scale the number of shuffle partitions should follow the input size: start from
about one partition per 128 MB of scanned input and let adaptive execution coalesce what
turns out smaller. :func:`scale_conf` gives those settings for a known input size.
"""

from __future__ import annotations

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024


def scale_conf(input_bytes: int, min_partitions: int = 200) -> dict[str, str]:
    """Shuffle settings for a run that scans ``input_bytes`` of raw Parquet.

    The initial shuffle partition count is the input size over the advisory partition size
    (at least ``min_partitions``), so no reducer starts with more than about one advisory
    size of data before skew splitting; adaptive execution then merges small partitions.
    """
    partitions = max(min_partitions, -(-int(input_bytes) // ADVISORY_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
    }


def apply_recommended(builder):
    """Add the recommended settings to a ``SparkSession.Builder`` and return it."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
