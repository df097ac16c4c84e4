"""SparkSession builders with defaults tuned for the jobs. The jobs also run on any other session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints once their DataFrames are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Searches run the same few query plans many times, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries never evict keys, so their state must not be limited by the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `settings` override the defaults."""
    conf = (
        SparkConf()
        .setAppName("fitloom")
        .setAll(list({**DEFAULT_SPARK_CONF, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def build_local_session(
    threads: int, memory: str = "4g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession tuned for many short jobs."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(threads),
        "spark.broadcast.blockSize": "256k",
        "spark.buffer.pageSize": "2m",
        # Let Python workers reuse memory freed by large arrays instead of requesting it from the OS again.
        "spark.executorEnv.MALLOC_MMAP_MAX_": "0",
        "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(256 << 20),
    }
    return build_session(f"local[{threads}]", {**local_conf, **(settings or {})})
