"""SparkSession configuration and helpers for managing sessions and running actions concurrently."""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Report sections share a lot of generated code; the default codegen cache is too small to hold it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state includes every order ID and user, which is too large to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyworks", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``config``.

    The master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the deployment.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_CONFIG | (config or {}))
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``settings``, isolating overrides that affect query results."""
    new_session = spark.newSession()
    overrides = (spark.conf.getAll | settings).items() - new_session.conf.getAll.items()
    # A builder can set core configs on a running session, such as the checkpoint directory, that ``conf.set`` rejects.
    with configured(
        new_session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        for key, value in overrides:
            new_session.conf.set(key, value)
    return new_session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another session in the same application without evaluating it."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def release_native_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system.

    Planning many queries triggers heavy JIT compilation, and the C allocator retains the compiler's memory afterwards.
    No heap setting bounds it, yet it counts against the container memory limit. Equivalent to
    ``jcmd System.trim_native_heap``; a no-op on JVMs without that command.
    """
    jvm = spark.sparkContext._jvm
    try:
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        args[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        args[1] = "systemTrimNativeHeap"
        # Py4J cannot access the implementation class of ``mbean_server``, so call it through its public interface.
        interface = jvm.java.lang.Class.forName("javax.management.MBeanServer")
        next(
            method for method in interface.getMethods() if method.getName() == "invoke"
        ).invoke(mbean_server, args)
    except Py4JError:
        logger.debug("This JVM cannot release native memory", exc_info=True)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one Spark action per item concurrently, so that a short stage does not leave the cluster idle.

    Results are returned in the order of ``items``. Worker threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
