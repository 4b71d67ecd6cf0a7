"""Release freed native memory from the driver's Python and JVM processes during long jobs."""

from collections.abc import Callable
from contextlib import suppress
from functools import cache, partial

import pyarrow as pa
from py4j.java_gateway import JavaGateway
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def release_freed_memory(spark: SparkSession) -> None:
    """Release native memory freed by this process and the driver JVM back to the OS.

    Planning many different queries causes heavy JIT compilation. The compiler frees its working memory, but the C
    allocator retains it in per-thread arenas, which no Spark config limits. JVMs that cannot trim it are skipped.
    """
    pa.system_memory_pool().release_unused()
    with suppress(Py4JJavaError):
        _get_heap_trim_command(spark.sparkContext._gateway)()


@cache
def _get_heap_trim_command(gateway: JavaGateway) -> Callable[[], str]:
    """Return a callable that runs the JVM's `System.trim_native_heap` command.

    It is invoked through the `MBeanServer` interface because the implementing class is not accessible.
    """
    java = gateway.jvm.java
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = gateway.new_array(java.lang.Object, 4)
    arguments[0] = gateway.jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    return partial(
        invoke_method.invoke,
        java.lang.management.ManagementFactory.getPlatformMBeanServer(),
        arguments,
    )
