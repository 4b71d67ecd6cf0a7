import mmap
import sys

from tallyhouse.llm.staging import store

# Below malloc's mmap threshold, so the allocator retains freed blocks instead of returning them to the OS.
BLOCK_BYTES = 2**16


def count_resident_addresses(pid, addresses):
    """Count the addresses that fall within resident memory pages of a Linux process."""
    with open(f"/proc/{pid}/pagemap", "rb", buffering=0) as pagemap:

        def is_resident(address):
            pagemap.seek(address // mmap.PAGESIZE * 8)
            return int.from_bytes(pagemap.read(8), sys.byteorder) >> 63

        return sum(map(is_resident, addresses))


def test_store_releases_freed_jvm_native_memory_to_os(spark):
    store(spark.range(1))
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark._jvm.ProcessHandle.current().pid()
    blocks = [platform.allocateMemory(BLOCK_BYTES) for _ in range(1000)]
    for block in blocks:
        platform.putLong(None, block + BLOCK_BYTES // 2, 1)
    in_use = set(blocks[::-20])
    freed = [block for block in blocks if block not in in_use]
    for block in freed:
        platform.freeMemory(block)

    midpoints = [block + BLOCK_BYTES // 2 for block in freed]
    resident_before = count_resident_addresses(pid, midpoints)
    assert store(spark.range(3)).size == 3
    resident_after = count_resident_addresses(pid, midpoints)
    for block in in_use:
        platform.freeMemory(block)
    assert resident_after < resident_before / 2
