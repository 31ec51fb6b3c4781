"""Allocator tuning for kernels that create thousands of short-lived arrays."""

import numpy as np

# Just under the upper limit of glibc's dynamic mmap threshold.
_HEAP_BYTES = 30 << 20


def keep_freed_memory() -> None:
    """Let this process reuse the memory of freed arrays instead of requesting new pages from the OS every time.

    glibc retains up to twice the size of the largest block freed so far (see M_MMAP_THRESHOLD in mallopt(3)). The block
    allocated here is never accessed, so it costs nothing, even with other allocators.
    """
    np.empty(_HEAP_BYTES, np.uint8)
