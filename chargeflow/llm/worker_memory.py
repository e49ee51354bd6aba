"""Give memory that a Python worker has freed back to the system."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Call it when large objects are gone: workers live on between tasks, and allocators keep what was freed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it, and only glibc needs it
    if trim:
        trim(0)
