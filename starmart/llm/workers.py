"""Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
from functools import wraps

import pyarrow as pa


def tidy(run):
    """``run``, a function over record batches, after which its worker hands the memory that it
    no longer uses back to the system. Otherwise every idle worker holds what its largest task took."""

    @wraps(run)
    def tidied(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        # Only the C library of most Linux systems has this function.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return tidied
