"""Memory of Python workers, which live on from one task and stage to the next."""

from __future__ import annotations

import pyarrow as pa


def release_unused() -> None:
    """Give back what Arrow has freed but keeps; a worker would hold it even while it is idle."""
    pa.default_memory_pool().release_unused()
