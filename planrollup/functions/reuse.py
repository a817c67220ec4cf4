"""Reuse of Column expressions built from plain column names.

Every ``pyspark.sql.functions`` call is a round trip to the JVM, and a cleaned
measure or a guarded ratio takes a dozen of them.  A Column is an immutable,
unresolved expression, so one built for given column names can serve every
DataFrame of the session; jobs that rebuild the same reports (backfills,
rebuilds, micro-batches) then pay for each expression once.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

Builder = TypeVar("Builder", bound=Callable)


def reuse_for_names(builder: Builder) -> Builder:
    """Cache ``builder``'s Column for calls whose arguments are all names or constants."""
    cached = functools.lru_cache(maxsize=4096)(builder)

    @functools.wraps(builder)
    def build(*args):
        if all(a is None or isinstance(a, (str, int, float)) for a in args):
            return cached(*args)
        return builder(*args)

    return build
