"""Per-worker results for words that come again and again."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class Memo(dict):
    """A mapping that computes missing values, and starts anew after ``limit`` of them to bound its memory."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: Hashable):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
