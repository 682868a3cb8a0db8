"""Results that a Python worker keeps for later texts, within a given memory."""

from __future__ import annotations

from collections.abc import Hashable

_OVERHEAD = 200  # bytes that a small key, its value and their place in the table take besides their content


class Cache(dict):
    """A dictionary that forgets everything once its content exceeds ``limit`` bytes."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.used = limit, 0

    def make_room(self) -> None:
        """Call between texts, so that what one text needs stays until it is done."""
        if self.used > self.limit:
            self.clear()
            self.used = 0

    def put(self, key: Hashable, value: object, size: int) -> None:
        self[key] = value
        self.used += size + _OVERHEAD
