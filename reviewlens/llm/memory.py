"""Results remembered by key within a bounded number of bytes."""

from __future__ import annotations

from collections.abc import Iterable

#: Bytes that a small key and value take beside their own contents: two object heads and a dictionary entry.
ENTRY_BYTES = 180


class Memory:
    """Byte values by key, in two generations.

    Once the newer generation holds ``max_bytes``, it becomes the older one, and keys
    still in use move over from there. What the last call of ``missing`` asked for is
    always at hand in ``known``, so a single call may exceed the bound by its own keys.
    """

    def __init__(self, max_bytes: int):
        self.max_bytes, self.size = max_bytes, 0
        self.known: dict = {}
        self.older: dict = {}

    def missing(self, keys: set) -> list:
        """The keys without a value; the caller has to ``keep`` one for each."""
        if self.size > self.max_bytes:
            self.older, self.known, self.size = self.known, {}, 0
        new = keys.difference(self.known)
        self.keep((k, self.older[k]) for k in new if k in self.older)
        return [k for k in new if k not in self.known]

    def keep(self, pairs: Iterable[tuple]) -> None:
        for key, value in pairs:
            self.known[key] = value
            self.size += ENTRY_BYTES + len(key) + len(value)
