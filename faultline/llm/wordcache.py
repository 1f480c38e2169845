"""Results for words that recur, remembered by a Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordCache:
    """Values of words, worked out in groups and kept in bounded memory.

    Words not asked for since the last ``limit`` new ones are forgotten.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable], limit: int = 300_000) -> None:
        self.learn, self.limit = learn, limit
        self.recent: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def values(self, words: list[str]) -> list:
        """The value of each word, in order."""
        if len(self.recent) > self.limit:
            self.older, self.recent = self.recent, {}
        new = {x for x in words if x not in self.recent}
        if new:
            known = {x: self.older[x] for x in new if x in self.older}
            self.recent.update(known)
            missing = [x for x in new if x not in known]
            self.recent.update(zip(missing, self.learn(missing), strict=True))
        return list(map(self.recent.__getitem__, words))
