"""One shard of the exact-duplicate index: a cuckoo filter that also stores the content for each slot.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 100


@dataclass(slots=True)
class Entry:
    """A distinct content value, its occurrence count (``copies``) and its largest document ID."""

    digest: bytes
    content: bytes
    copies: int
    keep_id: int | None


class CuckooIndex:
    """Stores a 16-bit fingerprint (tag) per digest in one of two buckets. Compares content only on a tag match."""

    def __init__(self, buckets: int = 16):
        if buckets.bit_count() != 1:
            raise ValueError(f"the number of buckets is a power of two, not {buckets}")
        self._random = Random(0)
        self._clear(buckets)

    def __iter__(self) -> Iterator[tuple[int, Entry]]:
        return ((slot, entry) for slot, entry in enumerate(self._entries) if entry)

    def find(self, digest: bytes, content: bytes) -> Entry | None:
        slot = self._verified_slot(digest, content)
        return None if slot is None else self._entries[slot]

    def insert(self, entry: Entry) -> bool:
        """Upsert the entry by content, summing ``copies``, and return whether it was new. Doubles capacity when full."""
        if existing := self.find(entry.digest, entry.content):
            existing.copies += entry.copies
            existing.keep_id = max(
                {existing.keep_id, entry.keep_id} - {None}, default=None
            )
            return False
        pending = [entry]
        while pending:
            if evicted := self._settle(pending.pop()):
                # Tags alone cannot be moved to a larger table, so rehash from the stored digests.
                pending += [evicted, *(stored for _, stored in self)]
                self._clear(2 * self.buckets)
        return True

    def delete(self, entry: Entry) -> None:
        """Remove the entry with this content, if present. Other entries with the same tag are unaffected."""
        if (slot := self._verified_slot(entry.digest, entry.content)) is not None:
            self._tags[slot], self._entries[slot] = 0, None

    def restore(self, slot: int, entry: Entry) -> None:
        """Write an entry directly to ``slot``, which must come from an index with the same bucket count."""
        self._tags[slot], self._entries[slot] = _tag(entry.digest), entry

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self._tags = array("H", [0]) * (buckets * SLOTS_PER_BUCKET)
        self._entries: list[Entry | None] = [None] * len(self._tags)

    def _slots(self, digest: bytes) -> list[int]:
        primary = int.from_bytes(digest[2:8]) % self.buckets
        alternate = (primary ^ (_tag(digest) * 0x5BD1E995 | 1)) % self.buckets
        return [
            bucket * SLOTS_PER_BUCKET + i
            for bucket in (primary, alternate)
            for i in range(SLOTS_PER_BUCKET)
        ]

    def _verified_slot(self, digest: bytes, content: bytes) -> int | None:
        tag = _tag(digest)
        candidates = (slot for slot in self._slots(digest) if self._tags[slot] == tag)
        return next(
            (slot for slot in candidates if self._entries[slot].content == content),
            None,
        )

    def _settle(self, entry: Entry) -> Entry | None:
        """Place the entry, evicting others to their alternate bucket. Return the unplaced entry on overflow."""
        for _ in range(_MAX_EVICTIONS):
            slots = self._slots(entry.digest)
            free_slots = [slot for slot in slots if not self._tags[slot]]
            slot = free_slots[0] if free_slots else self._random.choice(slots)
            evicted = self._entries[slot]
            self.restore(slot, entry)
            if evicted is None:
                return None
            entry = evicted
        return entry


def _tag(digest: bytes) -> int:
    """Return the digest's 16-bit fingerprint. Zero is reserved for empty slots."""
    return int.from_bytes(digest[:2]) or 1
