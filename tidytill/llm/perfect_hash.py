"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections.abc import Collection
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Maps n distinct byte strings to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    The primary hash selects a bucket. Each bucket stores either a seed for the secondary hash that maps its keys
    to free slots or, if it has a single key, that key's slot encoded as a negative number.
    """

    def __init__(self, keys: Collection[bytes]):
        size = len(keys)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in keys:
            buckets[xxh3_64_intdigest(key) % size].append(key)
        self._displacements = [0] * size
        free_slots = set(range(size))
        for bucket_id, bucket_keys in sorted(
            enumerate(buckets), key=lambda entry: -len(entry[1])
        ):
            if len(bucket_keys) == 1:
                self._displacements[bucket_id] = ~free_slots.pop()
            elif bucket_keys:
                for seed in count(1):
                    slots = {xxh3_64_intdigest(key, seed) % size for key in bucket_keys}
                    if len(slots) == len(bucket_keys) and slots <= free_slots:
                        break
                self._displacements[bucket_id] = seed
                free_slots -= slots

    def slot(self, key: bytes) -> int:
        """Return the slot index for `key`."""
        size = len(self._displacements)
        displacement = self._displacements[xxh3_64_intdigest(key) % size]
        return (
            ~displacement
            if displacement < 0
            else xxh3_64_intdigest(key, displacement) % size
        )
