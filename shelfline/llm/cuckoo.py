"""A cuckoo filter over 64-bit keys (Fan, Andersen, Kaminsky and Mitzenmacher 2014).

Each key is stored as a 16-bit fingerprint in one of two four-slot buckets. There are no false
negatives, and the false positive rate is about 1 in 8,000.
"""

from array import array
from collections.abc import Sequence

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_MAX_DOUBLINGS = 6
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A cuckoo filter with a power-of-two bucket count. Serialize it with ``bytes(filter)``."""

    def __init__(self, slots: bytes = bytes(2 * _SLOTS_PER_BUCKET)):
        self._slots = array("H", slots)
        self._mask = len(self._slots) // _SLOTS_PER_BUCKET - 1

    @classmethod
    def sized_for(cls, num_keys: int) -> "CuckooFilter":
        """Create an empty filter that holds ``num_keys`` keys at a load factor of at most 0.5."""
        return cls(
            bytes(
                2 * _SLOTS_PER_BUCKET
                << (2 * num_keys // _SLOTS_PER_BUCKET).bit_length()
            )
        )

    @classmethod
    def of(cls, keys: Sequence[int]) -> "CuckooFilter":
        """Build a filter containing ``keys``, with capacity for twice as many."""
        for doublings in range(_MAX_DOUBLINGS):
            cuckoo_filter = cls.sized_for(len(keys) << doublings)
            if all(map(cuckoo_filter.add, keys)):
                return cuckoo_filter
        raise ValueError(
            f"a cuckoo filter cannot hold a key more than {2 * _SLOTS_PER_BUCKET} times"
        )

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, key: int) -> bool:
        fingerprint, bucket = self._home(key)
        return fingerprint in self._tags(bucket) or fingerprint in self._tags(
            self._other(bucket, fingerprint)
        )

    def add(self, key: int) -> bool:
        """Add a key. Return False on overflow, which drops a fingerprint and requires a rebuild."""
        fingerprint, bucket = self._home(key)
        if self._replace(bucket, 0, fingerprint):
            return True
        for eviction in range(_MAX_EVICTIONS):
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, 0, fingerprint):
                return True
            slot = (
                bucket * _SLOTS_PER_BUCKET
                + (fingerprint + eviction) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
        return False

    def remove(self, key: int) -> None:
        """Remove a key. It must have been added, or a colliding key may be removed instead."""
        fingerprint, bucket = self._home(key)
        if not (
            self._replace(bucket, fingerprint, 0)
            or self._replace(self._other(bucket, fingerprint), fingerprint, 0)
        ):
            raise KeyError(key)

    def _home(self, key: int) -> tuple[int, int]:
        return key >> 48 & 0xFFFF or 1, key & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER >> 8) & self._mask

    def _tags(self, bucket: int) -> array:
        return self._slots[
            bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
        ]

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._tags(bucket)
        if old in fingerprints:
            self._slots[bucket * _SLOTS_PER_BUCKET + fingerprints.index(old)] = new
        return old in fingerprints
