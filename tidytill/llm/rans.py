"""Entropy coding of token ids with static range asymmetric numeral systems (rANS).

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Ids are assigned round-robin to lanes. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words. Every ``STRIDE`` steps, a checkpoint stores the lane states, the stream offset and
a checksum of the ids up to the next checkpoint, so each block can be decoded and verified
independently.

The encoded layout is little-endian: a header (id count, lane count and frequency table checksum),
the checkpoints, and the word stream.
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidytill.llm.arrays import lengths_to_offsets
from tidytill.llm.storage import CorruptFileError
from tidytill.llm.tokens import TOKEN_ID_DTYPE

PRECISION = 20
STRIDE = 512

_MAX_LANES = 1024
_HEADER = struct.Struct("<QII")
_BITS = np.uint64(PRECISION)
_WORD_BITS = np.uint64(32)
_SPARE_BITS = np.uint64(64 - PRECISION)
_SLOT_MASK = np.uint64((1 << PRECISION) - 1)
_LOWEST_STATE = np.uint64(1 << 32)


@dataclass(frozen=True)
class FrequencyTable:
    """Quantized token id frequencies that sum to 2 ** ``PRECISION`` slots."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate slots in proportion to ``counts``, with at least one per observed id."""
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(
                f"More than {1 << PRECISION} different ids cannot be coded"
            )
        slots = (counts > 0) + (counts * (free_slots / max(counts.sum(), 1))).astype(
            np.int64
        )
        slots[counts.argmax()] += (1 << PRECISION) - slots.sum()
        return cls(slots.astype(np.uint64))

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(np.frombuffer(zlib.decompress(data), "<u4").astype(np.uint64))

    def to_bytes(self) -> bytes:
        return zlib.compress(self.frequencies.astype("<u4"), 1)

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.frequencies.astype("<u4"))

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids. Every id must have a nonzero frequency."""
        ids = ids.astype(TOKEN_ID_DTYPE, copy=False)
        num_lanes = min(max(len(ids) // STRIDE, 1), _MAX_LANES)
        steps = np.append(ids, np.repeat(ids[-1:], -len(ids) % num_lanes)).reshape(
            -1, num_lanes
        )
        checkpoints = np.zeros(-(-len(steps) // STRIDE), _checkpoint_dtype(num_lanes))
        states = np.full(num_lanes, _LOWEST_STATE)
        words = []
        for step in reversed(range(len(steps))):
            frequencies = self.frequencies.take(steps[step])
            if not frequencies.all():
                raise ValueError("An id is missing from the frequency table")
            renorm_lanes = np.flatnonzero(states >> _SPARE_BITS >= frequencies)
            words.append(states[renorm_lanes].astype("<u4"))
            states[renorm_lanes] >>= _WORD_BITS
            quotients, remainders = np.divmod(states, frequencies)
            states = (
                (quotients << _BITS) + remainders + self._first_slots.take(steps[step])
            )
            if step % STRIDE == 0:
                checksum = zlib.crc32(
                    ids[step * num_lanes : (step + STRIDE) * num_lanes]
                )
                checkpoints[step // STRIDE] = 0, checksum, states
        words.reverse()
        checkpoints["word"] = lengths_to_offsets([len(emitted) for emitted in words])[
            :-1:STRIDE
        ]
        header = _HEADER.pack(len(ids), num_lanes, self.checksum)
        return b"".join([header, checkpoints.tobytes(), *words])

    def decode(
        self, data: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the blocks that cover that range."""
        count, num_lanes, checksum = _HEADER.unpack_from(data)
        if checksum != self.checksum:
            raise CorruptFileError("These ids were coded with another frequency table")
        stop = count if stop is None else min(stop, count)
        block_size = STRIDE * num_lanes
        checkpoints = np.frombuffer(
            data, _checkpoint_dtype(num_lanes), -(-count // block_size), _HEADER.size
        )
        words = np.frombuffer(data, "<u4", offset=_HEADER.size + checkpoints.nbytes)
        blocks = [
            self._decode_stretch(
                checkpoints[i], words, min(block_size, count - i * block_size)
            )
            for i in range(start // block_size, -(-stop // block_size))
        ]
        ids = np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *blocks])
        return ids[start % block_size :][: max(stop - start, 0)]

    def _decode_stretch(
        self, checkpoint: np.void, words: np.ndarray, count: int
    ) -> np.ndarray:
        states = checkpoint["states"]
        offset = int(checkpoint["word"])
        steps = np.empty((-(-count // len(states)), len(states)), TOKEN_ID_DTYPE)
        for step in steps:
            slots = states & _SLOT_MASK
            step[:] = ids = self._id_of_slot.take(slots.view(np.int64)).astype(np.int64)
            states = self.frequencies.take(ids) * (states >> _BITS) + slots
            states -= self._first_slots.take(ids)
            renorm_lanes = np.flatnonzero(states < _LOWEST_STATE)
            if offset + len(renorm_lanes) > len(words):
                raise CorruptFileError("The coded stream ends too early")
            states[renorm_lanes] = (
                states[renorm_lanes] << _WORD_BITS
                | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        decoded = steps.ravel()[:count]
        if zlib.crc32(decoded) != checkpoint["checksum"]:
            raise CorruptFileError("Decoded ids do not match their checksum")
        return decoded


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
