"""Vectorized CRC-32C over batches of byte strings.

Because a CRC is linear, strings can be split into short lanes that are processed in parallel. Each lane's
register is then advanced past the remaining lanes of its string, and the registers are combined with XOR.
"""

from collections.abc import Sequence

import numpy as np

# The bit-reversed Castagnoli polynomial, and the constant that TFRecord adds to a rotated CRC to mask it.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

# Each lane holds 2^_LANE_POWER four-byte words.
_LANE_POWER = 4
_LANE_BYTES = 4 << _LANE_POWER


class Crc32c:
    """Computes CRC-32C with lookup tables, one per register half, that advance a register past 2^k zero words."""

    def __init__(self):
        tables = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
        seed = 0xFFFFFFFF
        for _ in range(32):
            tables = (tables >> 1) ^ (tables & 1) * np.uint32(POLYNOMIAL)
            seed = (seed ^ POLYNOMIAL) << 1 | 1 if seed >> 31 else seed << 1
        self._tables = [tables]
        # This prefix takes a zeroed register to the CRC initial value, so leading zero padding has no effect.
        self._seed = seed.to_bytes(4, "little")

    def __call__(self, payloads: Sequence[bytes]) -> np.ndarray:
        """Return the checksum of each payload."""
        padded = [
            bytes(-(len(payload) + 4) % _LANE_BYTES) + self._seed + payload
            for payload in payloads
        ]
        n_lanes = np.fromiter(map(len, padded), np.int64, len(padded)) // _LANE_BYTES
        lanes = np.frombuffer(b"".join(padded), "<u4").reshape(-1, 1 << _LANE_POWER)
        registers = np.zeros(len(lanes), np.uint32)
        for words in lanes.T:
            registers = self._moved(registers ^ words, 0)
        end_offsets = np.cumsum(n_lanes)
        remaining_lanes = np.repeat(end_offsets, n_lanes) - 1 - np.arange(len(lanes))
        for bit in range(int(remaining_lanes.max(initial=0)).bit_length()):
            lanes_to_advance = np.flatnonzero(remaining_lanes >> bit & 1)
            registers[lanes_to_advance] = self._moved(
                registers[lanes_to_advance], _LANE_POWER + bit
            )
        return ~np.bitwise_xor.reduceat(registers, end_offsets - n_lanes)

    def masked(self, payloads: Sequence[bytes]) -> list[bytes]:
        """Return checksums masked for storage: rotated and offset so that CRCs of data containing CRCs stay reliable."""
        checksums = self(payloads)
        return (
            ((checksums >> 15 | checksums << 17) + np.uint32(MASK_DELTA))
            .astype("<u4")
            .view("V4")
            .tolist()
        )

    def _moved(self, registers: np.ndarray, power: int) -> np.ndarray:
        while len(self._tables) <= power:
            self._tables.append(self._moved(self._tables[-1], len(self._tables) - 1))
        low_table, high_table = self._tables[power]
        return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)
