"""Re-Pair compression for a shard of token ids, with random-access decoding."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyworks.llm.tasks import lengths_to_offsets

# A rule costs three integers to store and saves one per occurrence.
MIN_PAIR_COUNT = 4
_HEADER = np.dtype([("count", "<u8"), ("width", "u1")])


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` and its production rules. Symbols below ``terminals`` are token ids; nonterminal
    ``terminals + r`` represents the pair ``rules[r]`` and expands to ``lengths[r]`` token ids.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray, min_gain: float = 0.01) -> "Grammar":
        """Replace frequent pairs with nonterminals until a pass shrinks the sequence by a ratio of at most ``min_gain``.

        Each pass replaces many pairs at once. When two pairs overlap, the more frequent one takes priority, as it
        would in sequential Re-Pair.
        """
        sequence = token_ids.astype(np.int64)
        num_terminals = int(sequence.max(initial=0)) + 1
        lengths = np.ones(num_terminals, np.int64)
        rules = [np.empty((0, 2), np.int64)]
        while len(sequence) > MIN_PAIR_COUNT:
            positions, rule_ids, pairs = _find_replaceable_pairs(sequence, len(lengths))
            sequence[positions] = len(lengths) + rule_ids
            sequence = np.delete(sequence, positions + 1)
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if len(positions) <= min_gain * len(sequence):
                break
        return cls(
            num_terminals, np.concatenate(rules), lengths[num_terminals:], sequence
        )

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using the stored lengths to expand only overlapping symbols."""
        first = np.searchsorted(self._starts, start, "right") - 1
        last = np.searchsorted(self._starts, stop)
        base_offset = self._starts[first]
        symbols = self.sequence[first:last]
        offsets = self._starts[first:last] - base_offset
        token_ids = np.empty(self._starts[last] - base_offset, np.int64)
        while len(symbols):
            token_ids[offsets] = symbols
            to_expand = np.flatnonzero(symbols >= self.terminals)
            (left, right), offsets = (
                self.rules.take(symbols[to_expand] - self.terminals, axis=0).T,
                offsets[to_expand],
            )
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self._widths[left]])
        return token_ids[start - base_offset : stop - base_offset]

    def to_fields(self) -> dict[str, int | bytes]:
        """Serialize the grammar, bit-packing each array to the width of its largest value."""
        packed = {
            name: _pack_bit_planes(getattr(self, name).ravel())
            for name in ("rules", "lengths", "sequence")
        }
        return {"terminals": self.terminals} | packed

    @classmethod
    def from_fields(cls, fields: dict) -> "Grammar":
        """Deserialize a grammar from the output of :meth:`to_fields`."""
        rules, lengths, sequence = (
            _unpack_bit_planes(fields[name])
            for name in ("rules", "lengths", "sequence")
        )
        return cls(fields["terminals"], rules.reshape(-1, 2), lengths, sequence)

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self._widths[self.sequence])


def _find_replaceable_pairs(
    sequence: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping frequent pairs, the new rule id for each position, and the new rules."""
    pair_ids, counts = _dense_rank_with_counts(
        sequence[:-1] * num_symbols + sequence[1:], num_symbols * num_symbols
    )
    priority = np.where(
        counts >= MIN_PAIR_COUNT, counts * len(counts) + np.arange(len(counts)), 0
    )[pair_ids]
    is_local_max = priority > 0
    is_local_max[1:] &= priority[1:] >= priority[:-1]
    is_local_max[:-1] &= priority[:-1] >= priority[1:]
    positions = np.flatnonzero(is_local_max)
    # Adjacent pairs tie only within a run of the same symbol. Keep every other pair there to avoid overlaps.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    positions = positions[(positions - run_starts) & 1 == 0]
    is_frequent = (
        np.bincount(pair_ids[positions], minlength=len(counts)) >= MIN_PAIR_COUNT
    )
    positions = positions[is_frequent[pair_ids[positions]]]
    rule_ids = (np.cumsum(is_frequent) - 1)[pair_ids[positions]]
    rule_positions = np.empty(np.count_nonzero(is_frequent), np.int64)
    rule_positions[rule_ids] = positions
    return (
        positions,
        rule_ids,
        np.column_stack([sequence[rule_positions], sequence[rule_positions + 1]]),
    )


def _dense_rank_with_counts(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's dense rank and the count of each distinct value. Sorting values with their index packed
    into the low bits is several times faster than the argsort used by ``np.unique``."""
    index_bits = len(values).bit_length()
    if upper_bound.bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True, return_counts=True)[1:]
    sort_keys = values << index_bits
    sort_keys |= np.arange(len(values))
    sort_keys.sort()
    sorted_values = sort_keys >> index_bits
    counts = np.diff(
        np.flatnonzero(sorted_values[1:] != sorted_values[:-1]),
        prepend=-1,
        append=len(values) - 1,
    )
    sort_keys &= (1 << index_bits) - 1
    ranks = np.empty_like(values)
    ranks[sort_keys] = np.repeat(np.arange(len(counts)), counts)
    return ranks, counts


def _pack_bit_planes(values: np.ndarray) -> bytes:
    """Encode the values as a header followed by one bit plane per bit position."""
    bit_width = int(values.max(initial=0)).bit_length()
    downcast_values = values.astype(np.min_scalar_type((1 << bit_width) - 1))
    planes = (
        np.packbits(downcast_values & (1 << bit) != 0).tobytes()
        for bit in range(bit_width)
    )
    return b"".join([np.array((len(values), bit_width), _HEADER).tobytes(), *planes])


def _unpack_bit_planes(packed: bytes) -> np.ndarray:
    count, bit_width = np.frombuffer(packed, _HEADER, 1)[0].item()
    planes = np.frombuffer(packed, np.uint8, offset=_HEADER.itemsize).reshape(
        bit_width, (count + 7) // 8
    )
    values = np.zeros(count, np.min_scalar_type((1 << bit_width) - 1))
    for plane in planes[::-1]:
        values += values
        values |= np.unpackbits(plane, count=count)
    return values.astype(np.int64)
