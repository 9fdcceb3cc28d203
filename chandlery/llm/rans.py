"""A static range asymmetric numeral system (rANS) codec for token ids.

Ids are split into blocks that share a frequency table but are otherwise independent. Within a
block, several interleaved coders write to one stream (Giesen, "Interleaved Entropy Coders", 2014).
Each step is therefore vectorized across all coders and blocks in a few array operations.
"""

import zlib
from typing import NamedTuple

import numpy as np

from chandlery.llm.tokens import ID

LANES = 32
BLOCK_IDS = 32_768

# Coder states stay in [2**31, 2**63); renormalization reads or writes 32 bits at a time.
_STATE_LOWER_BOUND = 1 << 31
_WORD_DTYPE = np.dtype("<u4")


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


class EncodedIds(NamedTuple):
    """``n_ids`` token ids, encoded using the ``frequencies`` of the ``symbols``.

    Each block has a checkpoint (its offset into ``words`` and the ``states`` of its ``LANES``
    coders) and a checksum (the CRC-32 of its ids).
    """

    n_ids: int
    symbols: np.ndarray
    frequencies: np.ndarray
    word_offsets: np.ndarray
    states: np.ndarray
    checksums: np.ndarray
    words: bytes


def _normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to a power of two, with a minimum frequency of 1."""
    total = 1 << max(16, len(counts).bit_length() + 4)
    scaled = 1 + counts * (total - len(counts)) // counts.sum()
    scaled[counts.argmax()] += total - scaled.sum()
    return scaled


def _compute_checksums(ids: np.ndarray) -> np.ndarray:
    blocks = np.split(ids.astype(ID, copy=False), range(BLOCK_IDS, len(ids), BLOCK_IDS))
    return np.array([zlib.crc32(block) for block in blocks])


def _compute_block_shape(n_ids: int) -> tuple[int, int, int]:
    """Return the (blocks, steps, lanes) shape needed to hold ``n_ids`` ids."""
    return -(-n_ids // BLOCK_IDS), -(-min(n_ids, BLOCK_IDS) // LANES), LANES


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode a non-empty array of token ids."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    frequencies = _normalize_frequencies(counts[symbols])
    scale_bits = int(frequencies.sum()).bit_length() - 1

    # Pad the last block with a symbol of probability 1, which leaves the coder state unchanged.
    pad_symbol = len(counts)
    freq_table, cum_freq_table = np.zeros((2, pad_symbol + 1), np.uint64)
    freq_table[symbols], freq_table[pad_symbol] = frequencies, 1 << scale_bits
    cum_freq_table[symbols] = frequencies.cumsum() - frequencies
    padded_ids = np.full(_compute_block_shape(len(ids)), pad_symbol, np.uint32)
    padded_ids.reshape(-1)[: len(ids)] = ids

    states = np.full((len(padded_ids), LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(padded_ids.shape, _WORD_DTYPE)
    is_written = np.empty(padded_ids.shape, bool)
    for step in reversed(range(padded_ids.shape[1])):
        symbol = padded_ids[:, step].astype(np.intp)
        freq = freq_table[symbol]
        is_written[:, step] = needs_renorm = states >= freq << (63 - scale_bits)
        words[:, step] = states
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> 32, states), freq
        )
        states = (quotient << scale_bits) + remainder + cum_freq_table[symbol]
    word_counts = is_written.sum(axis=(1, 2))
    checkpoints = word_counts.cumsum() - word_counts, states.ravel().astype(np.int64)
    stream = words[is_written].tobytes()
    return EncodedIds(
        len(ids), symbols, frequencies, *checkpoints, _compute_checksums(ids), stream
    )


def decode(encoded: EncodedIds, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, reading only the blocks that overlap the range."""
    stop = encoded.n_ids if stop is None else min(stop, encoded.n_ids)
    blocks = slice(start // BLOCK_IDS, -(-stop // BLOCK_IDS))
    base_offset = blocks.start * BLOCK_IDS
    n_ids = min(encoded.n_ids, blocks.stop * BLOCK_IDS) - base_offset

    freq_table = encoded.frequencies.astype(np.uint64)
    cum_freq_table = freq_table.cumsum() - freq_table
    slot_to_symbol_idx = np.repeat(np.arange(len(freq_table)), encoded.frequencies)
    scale_bits = len(slot_to_symbol_idx).bit_length() - 1
    words = np.frombuffer(encoded.words or bytes(_WORD_DTYPE.itemsize), _WORD_DTYPE)

    states = encoded.states.reshape(-1, LANES)[blocks].astype(np.uint64)
    read_offsets = encoded.word_offsets[blocks, None] - 1
    padded_ids = np.empty(_compute_block_shape(n_ids), ID)
    for step in range(padded_ids.shape[1]):
        slot = states & ((1 << scale_bits) - 1)
        symbol_idx = slot_to_symbol_idx[slot.view(np.int64)]
        padded_ids[:, step] = encoded.symbols[symbol_idx]
        states = (
            freq_table[symbol_idx] * (states >> scale_bits)
            + slot
            - cum_freq_table[symbol_idx]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        read_offsets = read_offsets[:, -1:] + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm, states << 32 | words.take(read_offsets, mode="clip"), states
        )
    ids = padded_ids.reshape(-1)[:n_ids]
    if len(
        corrupt_blocks := np.flatnonzero(
            _compute_checksums(ids) != encoded.checksums[blocks]
        )
    ):
        raise CorruptBlockError(
            f"Block {blocks.start + corrupt_blocks[0]} fails its checksum"
        )
    return ids[start - base_offset : stop - base_offset]
