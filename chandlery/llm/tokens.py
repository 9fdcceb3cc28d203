"""Tokenize documents inside a Spark task.

Token ids are exchanged with Spark as binary values of little-endian unsigned 32-bit integers.

Tokenization is far slower than any downstream processing of the ids, and most words in a corpus
are repeats. Texts are therefore split at the tokenizer's own boundaries, and only pieces missing
from the worker's cache are tokenized. The ids are identical to those from tokenizing whole texts.
"""

import json
import os
import string
from array import array
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chandlery.llm.batches import get_bytes_and_offsets, from_bytes

ID = np.dtype("<u4")

# The tokenizer file is broadcast, so its size is capped.
MAX_TOKENIZER_BYTES = 128 << 20
# Maximum number of pieces cached per worker (up to about 80 MB).
REMEMBERED_PIECES = 500_000

_LONGEST_REMEMBERED = 24
_PIECES_AT_ONCE = 128

# Tokenizer steps that never cross a word boundary. The last two split on word boundaries.
_NORMALIZERS_BY_WORD = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_STEP = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_SPLITTERS = (
    {**_BYTE_STEP, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Bit flags for classifying bytes. No two-byte character from U+00C0 onward is whitespace.
_VISIBLE = 1
_LETTER = 2
_SPACE = 4
_STOP = 8
_TWO_BYTE_LEAD = 16
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = _VISIBLE
_KINDS[list(string.ascii_letters.encode())] |= _LETTER
_KINDS[list(b" \n")] = _SPACE
_KINDS[list(b".,")] |= _STOP
_KINDS[0xC3:0xE0] = _TWO_BYTE_LEAD


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets that are word boundaries.

    A boundary is a space or newline after a visible character, or a period or comma after a letter.
    """
    byte_flags = np.frombuffer(data.tobytes().translate(_KINDS.tobytes()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_flags[:-1] & (byte_flags[1:] >> 2) & (_VISIBLE | _LETTER)
    is_boundary[2:-1] |= (byte_flags[:-2] == _TWO_BYTE_LEAD) & (
        byte_flags[2:] == _SPACE
    )
    return is_boundary


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether splitting at ``_find_word_boundaries`` is known to preserve the token ids."""

    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            definition[section].get(list_key, [definition[section]])
            if definition.get(section)
            else []
        )

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and set(token["content"]).isdisjoint(" \n.,")

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            step in _NORMALIZERS_BY_WORD
            for step in get_steps("normalizer", "normalizers")
        )
        and any(splitter.items() <= first_step.items() for splitter in _WORD_SPLITTERS)
        and all(_BYTE_STEP.items() <= step.items() for step in remaining_steps)
        and all(map(is_split_safe, definition.get("added_tokens", ())))
    )


class DocumentEncoder:
    """Tokenize documents and append ``end_id`` to each.

    The tokenizer file is broadcast, so executors need no local copy. No other special tokens are
    added, and truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        if os.path.getsize(tokenizer_path) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{tokenizer_path} is too large for a tokenizer")
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = _supports_word_splitting(json.loads(definition))
        # Workers reuse a broadcast value across tasks, mutations included, so it serves as a cache.
        self._worker = spark.sparkContext.broadcast(
            {"definition": definition, "known": {}}
        )

    def _tokenizer(self) -> Tokenizer:
        worker_state = self._worker.value
        if "tokenizer" not in worker_state:
            # Avoid oversubscription: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["tokenizer"] = Tokenizer.from_str(worker_state["definition"])
            worker_state["tokenizer"].no_truncation()
            worker_state["tokenizer"].no_padding()
        return worker_state["tokenizer"]

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return (
            _find_word_boundaries(data)
            if self.by_word
            else np.zeros(len(data) + 1, bool)
        )

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece.

        Pieces are concatenated into batches because per-call overhead costs as much as a word.
        """
        data, offsets = get_bytes_and_offsets(pieces)
        is_batch_boundary = ~self._may_cut(data)[offsets]
        is_batch_boundary[::_PIECES_AT_ONCE] = True
        tokenizer = self._tokenizer()
        ids = array("I")
        token_starts = array("q")
        char_offset = 0
        for text in from_bytes(data, offsets[is_batch_boundary], pa.string()).tolist():
            encoded = tokenizer.encode(text, add_special_tokens=False)
            relative_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
            ids.fromlist(encoded.ids)
            token_starts.frombytes(
                (char_offset + np.minimum(relative_starts, len(text) - 1)).tobytes()
            )
            char_offset += len(text)
        piece_ends = np.append(0, pc.utf8_length(pieces).to_numpy().cumsum())
        return from_bytes(
            ids, np.searchsorted(token_starts, piece_ends) * ID.itemsize, pa.binary()
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        cache = self._worker.value["known"]
        texts = pieces.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(cache.get, texts)), pa.binary())
        is_cache_miss = ids.is_null().to_numpy(zero_copy_only=False)
        ids = pc.replace_with_mask(
            ids, is_cache_miss, self._tokenize(pieces.filter(is_cache_miss))
        )
        is_cacheable = pc.binary_length(pieces).to_numpy() <= _LONGEST_REMEMBERED
        rows_to_cache = np.flatnonzero(is_cache_miss & is_cacheable)[
            : REMEMBERED_PIECES - len(cache)
        ]
        cache.update(
            zip(
                texts[rows_to_cache],
                ids.take(rows_to_cache).to_numpy(zero_copy_only=False),
            )
        )
        return ids.cast(pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = self._may_cut(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = from_bytes(data, boundaries, pa.string()).dictionary_encode()
        id_bytes, offsets = get_bytes_and_offsets(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        offsets = offsets[np.searchsorted(boundaries, text_offsets)] // ID.itemsize
        ids = np.insert(id_bytes.view(np.uint32), offsets[1:], self.end_id)
        return ids.astype(ID, copy=False), offsets + np.arange(len(offsets))
