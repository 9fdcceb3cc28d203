"""URL allowlist and blocklist filtering with bit-parallel glob matching.

All rules are compiled into a single automaton with one bit per state, packed into 64-bit words.
One shift and two masks advance every rule by one byte of the URL (the Shift-And algorithm of
Baeza-Yates and Gonnet, 1992). Matching is linear in the URL length regardless of wildcards and
requires no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    expr,
    lit,
    regexp_extract,
    translate,
)

from chandlery.llm.batches import get_bytes_and_offsets

ALLOW, BLOCK = "allow", "block"

# The masks are sent to every task and use 64 bytes per state, so this caps them at 64 MB.
MAX_STATES = 1 << 20

_STATE_WORDS_AT_ONCE = 1 << 16
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# A canonical URL is "." + host + this delimiter + path. Neither host nor path can contain it.
_HOST_END = "#"

_BYTES = np.arange(256)
_NO_BYTE = _BYTES < 0
_WITHIN_PART = _BYTES != ord(_HOST_END)
_WITHIN_CHARACTER = _BYTES & 0xC0 == 0x80


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix.

    In both host and path, ``*`` matches any characters and ``?`` matches exactly one. If several
    rules match a URL, the highest ``priority`` wins, then the longest rule, then the first listed.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or _HOST_END in self.name:
            raise ValueError(
                f"A rule must allow or block, and cannot contain {_HOST_END}: {self}"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path

    def states(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return byte masks for each state's incoming transition and self-loop."""
        states = [(_NO_BYTE, _NO_BYTE)]
        for byte in (
            b"*." + self.host.encode().lower() + f"{_HOST_END}{self.path}*".encode()
        ):
            if byte == ord("*"):
                states[-1] = (states[-1][0], _WITHIN_PART)
            elif byte == ord("?"):
                states.append((_WITHIN_PART & ~_WITHIN_CHARACTER, _WITHIN_CHARACTER))
            else:
                states.append((_BYTES == byte, _NO_BYTE))
        return states


class Automaton:
    """Rules compiled to Shift-And masks in precedence order, so the lowest accepting bit wins."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = sorted(rules, key=lambda rule: (-rule.priority, -len(rule.name)))
        self._ends = np.cumsum(
            [len(rule.states()) for rule in self.rules], dtype=np.int64
        )
        if (num_states := self._ends.max(initial=0)) > MAX_STATES:
            raise ValueError(
                f"The rules have more than {MAX_STATES} states; apply them in parts"
            )
        self._enter, self._stay = np.zeros((2, 256, num_states // 64 + 1), np.uint64)
        self._initial, self._final = np.zeros((2, num_states // 64 + 1), np.uint64)
        state = 0
        for rule in self.rules:
            self._initial[state // 64] |= np.uint64(1 << state % 64)
            for enter_mask, loop_mask in rule.states():
                word = state // 64
                bit = np.uint64(1 << state % 64)
                self._enter[enter_mask, word] |= bit
                self._stay[loop_mask, word] |= bit
                state += 1
            self._final[word] |= bit

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the best matching rule indices for a batch of URLs sorted by ascending length."""
        active = np.tile(self._initial, (len(starts), 1))
        finished_counts = np.searchsorted(lengths, np.arange(lengths[-1]), side="right")
        for position, first_pending in enumerate(finished_counts):
            byte = data[starts[first_pending:] + position]
            states = active[first_pending:]
            shifted = states << 1
            shifted[:, 1:] |= states[:, :-1] >> 63
            states &= self._stay[byte]
            states |= shifted & self._enter[byte]
        active &= self._final
        word = (active != 0).argmax(axis=1)
        bits = active[np.arange(len(active)), word]
        low_bit = 64 * word + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits, np.searchsorted(self._ends, low_bit, side="right"), len(self.rules)
        )

    def winners(self, canonical_urls: pa.Array) -> np.ndarray:
        """Return the index of each URL's best match in ``rules``, or ``len(rules)`` if none."""
        data, offsets = get_bytes_and_offsets(canonical_urls)
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths)
        rule_indices = np.empty(len(lengths), np.int64)
        batch_size = max(1, _STATE_WORDS_AT_ONCE // len(self._initial))
        for start in range(0, len(lengths), batch_size):
            rows = length_order[start : start + batch_size]
            rule_indices[rows] = self._run(data, offsets[rows], lengths[rows])
        return rule_indices


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. All rows are preserved,
    and existing columns with any of these four names are overwritten.
    """
    automaton = Automaton(rules)
    outcomes = [(rule.name, rule.verdict) for rule in automaton.rules] + [
        (None, default)
    ]

    @arrow_udf("rule string, verdict string")
    def match_rule(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = pa.array(
            outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )
        for canonical_urls in batches:
            yield lookup.take(automaton.winners(canonical_urls))

    url = expr("coalesce(string(url), '')")
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    outcome = match_rule(concat(lit("."), "host", lit(_HOST_END), "path"))
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns({"rule": outcome["rule"], "verdict": outcome["verdict"]})
