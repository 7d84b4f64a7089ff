"""Byte-pair encoding (BPE) using dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of that pair's
bytes. Removing the last token from a prefix's encoding therefore gives the encoding of a shorter prefix, and
exactly one of the tokens ending a prefix can follow the last token of the preceding bytes. Storing the last
token of each prefix is thus enough to recover the encodings of all prefixes.
"""

from collections.abc import Mapping
from functools import cached_property
from math import inf

import ahocorasick

# Start-of-sequence sentinel.
_START = -1

# Each cached token pair uses about 100 bytes.
_PAIR_CACHE_SIZE = 500_000


class Vocabulary:
    """Ranked BPE tokens, where the lowest-ranked pair merges first. Bytes are stored as Latin-1 strings."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for each byte")
        self.ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.verdicts: dict[int, bool] = {}
        self._histories: dict[int, list[tuple[float, str, str]]] = {}

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds the tokens ending at each byte, longest first, with their lengths."""
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            automaton.add_word(token, (rank, len(token)))
        automaton.make_automaton()
        return automaton

    def judge(self, left: int, right: int) -> bool:
        """Return whether ``right`` can follow ``left`` in an encoding, caching the result in ``verdicts``."""
        if len(self.verdicts) >= _PAIR_CACHE_SIZE:
            self.verdicts.clear()
        is_reachable = self._history(right)[-1][1] == self.tokens[right]
        is_valid = self.verdicts[left << 24 | right] = is_reachable and (
            left == _START or self._stay_apart(left, right)
        )
        return is_valid

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in rank order and return True if no merge crosses their boundary."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, left_edge), (right_rank, right_edge, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self.ranks.get(left_edge + right_edge, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_edge = next(left_steps)
            else:
                right_rank, right_edge, _ = next(right_steps)

    def _history(self, token_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) for each step of merging a token's bytes."""
        if token_id not in self._histories:
            parts, history = list(self.tokens[token_id]), []
            while True:
                merges = (
                    (self.ranks.get(parts[i] + parts[i + 1], inf), i)
                    for i in range(len(parts) - 1)
                )
                rank, i = min(merges, default=(inf, 0))
                history.append((rank, parts[0], parts[-1]))
                if rank == inf:
                    break
                parts[i : i + 2] = [self.tokens[rank]]
            self._histories[token_id] = history
        return self._histories[token_id]


class PrefixTable:
    """Exact BPE encodings of every prefix of a byte buffer, updated incrementally on appends and edits."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.data = bytearray()
        self._last = [_START]

    def append(self, data: bytes) -> None:
        """Append bytes to the buffer, leaving existing table entries unchanged."""
        vocabulary = self._vocabulary
        last_tokens = self._last
        scan_start = max(0, len(self.data) + 1 - vocabulary.longest)
        next_end = len(self.data) - scan_start
        self.data += data
        get_cached = vocabulary.verdicts.get
        for end, (token_id, length) in vocabulary.endings.iter(
            self.data[scan_start:].decode("latin-1")
        ):
            if end == next_end:
                is_valid = get_cached(last_tokens[-length] << 24 | token_id)
                if (
                    is_valid
                    or is_valid is None
                    and vocabulary.judge(last_tokens[-length], token_id)
                ):
                    last_tokens.append(token_id)
                    next_end += 1

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Replace the bytes from ``start`` to ``stop`` with ``data``.

        Each entry depends only on a window of bytes and entries bounded by the maximum token length. Once a
        full window of recomputed entries after the edit is unchanged, the remaining entries are reused.
        """
        tail = self.data[stop:]
        tail_entries = self._last[stop + 1 :]
        del self.data[start:], self._last[start + 1 :]
        self.append(data)
        step = self._vocabulary.longest
        for offset in range(step, len(tail) + step, step):
            self.append(tail[offset - step : offset])
            if self._last[-step:] == tail_entries[offset - step : offset]:
                self.data += tail[offset:]
                self._last += tail_entries[offset:]
                return

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token IDs for the first ``length`` bytes, or for the whole buffer by default."""
        tokens = self._vocabulary.tokens
        last_tokens = self._last
        ids = []
        end = len(self.data) if length is None else length
        while end:
            ids.append(last_tokens[end])
            end -= len(tokens[last_tokens[end]])
        ids.reverse()
        return ids
