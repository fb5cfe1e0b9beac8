"""Byte-pair encoding (BPE) as a finite-state transducer, and an incremental UTF-8 decoder for detokenization."""

import struct
from os.path import commonprefix

MAX_TRANSITIONS = 400_000

Tokens = tuple[bytes, ...]


class MergeTransducer:
    """Encodes bytes in a single left-to-right pass, emitting the same token ids as rank-ordered BPE merging.

    Merges never cross a token boundary, so the bytes before a boundary can be tokenized independently. A
    nondeterministic transducer could track each candidate start of the current token and discard it once its bytes
    are no longer a token prefix. This is the deterministic equivalent: a state is the bytes read but not yet emitted,
    and represents all remaining candidates. Tokens are emitted as soon as they are a common prefix of all
    candidates, so the lookahead is bounded by the vocabulary.

    There are too many states to precompute, so transitions are built lazily. The cache is reset when it reaches
    ``max_transitions``, which does not affect the output.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = MAX_TRANSITIONS):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._unfinished = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._forget()

    def run(self, piece: bytes) -> bytes:
        """Encode ``piece`` as little-endian 32-bit token ids. A piece in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return self._ids((piece,))
        state, output = 0, []
        for byte in piece:
            state, emitted = self._transitions.get(state + byte) or self._build(
                state, byte
            )
            output.append(emitted)
        output.append(self._final_output[state >> 8])
        return b"".join(output)

    @property
    def lookahead(self) -> int:
        """Maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._pending))

    def _forget(self) -> None:
        # State ids are multiples of 256, so state + byte is a unique transition key.
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._states, self._pending, self._final_output = {b"": 0}, [b""], [b""]
        self._parses: dict[bytes, Tokens] = {b"": ()}

    def _build(self, state: int, byte: int) -> tuple[int, bytes]:
        pending = self._pending[state >> 8]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._state(pending)
        buffer = pending + bytes((byte,))
        candidates = [
            self._parse(buffer[:split])
            for split in range(len(buffer))
            if buffer[split:] in self._unfinished
        ]
        common_tokens = commonprefix([*candidates, self._parse(buffer)])
        transition = self._state(buffer[sum(map(len, common_tokens)) :]), self._ids(
            common_tokens
        )
        self._transitions[state + byte] = transition
        return transition

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending) << 8
            self._pending.append(pending)
            self._final_output.append(self._ids(self._parse(pending)))
        return self._states[pending]

    def _parse(self, pending: bytes) -> Tokens:
        """Tokenize ``pending``, assuming it ends on a token boundary. Merge by lowest rank, then leftmost position."""
        if pending not in self._parses:
            parts = [pending[pos : pos + 1] for pos in range(len(pending))]
            ranks = self._ranks
            while merges := [
                (ranks[pair], pos)
                for pos, pair in enumerate(map(bytes.__add__, parts, parts[1:]))
                if pair in ranks
            ]:
                _, pos = min(merges)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._parses[pending] = tuple(parts)
        return self._parses[pending]

    def _ids(self, tokens: Tokens) -> bytes:
        return struct.pack(f"<{len(tokens)}i", *map(self._ranks.__getitem__, tokens))


class Utf8Stream:
    """Incremental UTF-8 decoder for byte chunks, such as tokens, that may end mid-character.

    The bytes of an incomplete character are buffered between calls. Invalid sequences are replaced with U+FFFD,
    matching the result of decoding all bytes at once.
    """

    # After these lead bytes, UTF-8 allows only part of the range 0x80 to 0xBF.
    _SECOND_BYTE = {
        0xE0: (0xA0, 0xBF),
        0xED: (0x80, 0x9F),
        0xF0: (0x90, 0xBF),
        0xF4: (0x80, 0x8F),
    }

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any incomplete trailing sequence."""
        data = self._held + chunk
        buffered, remaining, low, high = 0, 0, 0x80, 0xBF
        # A lead byte resets the state machine, so the state depends only on the last three bytes.
        for byte in data[-3:]:
            if remaining and low <= byte <= high:
                buffered = buffered + 1
                remaining = remaining - 1
                low = 0x80
                high = 0xBF
            elif 0xC2 <= byte <= 0xF4:
                buffered = 1
                remaining = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                low, high = self._SECOND_BYTE.get(byte, (0x80, 0xBF))
            else:
                remaining = 0
        boundary = len(data) - (buffered if remaining else 0)
        self._held = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ends mid-character."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
