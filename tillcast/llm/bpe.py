"""Byte-level BPE as a deterministic finite automaton (DFA) whose transitions are labelled with tokens.

The DFA starts as a single state that accepts any sequence of single-byte tokens. Each merge, in rank order, adds a
transition for the merged token and a state after the left token that rejects the right token. The final DFA
accepts exactly the token sequences that BPE can produce, so every word has a unique path
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
"""

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.llm.arrays import to_binary_array, flatten_bytes, flatten_lists
from tillcast.llm.chunks import (
    new_compact_memo,
    make_memoized_encoder,
    are_chunk_safe,
    with_token_ids,
)
from tillcast.llm.frames import sanitize_text, with_computed

START, NO_TOKEN = 0, -1
# Each state's transitions are stored in 256-bit blocks.
BLOCK_BYTES = 32
# Vocabulary files store these bytes as is and map all others, in order, to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_UNPRINTABLE_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(CODEPOINT_TO_UNPRINTABLE_BYTE).encode("latin-1")


class _EquivalenceClasses:
    """Groups of tokens that are equivalent under the merges so far and share a transition table row or column."""

    def __init__(self, n_tokens: int, members: Sequence[int]):
        self.of, self.sizes = [NO_TOKEN] * n_tokens, [0]
        for token in members:
            self.add(token, 0)

    def add(self, token: int, class_id: int) -> None:
        self.of[token] = class_id
        self.sizes[class_id] += 1

    def isolate(self, token: int) -> tuple[int, int]:
        """Put ``token`` in a singleton class and return its old and new class ids."""
        old_class = self.of[token]
        if self.sizes[old_class] > 1 or old_class == START:
            self.sizes[old_class] -= 1
            self.sizes.append(0)
            self.add(token, len(self.sizes) - 1)
        return old_class, self.of[token]


def _deduplicate_blocks(arcs: np.ndarray) -> tuple[bytes, array, int]:
    """Return the distinct blocks of ``arcs``, each row's offsets into them, and the number of blocks per row."""
    padded = np.pad(arcs, ((0, 0), (0, -arcs.shape[1] % BLOCK_BYTES)))
    blocks = to_binary_array(
        padded.ravel(), np.arange(0, padded.size + 1, BLOCK_BYTES)
    ).dictionary_encode()
    block_starts = array("i", (blocks.indices.to_numpy() * BLOCK_BYTES).tobytes())
    return (
        flatten_bytes(blocks.dictionary)[0].tobytes(),
        block_starts,
        padded.shape[1] // BLOCK_BYTES,
    )


@dataclass(frozen=True)
class TokenAutomaton:
    """DFA transition tables. Transitions with the same label share a target state, so each needs only one bit.

    Every Python worker holds a copy of the tables, so the bit blocks, most of which repeat, are deduplicated.
    """

    labels: list[bytes]
    arcs: bytes
    block_starts: Sequence[int]
    row_blocks: int
    column: Sequence[int]
    target: Sequence[int]
    longest: dict[bytes, int]

    @classmethod
    def compile(
        cls, labels: list[bytes], merges: Sequence[tuple[int, int, int]]
    ) -> "TokenAutomaton":
        """Build the DFA from ``(left, right, merged)`` merges in rank order. ``labels`` maps token ids to bytes."""
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        if len(byte_tokens) != 256:
            raise ValueError("The vocabulary must hold each of the 256 bytes once.")
        states = _EquivalenceClasses(len(labels), byte_tokens)
        columns = _EquivalenceClasses(len(labels), byte_tokens)
        arcs = np.zeros((1, 1), np.uint8)
        arcs[START, 0] = 1
        seen_tokens = set(byte_tokens)
        for left, right, merged in merges:
            if merged in seen_tokens or not {left, right} <= seen_tokens:
                raise ValueError(
                    f"The merge into {labels[merged]!r} is repeated or ranks before one of its parts."
                )
            seen_tokens.add(merged)
            left_state = states.of[left]
            right_state = states.of[right]
            bit = columns.of[right]
            if (
                NO_TOKEN in (left_state, right_state)
                or not arcs[left_state, bit >> 3] >> (bit & 7) & 1
            ):
                continue
            if (
                len(states.sizes) == len(arcs)
                or len(columns.sizes) == 8 * arcs.shape[1]
            ):
                arcs = np.pad(arcs, ((0, 2048), (0, 256)))
            states.add(merged, right_state)
            _, new_state = states.isolate(left)
            arcs[new_state] = arcs[left_state]
            _, new_bit = columns.isolate(right)
            if new_bit != bit:
                arcs[:, new_bit >> 3] |= (arcs[:, bit >> 3] >> (bit & 7) & 1) << (
                    new_bit & 7
                )
            columns.add(merged, columns.of[left])
            arcs[new_state, new_bit >> 3] &= 0xFF ^ 1 << (new_bit & 7)
        arcs = arcs[: len(states.sizes), : (len(columns.sizes) + 7) // 8]
        usable_vocabulary = {
            label: token
            for token, label in enumerate(labels)
            if states.of[token] != NO_TOKEN
        }
        column = array("i", columns.of)
        target = array("i", states.of)
        return cls(
            labels,
            *_deduplicate_blocks(arcs),
            column,
            target,
            _find_longest_prefix_tokens(usable_vocabulary),
        )

    def path_of(self, word: bytes) -> list[int]:
        """Return the token ids on the unique DFA path for ``word``.

        Uses greedy longest-match with backtracking. Every prefix also has a unique path, so no position
        is reached twice and the running time is linear in the word length.
        """
        labels = self.labels
        arcs = self.arcs
        column = self.column
        target = self.target
        longest = self.longest
        path = []
        pos = 0
        word_length = len(word)
        block_starts = self.block_starts
        row_blocks = self.row_blocks
        while pos < word_length:
            end = pos + 1
            while end < word_length and word[pos : end + 1] in longest:
                end += 1
            token = longest[word[pos:end]]
            while True:
                if token == NO_TOKEN:
                    token = path.pop()
                    pos -= len(labels[token])
                else:
                    state = target[path[-1]] if path else START
                    bit = column[token]
                    if (
                        arcs[
                            block_starts[state * row_blocks + (bit >> 8)]
                            + (bit >> 3 & 31)
                        ]
                        >> (bit & 7)
                        & 1
                    ):
                        break
                token = longest[labels[token][:-1]]
            path.append(token)
            pos += len(labels[token])
        return path


def _find_longest_prefix_tokens(vocabulary: dict[bytes, int]) -> dict[bytes, int]:
    """Map every prefix of a vocabulary entry to the id of the longest token it starts with."""
    longest = {b"": NO_TOKEN}
    for label in vocabulary:
        for end in range(1, len(label) + 1):
            longest[label[:end]] = vocabulary.get(
                label[:end], longest[label[: end - 1]]
            )
    return longest


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. Encodes each special token as one id and never inserts tokens, truncates or pads."""

    automaton: TokenAutomaton
    special: dict[str, int]
    spellings: pa.LargeBinaryArray

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Compile a ``tokenizer.json``. Options that would change how it splits or merges raise ValueError."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        vocabulary = spec["model"]["vocab"]
        special_tokens = {
            added["content"]: added["id"] for added in spec["added_tokens"]
        }
        labels = [b""] * (max([*vocabulary.values(), *special_tokens.values()]) + 1)
        for token, token_id in vocabulary.items():
            labels[token_id] = (
                b"" if token in special_tokens else _token_to_bytes(token)
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        special_bytes = {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        token_bytes = pa.array(
            [special_bytes.get(i, label) for i, label in enumerate([*labels, b""])],
            "large_binary",
        )
        return cls(TokenAutomaton.compile(labels, merges), special_tokens, token_bytes)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with token ``ids``. Null or empty text yields an empty array."""
        return with_token_ids(docs, self.encode_chunks, text_col, self._new_memo)

    def decode(self, encoded_df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a ``decoded`` text column. Null arrays and null or unknown ids decode to the empty string."""
        token_bytes = self.spellings
        return with_computed(
            encoded_df,
            col(ids_col),
            lambda ids: [_decode_labels(token_bytes, ids)],
            "decoded string",
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Compute ``decode(encode(docs))`` in a single pass through the Python workers."""
        tokenize = make_memoized_encoder(
            docs.sparkSession, self.encode_chunks, self._new_memo
        )

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            ids = tokenize(texts)
            return [ids, _decode_labels(self.spellings, ids)]

        return with_computed(
            docs,
            sanitize_text(text_col),
            encode_and_decode,
            "ids array<int>, decoded string",
            drop=[text_col],
        )

    def encode_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        """Yield packed 32-bit token ids for each UTF-8 chunk, pre-tokenized as the tokenizer file specifies."""
        encode_word = self.automaton.path_of
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        alternatives = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        special_pattern = re.compile(f"({alternatives or '(?!)'})")
        for chunk in chunks:
            text = chunk.decode()
            if text.removeprefix(" ").isalpha() and not special_pattern.search(text):
                ids = encode_word(chunk)
            else:
                ids = []
                for part in special_pattern.split(text):
                    if part in self.special:
                        ids.append(self.special[part])
                    else:
                        for word, _ in pre_tokenizer.pre_tokenize_str(part):
                            ids += encode_word(_token_to_bytes(word))
            yield array("i", ids).tobytes()

    def _new_memo(self) -> np.ndarray:
        return new_compact_memo(len(self.automaton.labels))


def _decode_labels(
    token_bytes: pa.LargeBinaryArray, id_lists: pa.Array
) -> pa.StringArray:
    """Decode each id list, replacing invalid UTF-8 with U+FFFD. The last entry of ``token_bytes`` must be empty."""
    ids, list_offsets = flatten_lists(id_lists)
    empty_id = len(token_bytes) - 1
    data, byte_offsets = flatten_bytes(
        token_bytes.take(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id).astype(np.int32)
        )
    )
    texts = to_binary_array(data, byte_offsets[list_offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    merge_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_features = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": spec["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "merge options": any(model.get(option) for option in merge_options),
        "special tokens that depend on word boundaries": not are_chunk_safe(
            [token["content"] for token in added_tokens]
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        ),
    }
    if violations := [
        feature for feature, present in unsupported_features.items() if present
    ]:
        raise ValueError(
            f"Only plain byte-level BPE can be compiled; this tokenizer has {', '.join(violations)}."
        )
