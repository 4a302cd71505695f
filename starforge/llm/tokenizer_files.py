"""Count tokens and locate word boundaries using ``tokenizers`` or ``sentencepiece`` files."""

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
import sentencepiece
import tokenizers

# Unicode whitespace: Python's whitespace class minus the four information separators.
_SPACE = r"[^\S\x1c-\x1f]"
_NOT_SPACE = r"[\S\x1c-\x1f]"
_SPACED_WORD = re.compile(rf"{_SPACE}*+{_NOT_SPACE}++|{_SPACE}++")

_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32

# Maximum lookahead of a split pattern past the end of a word, e.g. for the contraction in "we'll".
_LOOKAHEAD = 4


class Tokenizer(Protocol):
    """A tokenizer that encodes without BOS or EOS tokens, truncation or padding."""

    margin: int
    """Maximum distance from a split point at which splitting a text can change word boundaries."""

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the token count, the word boundary offsets and the token count before each."""


def tokenizer_factory(path: str) -> Callable[[], Tokenizer]:
    """Read a ``.json`` or ``.model`` file into a factory that tasks can call without the file."""
    file = Path(path)
    if file.suffix == ".model":
        return partial(_SentencePieceTokenizer, file.read_bytes())
    if file.suffix == ".json":
        definition = file.read_text(encoding="utf-8")
        return partial(
            _JsonTokenizer, definition, _has_independent_words(json.loads(definition))
        )
    raise ValueError(f"{path} is neither a .json nor a .model file.")


def _has_independent_words(definition: dict) -> bool:
    """Return whether a word and its leading whitespace tokenize identically in any context."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in definition.get("added_tokens", ())
        )
    )


class _TokenCountCache(dict):
    """Caches token counts for the first short words a task sees, as frequent words appear early."""

    def __init__(self, count_fn: Callable[[str], int]):
        self._count = count_fn

    def __missing__(self, word: str) -> int:
        count = self._count(word)
        if len(self) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


def _count_whole(tokenizer: tokenizers.Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False))


class _JsonTokenizer:
    def __init__(self, definition: str, independent_words: bool):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._count_whole = partial(_count_whole, self._tokenizer)
        self._words = _TokenCountCache(self._count_whole) if independent_words else None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, text: str) -> int:
        if self._words is None:
            return self._count_whole(text)
        return sum(map(self._words.__getitem__, _SPACED_WORD.findall(text)))

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        word_ids = np.array(encoding.word_ids)
        token_indices = (
            np.flatnonzero((word_ids[1:] != word_ids[:-1]) & (starts[1:] >= ends[:-1]))
            + 1
        )
        token_indices = token_indices[starts[token_indices] < ends[token_indices]]
        return len(encoding), starts[token_indices], token_indices


class _SentencePieceTokenizer:
    margin = _LOOKAHEAD

    def __init__(self, serialized: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        # If any piece spans two words, no word boundary is reliable.
        splits_on_words = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._opens_word = np.array(
            [splits_on_words and piece.startswith("▁") for piece in pieces]
        )
        self._closes_word = np.array([not piece.endswith("▁") for piece in pieces])

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        encoding = self._processor.encode_as_offset_mapping(text)
        ids = np.array(encoding["ids"], np.int64)
        starts = np.array(encoding["offsets"], np.int64).reshape(-1, 2)[:, 0]
        token_indices = (
            np.flatnonzero(self._closes_word[ids[:-1]] & self._opens_word[ids[1:]]) + 1
        )
        return len(ids), starts[token_indices], token_indices
