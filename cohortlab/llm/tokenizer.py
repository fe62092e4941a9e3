"""A byte-level BPE tokenizer that is loaded from a rank file and can be serialized to executors."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by the published byte-level vocabularies. The alternatives without a lookahead are
# grouped so that the encoder matches them with a single automaton instead of backtracking through them.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

_SEGMENT_CHARACTERS = 50_000
_UP_TO_LAST_WORD_END = re.compile(r".*\S(?=[ \t\r\n])", re.DOTALL)


@dataclass(frozen=True)
class Tokenizer:
    """Holds the contents of a rank file (one base64 token and its id per line), so executors need no local copy."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Self:
        """Load a rank file, defaulting to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}."
            )
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The encoder, built once per process. No special tokens are registered, so they encode as ordinary text."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, which is the first id after the vocabulary."""
        return self.encoding.n_vocab

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids and append ``end_of_text``."""
        token_ids = []
        for segment in _split_segments(text):
            token_ids += self.encoding.encode_ordinary(segment)
        return [*token_ids, self.end_of_text]


def _split_segments(text: str) -> Iterator[str]:
    """Split a text into bounded segments, at word boundaries if possible, as the encoder fails on very long runs."""
    start = 0
    while len(text) - start > _SEGMENT_CHARACTERS:
        match = _UP_TO_LAST_WORD_END.match(text, start, start + _SEGMENT_CHARACTERS)
        end = match.end() if match else start + _SEGMENT_CHARACTERS
        yield text[start:end]
        start = end
    yield text[start:]
