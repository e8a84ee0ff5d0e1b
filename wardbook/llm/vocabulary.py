"""Tokenizer loading and pre-tokenization, which splits words before the BPE merges."""

from __future__ import annotations

import os
import re
import string

from tokenizers import Tokenizer

_LATIN = map(chr, range(0x41, 0x250))
_LATIN_LETTERS = "".join(filter(str.isalpha, _LATIN))
# An apostrophe may begin a contraction; any run of other punctuation is one pre-token.
PUNCTUATION = string.punctuation.replace("'", "")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `directory` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a `tokenizers` JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PreTokenSplitter:
    """Normalises a word and splits it into pre-tokens in the vocabulary's encoding.

    Most words are Latin letters with an optional leading space or trailing `PUNCTUATION`. These
    take a fast path through `spelling`, a translation table precomputed for `letters`. All other
    words fall back to the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._cutter = tokenizer.pre_tokenizer
        probes = {
            letter: self._by_tokenizer(f"a{letter}a") for letter in _LATIN_LETTERS
        }
        encodings = {
            letter: parts[0][1:-1]
            for letter, parts in probes.items()
            if len(parts) == 1
        }
        self.letters = "".join(encodings)
        self._plain = re.compile(f"( ?[{self.letters}]+)([{re.escape(PUNCTUATION)}]*)")
        self.spelling = str.maketrans(
            {**encodings, " ": self._by_tokenizer(" a")[0][:-1]}
        )

    def __call__(self, word: str) -> list[str]:
        if match := self._plain.fullmatch(word):
            letters = match[1].translate(self.spelling)
            return [letters, match[2]] if match[2] else [letters]
        return self._by_tokenizer(word)

    def _by_tokenizer(self, word: str) -> list[str]:
        if self._normalizer is not None:
            word = self._normalizer.normalize_str(word)
        if self._cutter is None:
            return [word]
        return [pre_token for pre_token, _ in self._cutter.pre_tokenize_str(word)]


def compile_added_tokens_pattern(tokenizer: Tokenizer) -> re.Pattern[str]:
    """Compile a longest-first regex for added tokens, which always encode as a single token."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
