"""Exact token counting for byte-level BPE, skipping the merge step where possible.

A vocabulary string does not always encode to a single token, because the merge order may split it
differently. Every vocabulary string is therefore encoded once before the corpus is read. Pre-tokens
known to encode to a single token count as one, and only the rest go through the BPE merges.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer, pre_tokenizers

from wardbook.llm.expressions import text_or_empty
from wardbook.llm.tasks import BoundedCache, TextReader, map_texts
from wardbook.llm.vocabulary import (
    PreTokenSplitter,
    compile_added_tokens_pattern,
    load_tokenizer,
)

# Unicode White_Space characters. Whitespace after non-whitespace always starts a new pre-token.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(f"[{_SPACE}]*[^{_SPACE}]*")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row of `docs` in a single pass.

    Counts match the tokenizer's: no special tokens are added, and a special token within a text
    counts as one. Null and empty texts count as 0, long texts are not truncated, duplicate rows are
    counted independently, a null `doc_id` is preserved, and other columns are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    if not _is_byte_level(tokenizer):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, find_single_token_strings(tokenizer))
    )
    with_byte_counts = docs.select(
        "doc_id", "text", octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )
    return map_texts(
        with_byte_counts,
        partial(_make_token_counter, shared),
        "n_tokens long",
        ["doc_id", "n_bytes"],
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes as a single token in isolation."""
    tokenize = tokenizer.model.tokenize
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(string for string in vocab if len(tokenize(string)) == 1)


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(_WORD_PATTERN.fullmatch(token.content) for token in added_tokens)
    )


def _make_token_counter(shared: Broadcast) -> TextReader:
    tokenizer, single_token_strings = shared.value
    pre_tokenize = PreTokenSplitter(tokenizer)
    added_tokens_pattern = compile_added_tokens_pattern(tokenizer)
    tokenize = tokenizer.model.tokenize
    pre_token_cache = BoundedCache(lambda pre_token: len(tokenize(pre_token)))

    def count_word_tokens(word: str) -> int:
        parts = added_tokens_pattern.split(word)
        count = len(parts) - 1
        for part in parts:
            for pre_token in pre_tokenize(part):
                count += (
                    1
                    if pre_token in single_token_strings
                    else pre_token_cache[pre_token]
                )
        return count

    word_cache = BoundedCache(count_word_tokens)
    return lambda text: [
        (sum(map(word_cache.__getitem__, _WORD_PATTERN.findall(text))),)
    ]
