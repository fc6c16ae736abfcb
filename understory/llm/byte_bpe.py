"""Tokenization with a ``tokenizers`` file, with a fast path for plain byte-level BPE."""

from __future__ import annotations

import itertools
import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from understory.llm.arrays import iter_text_blocks

# The regex that the byte-level pre-tokenizer uses to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches characters outside long-stable Unicode blocks, which the two regex engines may classify
# differently, and non-ASCII whitespace followed by more whitespace.
TIKTOKEN_UNSAFE_PATTERN = (
    r"[^\x{0}-\x{52F}\x{1E00}-\x{206F}\x{20A0}-\x{27FF}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}"
    r"\x{AC00}-\x{D7A3}\x{FE00}-\x{FE0F}\x{FF00}-\x{FFFD}\x{1F300}-\x{1FAFF}]"
    r"|[\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][\s\v\x{85}\pZ]"
)
# The fast path is quadratic in the length of a word or whitespace run.
MAX_FAST_RUN_LENGTH = 2_000
WORD_BOUNDARY = re.compile(r"(?<=\w) (?=\w)")
PART_CHARS = 1 << 16


class Encoder(NamedTuple):
    """Produces exactly the token ids of ``tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE whose ids follow its merge order can also run on ``tiktoken``, which is several
    times faster. Eligible texts take that fast path; all others fall back to ``tokenizers``.
    """

    tokenizer: Tokenizer
    fast: tiktoken.Encoding | None

    @classmethod
    def load(cls, path: str) -> Encoder:
        """Load a tokenizer file, disabling any configured truncation or padding."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ranks = _merge_ranks(json.loads(tokenizer.to_str()))
        if ranks is None:
            return cls(tokenizer, None)
        options = {
            "pat_str": WORD_PATTERN,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return cls(tokenizer, tiktoken.Encoding("byte_bpe", **options))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be null."""
        return [
            (
                self.fast.encode_to_numpy(text, disallowed_special=())
                if use_fast_path
                else self._encode_in_parts(text)
            )
            for text, use_fast_path in zip(texts.to_pylist(), self._ordinary(texts))
        ]

    def _encode_in_parts(self, text: str) -> np.ndarray:
        """Encode with ``tokenizers``, chunking long texts at word boundaries to limit memory use."""
        offsets = [0]
        while self.fast and (
            boundary := WORD_BOUNDARY.search(text, offsets[-1] + PART_CHARS)
        ):
            offsets.append(boundary.start())
        chunks = (
            text[start:end] for start, end in itertools.pairwise([*offsets, len(text)])
        )
        ids = (
            self.tokenizer.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks
        )
        return np.fromiter(itertools.chain.from_iterable(ids), np.uint32)

    def _ordinary(self, texts: pa.Array) -> np.ndarray:
        if self.fast is None:
            return np.zeros(len(texts), bool)
        needs_fallback = pc.match_substring_regex(texts, TIKTOKEN_UNSAFE_PATTERN)
        for token in self.tokenizer.get_added_tokens_decoder().values():
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(texts, token.content)
            )
        eligible = ~needs_fallback.to_numpy(zero_copy_only=False)
        start_row = 0
        for block in iter_text_blocks(texts):
            is_whitespace = block.data <= ord(" ")
            for runs in map(block.runs_of, (is_whitespace, ~is_whitespace)):
                long_runs = runs.starts[runs.ends - runs.starts > MAX_FAST_RUN_LENGTH]
                eligible[
                    start_row + np.searchsorted(block.offsets, long_runs, "right") - 1
                ] = False
            start_row += len(block)
        return eligible


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if the ids are not plain byte-level BPE ranks."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or config["normalizer"]
        or any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
    ):
        return None
    # Printable bytes map to their own code points; the rest map to code points starting at 256.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}

    vocab = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    in_merge_order = np.all(np.diff([vocab[token] for token in merged]) > 0)
    if not (in_merge_order and char_to_byte.keys() <= vocab.keys()):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }
