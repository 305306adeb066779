"""Pre-tokenization: split texts into the words that BPE merges apply to.

Texts are first split into *chunks* at positions that are word boundaries regardless of context.
Chunks repeat, so they are deduplicated before further processing. Most are a single simple word.
The rest go through the normalizer and pre-tokenizer of the ``tokenizers`` library, whose Unicode
tables define the result.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from lotwise.llm.support.texts import Texts, is_white_space

# A byte-level vocabulary maps these bytes to themselves, and the rest in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}

# Normalizer and pre-tokenizer steps of the two supported tokenizer configurations.
_LEADING_SPACE_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


class PreTokenizer:
    def __init__(self, config: dict):
        steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
            config["pre_tokenizer"]
        )
        if steps not in (_LEADING_SPACE_STEPS, _LOWER_CASE_STEPS):
            raise ValueError(
                "This tokenizer's normalizer or pre-tokenizer is not supported"
            )
        flags = "single_word", "lstrip", "rstrip", "normalized"
        if any(token[flag] for token in config["added_tokens"] for flag in flags):
            raise ValueError("Added tokens must match literally")
        self._lower_case = steps == _LOWER_CASE_STEPS
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        rules_config = config | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        self._rules = tokenizers.Tokenizer.from_str(
            json.dumps(rules_config | {"added_tokens": []})
        )
        self.words_of = lru_cache(2**16)(self._words_of)

    def chunk_offsets(self, texts: Texts) -> np.ndarray:
        """Return the start offset of each chunk, followed by the end offset of the last one."""
        codes = texts.codes
        is_boundary = np.zeros(len(codes) + 1, bool)
        current_byte, next_byte = codes[:-1], codes[1:]

        # Split before the last whitespace of a run, and after it unless it prefixes the next word.
        # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
        is_space = is_white_space(codes)
        is_last_space = (
            is_space[:-1]
            & ~is_space[1:]
            & (next_byte != 0xC2)
            & (next_byte - np.uint8(0xE1) > 2)
        )
        is_boundary[:-2] = is_last_space
        is_boundary[1:-1] |= is_last_space & (current_byte != 0x20)

        # Split between a Latin letter and an ASCII non-letter. All characters with lead byte C3
        # are letters, except the multiplication and division signs.
        is_letter = (codes | 0x20) - np.uint8(ord("a")) < 26
        is_letter[1:] |= (current_byte == 0xC3) & (next_byte | 0x20 != 0xB7)
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (next_byte < 0x80)

        for content in self.added:
            for match in re.finditer(re.escape(content.encode()), texts.data):
                is_boundary[max(match.start() - 1, 0) : match.end() + len(match[0])] = (
                    False
                )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def plain_words(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of chunks that are a single Latin-letter word, and the normalized words."""
        is_plain_word = pc.match_substring_regex(chunks, _PLAIN_WORD)
        words = chunks.filter(is_plain_word)
        if self._lower_case:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        return is_plain_word.to_numpy(zero_copy_only=False), words

    def _words_of(self, chunk: str) -> list[bytes | int]:
        """Split an arbitrary chunk into words (as bytes) and added tokens (as ids), in order."""
        words = []
        for part in re.split(self._added_pattern, chunk):
            if part in self.added:
                words.append(self.added[part])
                continue
            if self._lower_case:
                part = self._rules.normalizer.normalize_str(part)
            for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(part):
                words.append(bytes(map(CHAR_TO_BYTE.__getitem__, word)))
        return words


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    if step["type"] == "Sequence":
        children = step.get("normalizers") or step.get("pretokenizers") or []
        return [leaf for child in children for leaf in _flatten_steps(child)]
    return [{name: value for name, value in step.items() if name != "trim_offsets"}]
