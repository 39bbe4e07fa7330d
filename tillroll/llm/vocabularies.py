"""Vocabulary files of public tokenizers. They are read once and travel with the tasks."""

import base64
import functools
import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# How the byte-level vocabularies cut a text into words before any merge.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No version of Unicode will ever make this code point a character.
_NONCHARACTER = "\uffff"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ranks, which are also their ids."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class WordSplitter:
    """Finds the matches of a split pattern exactly where tiktoken does.

    The ``regex`` package may know a later version of Unicode. Letters and digits that were added
    since are neither to tiktoken, so they are masked while a text is cut.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._too_new = f"[{_find_chars_unknown_to_tiktoken()}{_NONCHARACTER}]"

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """The words of each text."""
        needs_mask = pc.match_substring_regex(texts, self._too_new)
        affected = texts.filter(needs_mask)
        masks = iter(pc.replace_substring_regex(affected, self._too_new, _NONCHARACTER))
        for scalar, is_masked in zip(texts, needs_mask.to_pylist()):
            text = scalar.as_py()
            if is_masked:
                matches = self._pattern.finditer(next(masks).as_py())
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield self._pattern.findall(text, concurrent=False)


@functools.cache
def _find_chars_unknown_to_tiktoken() -> str:
    """The letters and digits that tiktoken skips when its pattern asks for letters and digits."""
    kinds = r"[\p{L}\p{N}]"
    known = "".join(
        regex.findall(f"{kinds}+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=kinds, mergeable_ranks=ranks, special_tokens={}
    )
    return "".join(
        sorted(set(known) - set(bytes(probe.encode_ordinary(known)).decode()))
    )
