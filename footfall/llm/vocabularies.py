"""Locate and read pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

# The byte-level BPE pre-tokenization regex. Each resulting pre-token is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file. Relative paths are resolved against the `TOKENIZER_DIR` environment variable, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
