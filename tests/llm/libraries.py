"""Reference results from running the tokenizer libraries directly on full texts."""

from __future__ import annotations

import tiktoken
from tokenizers import Tokenizer

from footfall.llm.bpe import RANKS_FILE, parse_ranks
from footfall.llm.token_counts import TOKENIZER_FILE
from footfall.llm.vocabularies import SPLIT_PATTERN, read_vocabulary
from tests.llm.corpora import Doc

RANKS = parse_ranks(read_vocabulary(RANKS_FILE))

_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
_TOKENIZER = Tokenizer.from_str(read_vocabulary(TOKENIZER_FILE))


def get_reference_token_ids(text: str) -> list[int]:
    return _ENCODING.encode_ordinary(text)


def get_reference_token_counts(docs: list[Doc]) -> list[tuple]:
    """Return the ID, byte count and token count of each document."""
    texts = [(doc.doc_id, doc.text or "") for doc in docs]
    return [
        (
            doc_id,
            len(text.encode()),
            len(_TOKENIZER.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]
