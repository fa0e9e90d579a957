"""Pure-Python reference implementation of modified Kneser-Ney smoothing, used to validate the distributed model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable

from footfall.llm.kneser_ney import estimate_discounts
from tests.llm.corpora import lowercase_ascii, split_words

START = "< start >"
END = "< end >"
RARE = "< rare >"


class ReferenceKneserNeyModel:
    def __init__(
        self,
        texts: Iterable[str | None],
        order: int,
        min_count: int,
        ignore_copies: bool = False,
    ):
        texts, window_size = [
            split_words(lowercase_ascii(text)) for text in texts
        ], order + ignore_copies
        self.order = order
        self.word_counts = Counter(word for words in texts for word in words)
        self.named = {
            word for word, count in self.word_counts.items() if count >= min_count
        }
        self.rare = {
            word: count for word, count in self.word_counts.items() if count < min_count
        }
        sequences = list(map(self.symbols, texts))
        counts = Counter(
            seq[max(0, end - window_size) : end]
            for seq in sequences
            for end in range(2, len(seq) + 1)
        )
        for length in range(window_size, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == length])

        retained = {
            ngram
            for ngram, count in counts.items()
            if len(ngram) <= order and count >= min_count
        }
        for length in range(order, 2, -1):
            retained |= {
                subgram
                for ngram in retained
                if len(ngram) == length
                for subgram in (ngram[1:], ngram[:-1])
            }

        self.share = {}
        self.given_away = defaultdict(float)
        for length in range(1, order + 1):
            order_counts = {
                ngram: count for ngram, count in counts.items() if len(ngram) == length
            }
            context_totals = Counter()
            discounts = estimate_discounts(Counter(order_counts.values()))
            for ngram, count in order_counts.items():
                context_totals[ngram[:-1]] += count
            for ngram, count in order_counts.items():
                if length == 1 or ngram in retained:
                    self.share[ngram] = (
                        count - discounts[min(count, 3) - 1]
                    ) / context_totals[ngram[:-1]]
                    self.given_away[ngram[:-1]] += self.share[ngram]

    def symbols(self, words: list[str]) -> tuple[str, ...]:
        return START, *(word if word in self.named else RARE for word in words), END

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.named) + 2)
        return self.share.get(ngram, 0) + (
            1 - self.given_away.get(ngram[:-1], 0)
        ) * self.probability(ngram[1:])

    def log_probability(self, words: list[str]) -> float:
        """Return the log10 probability of the symbol sequence, excluding the P(word | RARE) term for rare words."""
        seq = self.symbols(words)
        return sum(
            math.log10(self.probability(seq[max(0, end - self.order) : end]))
            for end in range(2, len(seq) + 1)
        )
