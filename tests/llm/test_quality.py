from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.quality import QualityRules, keep_quality, rate_quality
from footfall.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import (
    EXTRA_COLUMN_VALUE,
    Doc,
    create_corpus_df,
    lowercase_ascii,
    make_docs,
    make_edge_case_docs,
    generate_text,
    split_words,
)
from tests.llm.plain_kneser_ney import ReferenceKneserNeyModel
from tests.support import assert_rows


def plain_statistics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "a ", "a\n", "A ", "é|", "\n", "\r"])),
        min_size=1,
    )
)
def test_text_statistics_match_reference(fragment_lists):
    texts = [
        None if fragments is None else "".join(fragments * 2)
        for fragments in fragment_lists
    ]
    columns = text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(columns[name].tolist() for name in STATISTICS))) == list(
        map(plain_statistics, texts)
    )


def test_statistics_and_perplexity_match_reference_on_edge_cases(spark, any_table_size):
    def make_text_with_repeated_ngram(n_words: int) -> str:
        return (
            "a b c d e " + " ".join(f"n{n}" for n in range(n_words - 10)) + " a b c d e"
        )

    boundary_texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        make_text_with_repeated_ngram(49),
        make_text_with_repeated_ngram(50),
    ]
    docs = [
        *make_docs(
            [*boundary_texts, *(generate_text(seed, 80) for seed in range(100))]
        ),
        *make_edge_case_docs(),
    ]
    model = ReferenceKneserNeyModel(
        [doc.text for doc in docs], 2, 5, ignore_copies=True
    )
    expected = []
    for doc in docs:
        words, stats = split_words(lowercase_ascii(doc.text)), plain_statistics(
            doc.text
        )
        oov_penalty = sum(word not in model.named for word in words) * math.log10(
            len(model.rare) + 1
        )
        perplexity = 10 ** (
            (oov_penalty - model.log_probability(words)) / (len(words) + 1)
        )
        expected.append(
            (doc.doc_id, *stats, stats[0] < 10 or 5 * stats[4] > stats[0], perplexity)
        )
    assert [row[-2] for row in expected[:4]] == [True, False, True, False]
    result = rate_quality(create_corpus_df(spark, docs, "kept", "surprise", "median"))
    assert_rows(
        result.select("doc_id", *STATISTICS, "base_failed", "perplexity"),
        expected,
        tolerance=1e-5,
    )
    assert result.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_large_vocabulary_does_not_treat_frequent_words_as_rare(spark):
    # The vocabulary is too large to pack four token IDs into 64 bits.
    texts = [
        " ".join(f"n{start + offset}" for offset in range(100))
        for start in range(0, 70_000, 100)
    ]
    docs = make_docs([*texts, *texts, "n5 n6 n7 n8"])
    model = ReferenceKneserNeyModel(
        [doc.text for doc in docs], 3, 2, ignore_copies=True
    )
    tokenized_docs = [(doc.doc_id, split_words(doc.text)) for doc in docs]
    expected = [
        (doc_id, 10 ** (-model.log_probability(words) / (len(words) + 1)))
        for doc_id, words in tokenized_docs
    ]
    result = rate_quality(
        create_corpus_df(spark, docs), QualityRules(order=3, min_count=2)
    )
    assert_rows(result.select("doc_id", "perplexity"), expected, tolerance=1e-5)


def test_perplexity_bounds_are_per_language_and_do_not_penalize_duplicates(spark):
    small_vocab_docs = [
        Doc(n, generate_text(n, 300, 30, "p"), "plain") for n in range(60)
    ]
    large_vocab_docs = [
        Doc(100 + n, generate_text(n, 300, 3000, "r"), None) for n in range(60)
    ]
    duplicates = [Doc(200 + n, large_vocab_docs[0].text, None) for n in range(40)]
    # Synthetic outliers: garbled text, and texts that would be typical of the other language.
    garbled_doc = Doc(300, " ".join(f"q{n}zx" for n in range(300)), None)
    low_perplexity_doc = Doc(301, generate_text(99, 300, 30, "p"), None)
    high_perplexity_doc = Doc(302, generate_text(99, 300, 3000, "r"), "plain")
    invalid_docs = [Doc(303, None, "lonely"), Doc(304, "too short")]
    valid_docs = [
        *small_vocab_docs,
        *large_vocab_docs,
        *duplicates,
        small_vocab_docs[0],
        small_vocab_docs[1]._replace(doc_id=None),
    ]
    result = keep_quality(
        create_corpus_df(
            spark,
            [
                *valid_docs,
                garbled_doc,
                low_perplexity_doc,
                high_perplexity_doc,
                *invalid_docs,
            ],
            "row_key",
        )
    )
    assert_rows(
        result, [(*doc, EXTRA_COLUMN_VALUE, EXTRA_COLUMN_VALUE) for doc in valid_docs]
    )
