"""Rule-based licence detection at the sentence level.

Each text is split into sentences, each sentence is normalised and mapped to the IDs of the known licence
sentences it contains, and the resulting ID sequence is matched against ordered rules. Matching therefore ignores
comment markers, line wrapping, case and punctuation, and merely mentioning a licence by name is not a match.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.llm.columns import PassthroughColumns, text_or_empty
from footfall.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    FALLBACK_RULE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Closing punctuation, a colon that ends a line, or a line containing only comment markers.
_SENTENCE_END = r"[.!?]\s|:[ \t\r]*+\n|\n[ \t\r#*/;>-]*+\n"
_UNKNOWN = "_"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = KEYWORDS,
    fallback: LicenseRule | None = FALLBACK_RULE,
) -> DataFrame:
    """Scan the full `text` of each row and add `licenses`, `license_category` and `license_sentences`.

    `licenses` holds SPDX identifiers in order of first appearance, and `license_category` is their strictest category.
    `license_sentences` holds the IDs of all recognised sentences, whether or not they complete a rule. Only sentences
    containing one of the lowercase `keywords` are checked, and `fallback` applies only when no other rule matches.
    No shuffle is required.

    A text that is null, empty or has no licence notice yields empty lists and a null category. Rows are scanned
    independently, so duplicates are preserved. Other columns pass through unless an output column has the same name.
    """
    all_rules = [*rules, fallback] if fallback else list(rules)
    if unknown_ids := {name for rule in all_rules for name in rule.sentences} - set(
        sentence_patterns
    ):
        raise ValueError(
            f"Rules use sentences that are not known: {sorted(unknown_ids)}"
        )
    passthrough = PassthroughColumns(docs)
    text = col("text")
    id_sequence = col("sequence")

    normalized = transform(
        split(text, _SENTENCE_END),
        lambda part: when(_contains_keyword(part, keywords), _normalize_sentence(part)),
    )
    sentence_ids = flatten(
        transform(
            normalized,
            lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
        )
    )
    matched_licenses = _match_rules(id_sequence, rules)
    if fallback:
        matched_licenses = when(size(matched_licenses) > 0, matched_licenses).otherwise(
            _match_rules(id_sequence, [fallback])
        )
    empty_array = array().cast("array<string>")
    scanned_df = (
        passthrough.alongside(text=lower(text_or_empty()))
        .withColumn(
            "sequence",
            when(_contains_keyword(text, keywords), sentence_ids).otherwise(
                empty_array
            ),
        )
        .withColumn("license_sentences", array_remove(id_sequence, _UNKNOWN))
        .withColumn(
            "licenses",
            when(size("license_sentences") > 0, matched_licenses).otherwise(
                empty_array
            ),
        )
        .withColumn("license_category", _strictest_category(col("licenses"), all_rules))
    )
    return passthrough.restored(
        scanned_df, "licenses", "license_category", "license_sentences"
    )


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return exists(lit(list(keywords)), lambda keyword: text.contains(keyword))


def _normalize_sentence(sentence: Column) -> Column:
    return replace(
        regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "), lit("licenc"), lit("licens")
    )


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the IDs matched in a normalised sentence, in order. Missing punctuation can cause multiple matches."""
    positions = array(
        *(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b"))
            for pattern in sentence_patterns.values()
        )
    )
    matches = zip_with(
        positions,
        lit(list(sentence_patterns)),
        lambda pos, name: struct(pos.alias("at"), name.alias("name")),
    )
    sentence_ids = sort_array(F.filter(matches, lambda match: match["at"] > 0))["name"]
    is_known = sentence.rlike(rf"\b(?:{'|'.join(sentence_patterns.values())})\b")
    return when(is_known, sentence_ids).otherwise(array(lit(_UNKNOWN)))


def _match_rules(id_sequence: Column, rules: Sequence[LicenseRule]) -> Column:
    """Encode the IDs as `<a><b>`, replace each rule's matches with `{license}` in order, and extract the licences."""

    def build_pattern(rule: LicenseRule) -> str:
        return f"((?:<[^>]*>){{0,{rule.max_gap}}}?)".join(
            f"<{re.escape(name)}>" for name in rule.sentences
        )

    def build_replacement(rule: LicenseRule) -> str:
        gaps = "".join(f"${group}" for group in range(1, len(rule.sentences)))
        return f"{{{rule.license}}}{gaps}"

    substitutions = array(
        *(
            array(lit(build_pattern(rule)), lit(build_replacement(rule)))
            for rule in rules
        )
    )
    encoded = concat(lit("<"), array_join(id_sequence, "><"), lit(">"))
    rewritten = aggregate(
        substitutions, encoded, lambda acc, sub: regexp_replace(acc, sub[0], sub[1])
    )
    return array_distinct(regexp_extract_all(rewritten, lit(r"\{([^}]*)\}"), 1))


def _strictest_category(licenses: Column, rules: Sequence[LicenseRule]) -> Column:
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    return get(
        lit(list(CATEGORIES)),
        array_max(transform(licenses, lambda name: rank_map[name])),
    )
