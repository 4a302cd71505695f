"""Detect licences by sentence matching, using only DataFrame operations and no shuffle.

Each normalised sentence is replaced by the identifiers of the known licence sentences in it, and
ordered rules are then matched against the sequence of identifiers (German, Manabe and Inoue, 2010).
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    trim,
    when,
)

from starforge.llm.corpus import unique_column_name, sanitize_text
from starforge.llm.license_rules import (
    CATEGORIES,
    CLAUSE_PATTERNS,
    CUES,
    GNU_LICENSES,
    GRANT_PATTERN,
    NAMED_LICENSES,
    OR_LATER_PATTERN,
    PREAMBLE_CLAUSES,
    RULES,
)

# Terminal punctuation before whitespace (except as in "v. 2.0" or "Inc."), or a line with no words.
_SENTENCE_END = r"""[.!?](?<![ ,](?:v|inc|ltd|corp)\.)["')]*+\s|\n[^\p{L}\p{N}\n]*+\n"""

# A line such as "License: MIT" is rewritten as a standalone grant sentence.
_LINE_ENDS = r"\n\r\x85\x{2028}\x{2029}"
_LICENSE_FIELD = (
    rf"(?m)^[^\p{{L}}\p{{N}}{_LINE_ENDS}]*+(?:spdx-)?licen[cs]e(?:-identifier)?:(.*)"
)
_FIELD_AS_SENTENCE = ". licensed under $1 license. "

# Placeholder for an unrecognised sentence, which prevents rules from matching across it.
_UNKNOWN_SENTENCE = "-"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan each full text and add ``licenses``, ``license_category`` and ``license_sentences``.

    ``licenses`` lists distinct SPDX identifiers in order of appearance, with ``NOASSERTION`` for
    unrecognised terms. ``license_category`` is their strictest category, or ``none``.
    ``license_sentences`` lists the matched sentence identifiers as evidence. Case, comment markers
    and line wrapping are ignored, as are licences that are only mentioned or are negated. If rules
    overlap, the first takes precedence.

    Null and empty texts have no licences. Rows are scanned independently, including duplicates.
    Existing columns with the output names are overwritten.
    """
    temp_col = unique_column_name(docs, "_scan")
    text = id_sequence = col(temp_col)
    rewritten_text = regexp_replace(text, _LICENSE_FIELD, _FIELD_AS_SENTENCE)
    # Drop fragments that contain no word, such as clause numbers.
    raw_sentences = F.filter(
        split(rewritten_text, _SENTENCE_END), lambda part: part.rlike(r"\p{L}{3}")
    )
    sentences = transform(raw_sentences, _normalize_sentence)
    sentence_ids = when(
        _has_cue(text), array_join(transform(sentences, _classify_sentence), " ")
    )
    padded_ids = concat(lit(" "), sentence_ids, lit(" "))
    empty_array = array().cast("array<string>")
    matched_ids = regexp_extract_all(id_sequence, lit(r"\w\S*"), 0)
    return (
        docs.withColumn(temp_col, lower(sanitize_text()))
        .withColumn(
            temp_col,
            regexp_replace(
                padded_ids,
                f" {_UNKNOWN_SENTENCE} [{_UNKNOWN_SENTENCE} ]+",
                f" {_UNKNOWN_SENTENCE} ",
            ),
        )
        .withColumn("licenses", coalesce(_apply_rules(id_sequence), empty_array))
        .withColumn("license_category", _strictest_category(col("licenses")))
        .withColumn("license_sentences", coalesce(matched_ids, empty_array))
        .drop(temp_col)
    )


def _has_cue(text: Column) -> Column:
    return reduce(or_, (text.contains(cue) for cue in CUES))


def _normalize_sentence(sentence: Column) -> Column:
    """Normalise a sentence for matching, or return null if it contains none of the ``CUES``."""
    words = replace(sentence, lit("licenc"), lit("licens"))
    words = replace(words, lit("©"), lit(" copyright "))
    words = regexp_replace(words, r"(?<!\d)[.+]|\.(?!\d)", " ")
    return when(
        _has_cue(sentence), trim(regexp_replace(words, r"[^\p{L}\p{N}.+]+", " "))
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return the space-separated identifiers that match a normalised sentence."""
    clauses = (
        when(sentence.rlike(pattern), name) for name, pattern in CLAUSE_PATTERNS.items()
    )
    grants = transform(
        regexp_extract_all(sentence, lit(f"{GRANT_PATTERN}(.*)"), 1),
        _identify_granted_licenses,
    )
    matched_ids = when(sentence.isNotNull(), concat_ws(" ", *clauses, grants))
    return coalesce(
        regexp_replace(matched_ids, "^$", _UNKNOWN_SENTENCE), lit(_UNKNOWN_SENTENCE)
    )


def _identify_granted_licenses(terms: Column) -> Column:
    """Return identifiers for the text after a grant phrase, or null if it mentions no licence."""
    matches = (
        when(terms.rlike(lic.pattern), f"Under:{lic.license}")
        for lic in NAMED_LICENSES + GNU_LICENSES
    )
    matched_ids = concat_ws(
        " ", *matches, when(terms.rlike(OR_LATER_PATTERN), "OrLater")
    )
    fallback_id = when(terms.rlike(r"\b(?:license|a?l?gpl)\b"), "Under:Other")
    return coalesce(regexp_substr(matched_ids, lit("^Under:.*")), fallback_id)


def _apply_rules(id_sequence: Column) -> Column:
    """Replace each rule match with a ``=licence`` marker and return the distinct licences."""
    preamble = " ".join(PREAMBLE_CLAUSES)
    for rule in RULES:
        pattern = rf"(?<= )(?:{preamble} )?\Q{' '.join(rule.sentences)}\E(?= )"
        id_sequence = regexp_replace(id_sequence, pattern, f"={rule.license}")
    return array_distinct(regexp_extract_all(id_sequence, lit(r"=(\S+)"), 1))


def _strictest_category(licenses: Column) -> Column:
    def match_category(category: str) -> Column:
        category_licenses = sorted(
            {rule.license for rule in RULES if rule.category == category}
        )
        return when(arrays_overlap(licenses, lit(category_licenses)), category)

    return coalesce(*map(match_category, reversed(CATEGORIES)), lit("none"))
