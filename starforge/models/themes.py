"""Extract recurring themes from course feedback and estimate their effect on ratings.

Comments are split into phrases at sentence boundaries and determiners, so each phrase starts
with its subject: "the | reading list was dull". These subjects are the themes. Other words are
treated as negative terms if they are associated with lower ratings, and ignored otherwise.
"""

import re
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from starforge.operators.joins import skew_join
from starforge.operators.numbering import add_group_row_numbers
from starforge.plans.labels import NO_COMMENT
from starforge.storage import stage

# English articles, demonstratives, possessives and quantifiers.
DETERMINERS = tuple(
    "the a an this these those my our his her its their each every few many much no some".split()
)

LOW_RATING = 2
# Rating effect at or below which a theme drives low ratings or a word counts as a complaint.
NEGATIVE_EFFECT_THRESHOLD = -0.5
# Smoothing prior: the number of pseudo-mentions added at the course's mean rating.
PRIOR_MENTIONS = 5
# A theme must start a phrase in at least this fraction of the course's comments that mention it.
SUBJECT_SHARE = 0.25

# Captures a word; any other non-whitespace character matches with an empty capture.
_WORD_OR_BREAK = r"(?U)(\p{L}[\p{L}\p{M}]*+(?:['-]\p{L}[\p{L}\p{M}]*+)*+)|\S"
_THEME_KEYS = ["course_id", "theme"]


def course_themes(
    feedback: DataFrame,
    min_mentions: int = 2,
    language: str = "english",
    determiners: Sequence[str] = DETERMINERS,
) -> DataFrame:
    """Return each course's themes that appear in at least ``min_mentions`` comments.

    ``rating_effect`` is the smoothed difference in mean rating between responses that mention the
    theme and all of the course's commented responses. ``harm_rank`` 1 is the theme with the most
    negative total effect, and ``complaint`` is the most negative word used about a theme, if any.
    """
    comments = feedback.dropna(subset="course_id").filter(
        col("comment_text") != NO_COMMENT
    )
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    responses = comments.select("course_id", "rating", "comment_text").withColumn(
        "response", monotonically_increasing_id()
    )
    words = stage(
        split_words(responses, "comment_text", stop_words, determiners), "comment-words"
    )
    course_stats = comments.groupBy("course_id").agg(
        count("*").alias("comments"), avg("rating").alias("course_rating")
    )
    themed_words = _with_themes(words)
    mentions = col("mentions")
    themes = (
        themed_words.groupBy(*_THEME_KEYS, "response", "rating")
        .agg(bool_or(isnotnull("said")).alias("is_subject"))
        .groupBy(*_THEME_KEYS)
        .agg(
            count("*").alias("mentions"),
            count_if("is_subject").alias("as_subject"),
            count_if(col("rating") <= LOW_RATING).alias("low_ratings"),
            avg("rating").alias("mean_rating"),
        )
        .filter(
            (mentions >= min_mentions) & (col("as_subject") >= SUBJECT_SHARE * mentions)
        )
        .join(
            _find_top_complaints(
                themed_words, _find_negative_words(words, course_stats)
            ),
            _THEME_KEYS,
            "left",
        )
    )
    total_deviation = mentions * (col("mean_rating") - col("course_rating"))
    effect = total_deviation / (mentions + PRIOR_MENTIONS)
    theme_effects = skew_join(themes, course_stats, ["course_id"]).select(
        *_THEME_KEYS,
        "complaint",
        mentions,
        (mentions / col("comments")).alias("mention_share"),
        "low_ratings",
        "mean_rating",
        effect.alias("rating_effect"),
        ((effect <= NEGATIVE_EFFECT_THRESHOLD) & (col("low_ratings") > 0)).alias(
            "drives_low_ratings"
        ),
        struct(total_deviation, "theme").alias("harm"),
    )
    return add_group_row_numbers(theme_effects, "course_id", "harm", "harm_rank").drop(
        "harm"
    )


def split_words(
    df: DataFrame, text_col: str, stop_words: Sequence[str], determiners: Sequence[str]
) -> DataFrame:
    """Tokenize ``text_col``, replacing it with one row per content ``word``.

    ``next`` is the following content word, if directly adjacent. For a word that starts a phrase,
    ``said`` holds the phrase's other content words.
    """
    determiner_patterns = (rf"(?<![\w'-]){re.escape(word)}\s" for word in determiners)
    phrases = split(lower(text_col), "|".join([r"(?U)[.!?;:\n]", *determiner_patterns]))
    tokens = regexp_extract_all("_remark", lit(_WORD_OR_BREAK))
    content_words = transform(
        tokens, lambda word: when(~word.isin("", *stop_words), word)
    )

    def build_word_struct(word: Column, index: Column) -> Column:
        context_words = when(
            index == 0, array_except(array_compact("_words"), array(word))
        )
        next_word = get("_words", index + 1)
        return struct(
            word.alias("word"), next_word.alias("next"), context_words.alias("said")
        )

    return (
        df.withColumn("_remark", explode(array_distinct(phrases)))
        .withColumn("_words", content_words)
        .select(
            *df.drop(text_col).columns, inline(transform("_words", build_word_struct))
        )
        .dropna(subset="word")
    )


def _with_themes(words: DataFrame) -> DataFrame:
    """Add ``theme``: the bigram if it accounts for most uses of the word, otherwise the word."""
    most_frequent_next = F.max(struct("count", "next")).alias("usual")
    bigrams = (
        words.groupBy("word", "next")
        .count()
        .groupBy("word")
        .agg(most_frequent_next, F.sum("count").alias("uses"))
        .filter(2 * col("usual.count") > col("uses"))
        .select(
            "word", "usual.next", concat_ws(" ", "word", "usual.next").alias("theme")
        )
    )
    joined = skew_join(words, bigrams, ["word", "next"], "left")
    return joined.withColumn("theme", coalesce("theme", "word"))


def _find_negative_words(words: DataFrame, course_stats: DataFrame) -> DataFrame:
    """Return each ``word`` associated with lower ratings across courses, with its ``effect``."""
    word_stats = words.groupBy("course_id", "word").agg(
        count("*").alias("uses"), avg("rating").alias("rating")
    )
    total_deviation = F.sum(col("uses") * (col("rating") - col("course_rating")))
    return (
        skew_join(word_stats, course_stats, ["course_id"])
        .groupBy("word")
        .agg((total_deviation / (F.sum("uses") + PRIOR_MENTIONS)).alias("effect"))
        .filter(col("effect") <= NEGATIVE_EFFECT_THRESHOLD)
    )


def _find_top_complaints(
    themed_words: DataFrame, negative_words: DataFrame
) -> DataFrame:
    context_word = explode(array_except("said", split("theme", " "))).alias("word")
    counts = (
        themed_words.select(*_THEME_KEYS, context_word)
        .groupBy(*_THEME_KEYS, "word")
        .count()
    )
    top_complaint = min_by("word", struct(col("count") * col("effect"), "word"))
    return (
        skew_join(counts, negative_words, ["word"])
        .groupBy(*_THEME_KEYS)
        .agg(top_complaint.alias("complaint"))
    )
