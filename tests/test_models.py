from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, concat, lit

from starforge.models import recommendations, themes
from starforge.models.crossfit import cross_fit
from starforge.queries import models, models_sql
from tests.support import assert_rows_equal, make_df, run_sql


def area_under_curve(labels, scores) -> float:
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (
        (rank_sum - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def test_cross_fit_does_not_leak_own_label_into_prediction(spark):
    def predict(own_label):
        rows = [(f"S{n}", n, 2.0 * n) for n in range(30)] + [("own", 5, own_label)]
        examples_df = make_df(spark, "student_id string, x int, y double", *rows)
        scored_df = cross_fit(
            examples_df, [col("x")], "y", GeneralizedLinearRegression(), 0.0
        )
        return dict(scored_df.select("student_id", "prediction").collect())

    baseline = predict(10.0)
    perturbed = predict(1000.0)
    assert perturbed["own"] == pytest.approx(baseline["own"]) == 10
    assert perturbed != pytest.approx(baseline)


def test_cross_fit_returns_default_for_single_student(spark):
    examples_df = make_df(spark, "student_id string, x int, y int", ("S1", 1, 1))
    scored_df = cross_fit(
        examples_df, [col("x")], "y", GeneralizedLinearRegression(), 0.5
    )
    assert_rows_equal(scored_df, [("S1", 1, 1, 0.5)])


def test_cross_fit_predicts_base_rate_for_constant_features(spark):
    rows = [(f"S{n}", 7, n % 2) for n in range(200)]
    examples_df = make_df(spark, "student_id string, x int, y int", *rows)
    estimator = GeneralizedLinearRegression(family="binomial")
    scored_df = cross_fit(examples_df, [col("x")], "y", estimator, 0.0)
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        [0.5] * 200, abs=0.05
    )


def test_dropout_risk_is_calibrated_and_beats_absence_baseline(spark, medium_data):
    risks = models.dropout_risk_model(spark, medium_data).toPandas()
    reference = run_sql(medium_data, models_sql.EARLY_ABSENCE).to_pandas()
    merged = risks.merge(reference, on="student_id", how="outer", validate="1:1")
    assert (merged.dropped_out == merged.left_early).all()
    assert merged.dropout_risk.between(0, 1).all()
    assert abs(merged.dropout_risk.mean() - merged.dropped_out.mean()) < 0.03
    baseline_auc = area_under_curve(merged.dropped_out, merged.absence)
    assert area_under_curve(merged.dropped_out, merged.dropout_risk) >= baseline_auc


def test_final_score_model_beats_mean_baseline(spark, medium_data):
    predictions_df = models.final_score_model(spark, medium_data)
    assert_rows_equal(
        predictions_df.drop("predicted_percent"),
        run_sql(medium_data, models_sql.FINAL_RESULTS),
    )
    pdf = predictions_df.toPandas()
    assert pdf.predicted_percent.between(0, 100).all()
    rmse = np.sqrt(((pdf.predicted_percent - pdf.actual_percent) ** 2).mean())
    assert rmse <= 0.85 * pdf.actual_percent.std()


def test_segments_are_compact_and_ordered_by_attendance(spark, medium_data):
    segments_df = models.student_segments(spark, medium_data)
    assert_rows_equal(
        segments_df.drop("segment"), run_sql(medium_data, models_sql.STUDENT_MEANS)
    )
    pdf = segments_df.toPandas()
    features = pdf[["mean_attendance_rate", "mean_exam_score"]]
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.mean_attendance_rate.is_monotonic_increasing
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment - 1].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, medium_data):
    histories = run_sql(medium_data, models_sql.ENROLLMENT_HOLDOUT_SPLIT).to_pandas()
    train = histories[~histories.hidden].groupby("student_id").course_id.agg(set)
    holdout = histories[histories.hidden].set_index("student_id").course_id
    enrollment_counts = Counter(course for courses in train for course in courses)
    popular_courses = sorted(
        enrollment_counts, key=lambda course: (-enrollment_counts[course], course)
    )
    recs = models.course_recommendations(spark, medium_data).toPandas()
    assert set(recs.student_id) == set(train.index)
    assert (recs.is_hit == (recs.course_id == recs.student_id.map(holdout))).all()
    baseline_hits = 0
    for student, student_recs in recs.groupby("student_id"):
        candidates = [
            course for course in popular_courses if course not in train[student]
        ]
        assert sorted(student_recs.recommendation_rank) == [1, 2, 3, 4, 5]
        assert student_recs.course_id.is_unique and set(student_recs.course_id) <= set(
            candidates
        )
        baseline_hits += holdout.get(student) in candidates[:5]
    assert recs.is_hit.sum() >= 1.25 * baseline_hits


def test_backtest_excludes_holdout_from_training_and_recommends_rare_courses(spark):
    def make_history(student, courses):
        return [
            (student, course, date(2000 + n, 1, 1)) for n, course in enumerate(courses)
        ]

    common_courses = [f"C{n}" for n in range(20)]
    rows = make_history("keen", [*common_courses, "secret"]) + make_history(
        "other", ["rare", *common_courses, "secret"]
    )
    histories_df = make_df(
        spark, "student_id string, course_id string, start_date date", *rows
    )
    assert_rows_equal(
        recommendations.backtest(histories_df), [("keen", 1, "rare", False)]
    )


def test_course_transitions_are_exact_for_very_long_history(spark):
    rows = [("keen", n, date.fromordinal(720_000 + n)) for n in range(10_001)]
    rows += [("other", -n, date(2000 + n, 1, 1)) for n in (1, 2)]
    histories_df = make_df(
        spark, "student_id string, course_id int, start_date date", *rows
    )
    expected = [(n - lag, n) for n in range(10_001) for lag in (1, 2, 3) if lag <= n]
    assert_rows_equal(
        recommendations.build_course_transitions(histories_df), [*expected, (-1, -2)]
    )


def test_split_words_starts_phrases_at_determiners_and_sentence_boundaries(spark):
    comments_df = make_df(
        spark, "t string", ("I found The Reading list dull, 2 課題! Well-planned",)
    )
    assert_rows_equal(
        themes.split_words(comments_df, "t", stop_words=["i"], determiners=["the"]),
        [
            ("found", None, None),
            ("reading", "list", ["list", "dull", "課題"]),
            ("list", "dull", None),
            ("dull", None, None),
            ("課題", None, None),
            ("well-planned", None, []),
        ],
    )


def make_feedback(spark, rows):
    return make_df(spark, "course_id string, rating int, comment_text string", *rows)


def test_injected_complaint_is_flagged_as_driving_low_ratings(spark):
    # Synthetic comments. The complaint appears at the very end of a long comment.
    complaint = "The slides were there. " * 500 + "The broken projector!"
    rows = [("C1", 1, complaint)] * 6 + [("C1", 5, "The slides were clear.")] * 14
    rows += [("C2", 4, "The slides were clear, unique.")] * 2 + [
        ("C2", 1, "No Comment")
    ] * 5
    themes_df = themes.course_themes(make_feedback(spark, rows))
    assert_rows_equal(
        themes_df["course_id", "theme", "mentions", "drives_low_ratings", "harm_rank"],
        [
            ("C1", "broken projector", 6, True, 1),
            ("C1", "slides", 20, False, 2),
            ("C2", "slides", 2, False, 1),
        ],
    )


def test_negative_theme_ranks_first_per_course_despite_unrelated_comments(spark):
    # Synthetic comments.
    negative_templates = [
        "I think our {} is awful",
        "{}: awful!",
        "Why is this {} so awful?",
        "Fix the {}",
    ]
    positive_templates = [
        "Loved my {}, thanks",
        "Honestly the {} was a treat",
        "What a {}!",
    ]
    rows = []
    for course, negative_theme, positive_theme in (
        ("C1", "microphone", "bus ride"),
        ("C2", "bus ride", "microphone"),
    ):
        rows += [
            (course, 1 + n % 2, negative_templates[n % 4].format(negative_theme))
            for n in range(30)
        ]
        rows += [
            (course, 4 + n % 2, positive_templates[n % 3].format(positive_theme))
            for n in range(30)
        ]
    unrelated_df = spark.range(100_000).select(
        concat(lit("D"), col("id") % 500), lit(4), lit("The tutor was kind")
    )
    themes_df = themes.course_themes(make_feedback(spark, rows).union(unrelated_df))
    top_negative_df = themes_df.where("drives_low_ratings and harm_rank = 1")
    assert_rows_equal(
        top_negative_df["course_id", "theme", "complaint", "mentions"],
        [("C1", "microphone", "awful", 30), ("C2", "bus ride", "awful", 30)],
    )
