"""Machine learning jobs: prediction, segmentation, recommendation and theme extraction."""

from pyspark.sql import DataFrame, SparkSession

from starforge.models import outcomes, recommendations, segments, themes
from starforge.queries.folders import load_clean_tables


def dropout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each student's dropout risk from their first months of activity."""
    return outcomes.dropout_risks(load_clean_tables(spark, data_dir))


def final_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each final exam score from the student's other exams and attendance."""
    clean_tables = load_clean_tables(spark, data_dir)
    return outcomes.final_exam_forecasts(
        clean_tables["attendance_records"], clean_tables["exam_results"]
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four segments by attendance and exam performance."""
    clean_tables = load_clean_tables(spark, data_dir)
    return segments.segment_students(
        clean_tables["attendance_records"], clean_tables["exam_results"]
    )


def course_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five courses per student and backtest against their held-out latest course."""
    clean_tables = load_clean_tables(spark, data_dir)
    return recommendations.backtest(
        recommendations.course_histories(
            clean_tables["student_course_enrollments"], clean_tables["semesters"]
        )
    )


def feedback_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring comment themes and identify those that drive low ratings per course."""
    return themes.course_themes(
        load_clean_tables(spark, data_dir)["feedback_responses"]
    )
