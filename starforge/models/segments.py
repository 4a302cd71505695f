"""Student segmentation by attendance and exam performance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, lit, stddev_pop

from starforge.plans.measures import compute_attendance_rates, compute_exam_averages
from starforge.storage import stage

_FEATURE_COLUMNS = ("mean_attendance_rate", "mean_exam_score")


def segment_students(
    attendance: DataFrame, exams: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each student's mean attendance rate, mean exam score and k-means ``segment``.

    Both features are scaled to unit variance for clustering. Segment 1 has the lowest attendance.
    """
    rates = (
        compute_attendance_rates(attendance)
        .groupBy("student_id")
        .avg("attendance_rate")
    )
    scores = compute_exam_averages(exams).groupBy("student_id").avg("exam_score_avg")
    students = (
        rates.join(scores, "student_id").toDF("student_id", *_FEATURE_COLUMNS).dropna()
    )
    students = stage(students, "student-means")
    row_count, *stddevs = students.agg(
        count("*"), *map(stddev_pop, _FEATURE_COLUMNS)
    ).first()
    if not row_count:
        return students.withColumn("segment", lit(1))
    scaled = [
        col(name) / (stddev or 1)
        for name, stddev in zip(_FEATURE_COLUMNS, stddevs, strict=True)
    ]
    features_df = students.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(features_df)
    clustered = model.transform(features_df)
    # Collects only one row per segment.
    attendance_by_cluster = dict(
        clustered.groupBy("prediction").avg(_FEATURE_COLUMNS[0]).collect()
    )
    sorted_clusters = lit(sorted(attendance_by_cluster, key=attendance_by_cluster.get))
    segment = array_position(sorted_clusters, col("prediction")).cast("int")
    return clustered.select(*students.columns, segment.alias("segment"))
