"""Reports on course prerequisites and co-enrollment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starforge.operators import graph
from starforge.operators.joins import skew_join, join_in_tiles
from starforge.operators.pairs import generate_pairs_within_groups
from starforge.plans.cleaners import PLACEHOLDER_IDS
from starforge.plans.fact import ENROLLMENT_KEY
from starforge.plans.measures import STUDENT_COURSE_KEY
from starforge.reports.semesters import with_semester_start
from starforge.sources.tables import Tables

_PREREQUISITE_COLUMN = "prerequisite_course_id"


def get_valid_prerequisites(prerequisites: DataFrame) -> DataFrame:
    """Return distinct prerequisite edges where neither course ID is null or a placeholder."""
    edges = prerequisites.select("course_id", _PREREQUISITE_COLUMN)
    for column in edges.columns:
        edges = edges.filter(col(column) != PLACEHOLDER_IDS["course_id"])
    return edges.distinct()


def find_transitive_prerequisites(prerequisites: DataFrame) -> DataFrame:
    """Find each course's direct and transitive prerequisites, with the shortest path length."""
    paths = graph.shortest_paths(_build_edges(prerequisites))
    return paths.toDF("course_id", "required_course_id", "min_steps")


def find_prerequisite_cycles(prerequisites: DataFrame) -> DataFrame:
    """Find course groups with circular prerequisites, each labelled by its smallest course ID."""
    members = graph.strongly_connected_components(_build_edges(prerequisites))
    cycles = members.groupBy("component").agg(
        F.min("node").alias("cycle_id"), count("*").alias("cycle_size")
    )
    labelled_members = skew_join(members, cycles, ["component"])
    return labelled_members.select(
        col("node").alias("course_id"), "cycle_id", "cycle_size"
    )


def compute_course_levels(prerequisites: DataFrame) -> DataFrame:
    """Compute each course's longest prerequisite chain length, or null if blocked by a cycle."""
    return graph.longest_chains(_build_edges(prerequisites)).select(
        col("node").alias("course_id"),
        col("length").cast("int").alias("chain_length"),
        col("length").isNull().alias("is_blocked"),
    )


def find_prerequisite_violations(clean_tables: Tables) -> DataFrame:
    """Find enrollments where the student had not taken a prerequisite in an earlier semester."""
    enrollments = (
        clean_tables["student_course_enrollments"]
        .select(*ENROLLMENT_KEY)
        .dropna()
        .distinct()
    )
    dated_enrollments = with_semester_start(enrollments, clean_tables["semesters"])
    first_enrollments = dated_enrollments.groupBy(
        "student_id", col("course_id").alias(_PREREQUISITE_COLUMN)
    ).agg(F.min("start_date").alias("first_taken"))
    violation_type = when(col("first_taken").isNull(), "never_taken").when(
        col("first_taken") >= col("start_date"), "taken_too_late"
    )
    return (
        join_in_tiles(
            dated_enrollments,
            get_valid_prerequisites(clean_tables["course_prerequisites"]),
            ["course_id"],
        )
        .join(first_enrollments, ["student_id", _PREREQUISITE_COLUMN], "left")
        .select(*ENROLLMENT_KEY, _PREREQUISITE_COLUMN, violation_type.alias("finding"))
        .dropna(subset="finding")
    )


def compute_course_overlap(enrollments: DataFrame) -> DataFrame:
    """Compute the shared student count and Jaccard index for each pair of overlapping courses."""
    student_courses = enrollments.select(*STUDENT_COURSE_KEY).dropna().distinct()
    course_sizes = student_courses.groupBy("course_id").count()
    pairs = (
        generate_pairs_within_groups(student_courses, ["student_id"], "course_id")
        .groupBy("course_id_a", "course_id_b")
        .agg(count("*").alias("shared_students"))
    )
    for side in "ab":
        join_key = f"course_id_{side}"
        pairs = skew_join(
            pairs, course_sizes.toDF(join_key, f"size_{side}"), [join_key]
        )
    union_size = col("size_a") + col("size_b") - col("shared_students")
    jaccard = col("shared_students") / union_size
    return pairs.withColumn("jaccard", jaccard).drop("size_a", "size_b")


def _build_edges(prerequisites: DataFrame) -> DataFrame:
    return get_valid_prerequisites(prerequisites).toDF("source", "target")
