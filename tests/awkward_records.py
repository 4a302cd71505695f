"""Small synthetic tables in which nearly every value is dirty or an edge case.

Values are drawn from short lists to produce key collisions, duplicate rows, and skew on one student
and one course.
"""

import csv
import io
import random

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
FULLWIDTH_FOUR = "\N{FULLWIDTH DIGIT FOUR}"

NULL_LIKE_VALUES = [None, None, "", "  ", "N/A", " nan ", "NULL", "null"]
PADDING_TEMPLATES = ["{} ", " {}", "\t{}" + NO_BREAK_SPACE, "\N{EM SPACE}{}\x1f"]

STUDENTS = ["S1"] * 6 + [f"S{number}" for number in range(2, 13)] + ["s1"]
COURSES = ["C1"] * 4 + [f"C{number}" for number in range(2, 8)] + ["C10"]
TEACHERS = ["F1", "F2", "F3", "F10", "INVALID_FAC"]
ROOMS = ["R1", "R2", "R3", "R4", "INVALID_ROOM"]
DEPARTMENTS = ["D1", "D2", "D3"]
SEMESTERS = ["SEM1", "SEM2", "SEM3", "SEM12"] * 3 + [
    "SEM101",
    f"SEM{FULLWIDTH_FOUR}",
    "sem1",
    "SEM",
]
NAMES = [
    "Ann Lee",
    "ann  LEE",
    "Ann Le",
    "Anne Lee",
    "Änn Lee",
    "Ann Lee😀",
    'Bo "B", Ray\nJr',
]
INVALID_DATES = [
    "2020-02-30",
    "2020-2-3",
    "0000-01-01",
    "2020-03-01 24:00:00",
    "2020-03-01T10:00:00",
]
DATES = [
    f"2020-{month:02d}-{day:02d}"
    for month in (2, 3, 5, 9, 12)
    for day in (1, 10, 28, 29)
]
DATES += ["2021-01-03 23:59:59", "1500-01-01", *INVALID_DATES]
BIRTH_DATES = [
    "2001-02-03",
    "3/2/2001",
    "03/02/2001",
    "2001-03-02",
    "07/19/2002",
    "1/1/0000",
]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_value(choices):
        value, draw = rng.choice(choices), rng.random()
        if not isinstance(value, str):
            return None if draw < 0.08 else value
        if draw < 0.08:
            return rng.choice(NULL_LIKE_VALUES)
        return rng.choice(PADDING_TEMPLATES).format(value) if draw < 0.18 else value

    def generate_rows(count, *column_choices):
        rows = [tuple(map(generate_value, column_choices)) for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def add_ids(rows):
        ids = rng.sample(range(-5, 2**40), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]

    def to_csv_lines(table_name, rows):
        lines = ["header", "", f" {NO_BREAK_SPACE}"]
        for row in rows:
            buffer = io.StringIO()
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            fields = rng.choice([row] * 10 + [row[:-1], (*row, ""), (*row, "extra")])
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
            lines.append(buffer.getvalue())
        return [
            ("site", f"{table_name}_raw.csv", *line) for line in enumerate(lines, 1)
        ]

    capacities = [
        "1",
        "2",
        "2.0",
        "4",
        "0",
        "-3",
        "2.5",
        "x",
        "70000",
        "-2147483648",
        "3000000000",
    ]
    score_ranges = [
        "0-40",
        "40-70",
        "60-100",
        "90-999",
        "70-60",
        "101+",
        f"{FULLWIDTH_FOUR}0-99",
        "007-9",
    ]
    schedule_types = [
        "final",
        "mid-term",
        "2nd TRY",
        "tutor's viva",
        'the "big", one',
        "épreuve 😀x",
    ]
    schedule_types.append("ßa-ǆ")
    room_types = ["Lab", "Hall", ""]
    csv_lines = [
        *to_csv_lines(
            "classrooms",
            generate_rows(60, ROOMS, ['Old "Mill", East'], capacities, room_types),
        ),
        *to_csv_lines(
            "course_prerequisites",
            generate_rows(16, COURSES, [*COURSES, "INVALID_COURSE", "C11"]),
        ),
        *to_csv_lines(
            "departments",
            generate_rows(12, DEPARTMENTS, ["Art", "art", "Law"], ["North, 1"]),
        ),
        *to_csv_lines(
            "exam_schedule",
            generate_rows(
                120, ["E1", "E2"], COURSES, TEACHERS, ROOMS, DATES, schedule_types
            ),
        ),
        *to_csv_lines(
            "grades",
            generate_rows(
                30, ["G1"], score_ranges, ["A", "B"], ["4", "3.5", "0.0", "high"]
            ),
        ),
    ]
    attendance_statuses = ["P", "a", "Absent", "A", "late", "Present", "L", "excusé"]
    exam_types = ["Final", "FINAL", "mid", "Quiz", "viva"]
    comments = ["Dull slides.", 'Clear, "fair" marking\r\nC:\\notes\\', "#1 課題"]
    return {
        "students": add_ids(
            generate_rows(
                24,
                STUDENTS,
                NAMES,
                ["F", "Male", "m"],
                BIRTH_DATES,
                "XY",
                DATES,
                DEPARTMENTS,
            )
        ),
        "courses": add_ids(
            generate_rows(24, COURSES, NAMES, [-1, -1, 0, 2, 5], ["Lab"], DEPARTMENTS)
        ),
        "faculties": generate_rows(
            10, TEACHERS[:3], NAMES, DATES, ["Law"], DEPARTMENTS
        ),
        "semesters": [
            ("SEM1", 2020, " sprng", "2020-02-01", "2020-05-10"),
            ("SEM1 ", 2020, "late SUMMER", "2020-03-10", "2020-05-28"),
            ("SEM2", 2020, "FALL", "2020-05-10", "2020-12-28 00:00:00"),
            ("SEM3", 2021, "  ", "2020-05-10", "tbd"),
            ("SEM12", None, None, "2020-12-01", "2020-09-01"),
            (None, 2021, "N/A", "2020-01-01", "2020-03-01"),
        ],
        "student_course_enrollments": generate_rows(
            80, STUDENTS, COURSES, SEMESTERS, ["Active", "DROPPED"]
        ),
        "faculty_course_assignments": generate_rows(
            50, TEACHERS, COURSES, SEMESTERS, ["TA", "ta", "Ta"]
        ),
        "attendance_records": add_ids(
            generate_rows(900, STUDENTS, COURSES, DATES, attendance_statuses)
        ),
        "exam_results": generate_rows(
            200,
            STUDENTS,
            COURSES,
            exam_types,
            [-5, 0, 35, 35, 80, 120],
            [100, 100, 50, 0],
            DATES,
        ),
        "feedback_responses": generate_rows(
            60, STUDENTS, COURSES, TEACHERS, SEMESTERS, range(7), comments
        ),
        "student_dropout_log": generate_rows(14, STUDENTS, DATES, ["Moved"], SEMESTERS),
        "extract_lines": add_ids(csv_lines),
    }
