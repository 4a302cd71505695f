"""Explicit schemas for the raw, clean and star layers. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()

# A row's position in its source file, used as the tiebreaker between conflicting rows.
ROW_ID = "row_id"


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


RAW_SCHEMAS = {
    "attendance_records": make_schema(
        row_id=LONG,
        student_id=TEXT,
        course_id=TEXT,
        session_date=TEXT,
        attendance_status=TEXT,
    ),
    "classrooms": make_schema(
        room_id=TEXT, building_name=TEXT, capacity=INT, resource_type=TEXT
    ),
    "course_prerequisites": make_schema(course_id=TEXT, prerequisite_course_id=TEXT),
    "courses": make_schema(
        row_id=LONG,
        course_id=TEXT,
        title=TEXT,
        credits=INT,
        course_type=TEXT,
        department_id=TEXT,
    ),
    "departments": make_schema(
        department_id=TEXT, department_name=TEXT, department_location=TEXT
    ),
    "exam_results": make_schema(
        student_id=TEXT,
        course_id=TEXT,
        exam_type=TEXT,
        score=INT,
        max_score=INT,
        exam_date=TEXT,
    ),
    "exam_schedule": make_schema(
        exam_id=TEXT,
        course_id=TEXT,
        faculty_id=TEXT,
        room_id=TEXT,
        scheduled_date=TEXT,
        exam_type=TEXT,
    ),
    "faculties": make_schema(
        faculty_id=TEXT,
        full_name=TEXT,
        hire_date=TEXT,
        specialization=TEXT,
        department_id=TEXT,
    ),
    "faculty_course_assignments": make_schema(
        faculty_id=TEXT, course_id=TEXT, semester_id=TEXT, teaching_role=TEXT
    ),
    "feedback_responses": make_schema(
        student_id=TEXT,
        course_id=TEXT,
        faculty_id=TEXT,
        semester_id=TEXT,
        rating=INT,
        comment_text=TEXT,
    ),
    "grades": make_schema(grade_id=TEXT, score_range=TEXT, grade=TEXT, gpa=DOUBLE),
    "semesters": make_schema(
        semester_id=TEXT, academic_year=INT, term=TEXT, start_date=TEXT, end_date=TEXT
    ),
    "student_course_enrollments": make_schema(
        student_id=TEXT, course_id=TEXT, semester_id=TEXT, enrollment_status=TEXT
    ),
    "student_dropout_log": make_schema(
        student_id=TEXT, dropout_date=TEXT, reason=TEXT, last_semester=TEXT
    ),
    "students": make_schema(
        row_id=LONG,
        student_id=TEXT,
        full_name=TEXT,
        gender=TEXT,
        dob=TEXT,
        nationality=TEXT,
        admission_date=TEXT,
        department_id=TEXT,
    ),
}

# Raw string columns that are parsed as dates during cleaning.
DATE_COLUMNS = {
    "attendance_records": ("session_date",),
    "exam_results": ("exam_date",),
    "exam_schedule": ("scheduled_date",),
    "faculties": ("hire_date",),
    "semesters": ("start_date", "end_date"),
    "student_dropout_log": ("dropout_date",),
    "students": ("dob", "admission_date"),
}


def _build_clean_schema(table: str) -> StructType:
    # Credits may be imputed with a median, which can be fractional.
    type_overrides = {"credits": DOUBLE} | dict.fromkeys(
        DATE_COLUMNS.get(table, ()), DATE
    )
    fields = [field for field in RAW_SCHEMAS[table] if field.name != ROW_ID]
    return make_schema(
        **{
            field.name: type_overrides.get(field.name, field.dataType)
            for field in fields
        }
    )


CLEAN_SCHEMAS = {table: _build_clean_schema(table) for table in RAW_SCHEMAS}

# Tables that are cleaned but do not feed the star schema.
AUXILIARY_TABLES = (
    "classrooms",
    "course_prerequisites",
    "departments",
    "exam_schedule",
    "grades",
)
STAR_INPUTS = tuple(table for table in RAW_SCHEMAS if table not in AUXILIARY_TABLES)
FACT_INPUTS = tuple(
    table for table in STAR_INPUTS if table not in ("courses", "faculties")
)

FACT_TABLE = "fact_academic_engagement"

# Listed in load order. Loads resolve columns by position, so column order matters too.
STAR_SCHEMAS = {
    "dim_students": make_schema(
        student_id=TEXT, full_name=TEXT, gender=TEXT, dob=DATE, nationality=TEXT
    ),
    "dim_courses": make_schema(
        course_id=TEXT, title=TEXT, credits=DOUBLE, course_type=TEXT
    ),
    "dim_faculty": make_schema(
        faculty_id=TEXT, full_name=TEXT, hire_date=DATE, specialization=TEXT
    ),
    "dim_semesters": CLEAN_SCHEMAS["semesters"],
    "dim_date": make_schema(
        date_id=LONG, admission_day=INT, admission_month=INT, admission_year=INT
    ),
    FACT_TABLE: make_schema(
        fact_id=LONG,
        student_id=TEXT,
        course_id=TEXT,
        faculty_id=TEXT,
        semester_id=TEXT,
        date_id=LONG,
        exam_score_avg=DOUBLE,
        attendance_rate=DOUBLE,
        feedback_deviation=DOUBLE,
        dropout_flag=INT,
    ),
}
DIMENSIONS = tuple(table for table in STAR_SCHEMAS if table != FACT_TABLE)

# Tables that store source file contents: CSV as one row per line, XLSX as one row per workbook.
SOURCE_FILE_SCHEMAS = {
    "extract_lines": make_schema(
        line_id=LONG, folder=TEXT, file_name=TEXT, line_no=INT, csv_text=TEXT
    ),
    "workbooks": make_schema(
        workbook_id=LONG, folder=TEXT, file_name=TEXT, file_bytes=BinaryType()
    ),
}

# Short header aliases used in spreadsheets, in addition to the snake_case and PascalCase names.
_SHORT_HEADERS = {
    "attendance_status": "Status",
    "comment_text": "Comments",
    "course_type": "Type",
    "department_location": "Location",
    "exam_date": "Date",
    "exam_type": "Type",
    "full_name": "Name",
    "session_date": "Date",
    "teaching_role": "Role",
}
_ACRONYMS = ("id", "dob", "gpa")


def get_accepted_headers(column: str) -> list[str]:
    """Return a raw column's accepted headers by priority: ``student_id``, then ``StudentID``."""
    words = (
        word.upper() if word in _ACRONYMS else word.title()
        for word in column.split("_")
    )
    headers = [column, "".join(words)]
    if column in _SHORT_HEADERS:
        headers.append(_SHORT_HEADERS[column])
    return headers
