"""Declared schemas of the roster, register and import tables, and a holder for them.

The tables are read with their declared schemas rather than inferred ones, so a
file with a drifting type fails at the scan instead of silently changing results.
"""

from __future__ import annotations

import os
from dataclasses import MISSING, dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def schema_of(*fields: tuple[str, DataType]) -> StructType:
    """A flat schema of nullable columns."""
    return StructType([StructField(name, kind, True) for name, kind in fields])


_STUDENT_FIELDS = (
    ("id", LongType()), ("student_id", StringType()), ("display_name", StringType()),
    ("class_grade", StringType()), ("class_grade_number", IntegerType()), ("year_group_id", LongType()),
    ("homeroom_advisor_id", LongType()),
)
_CLASS_MARK_FIELDS = (
    ("student_id", LongType()), ("class_id", LongType()), ("date", DateType()), ("period", IntegerType()),
    ("status", StringType()), ("note", StringType()),
)
_HOMEROOM_MARK_FIELDS = (
    ("student_id", LongType()), ("year_group_id", LongType()), ("date", DateType()),
    ("status", StringType()), ("note", StringType()),
)
_IMPORTED_AT = ("imported_at", TimestampNTZType())

STUDENT_SCHEMA = schema_of(*_STUDENT_FIELDS)
TEACHER_SCHEMA = schema_of(("id", LongType()), ("full_name", StringType()))
YEAR_GROUP_SCHEMA = schema_of(("id", LongType()), ("name", StringType()), ("program", StringType()))
SCHOOL_CLASS_SCHEMA = schema_of(
    ("id", LongType()), ("name", StringType()), ("program_code", StringType()), ("archived", BooleanType())
)
MEMBERSHIP_SCHEMA = schema_of(("class_id", LongType()), ("user_id", LongType()), ("deleted_at", TimestampNTZType()))
CLASS_ATTENDANCE_SCHEMA = schema_of(*_CLASS_MARK_FIELDS)
HOMEROOM_ATTENDANCE_SCHEMA = schema_of(*_HOMEROOM_MARK_FIELDS)
STUDENT_IMPORT_SCHEMA = schema_of(*_STUDENT_FIELDS, _IMPORTED_AT)
CLASS_MARK_IMPORT_SCHEMA = schema_of(*_CLASS_MARK_FIELDS, _IMPORTED_AT)
HOMEROOM_MARK_IMPORT_SCHEMA = schema_of(*_HOMEROOM_MARK_FIELDS, _IMPORTED_AT)

SCHEMAS: dict[str, StructType] = {
    "student": STUDENT_SCHEMA,
    "teacher": TEACHER_SCHEMA,
    "year_group": YEAR_GROUP_SCHEMA,
    "school_class": SCHOOL_CLASS_SCHEMA,
    "membership": MEMBERSHIP_SCHEMA,
    "class_attendance": CLASS_ATTENDANCE_SCHEMA,
    "homeroom_attendance": HOMEROOM_ATTENDANCE_SCHEMA,
    "student_import": STUDENT_IMPORT_SCHEMA,
    "class_mark_import": CLASS_MARK_IMPORT_SCHEMA,
    "homeroom_mark_import": HOMEROOM_MARK_IMPORT_SCHEMA,
}

# Mark keys: rows that agree on these columns describe the same mark.
CLASS_MARK_KEY = ["student_id", "class_id", "date", "period"]
HOMEROOM_MARK_KEY = ["student_id", "year_group_id", "date"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a folder of tables (`<dir>/<name>.parquet`)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class AttendanceTables:
    """The seven roster and register tables the reports read.

    `class_attendance` and `homeroom_attendance` may be streaming DataFrames; the
    record builders only use operations Spark supports on a stream joined with
    static roster tables. `stored_lessons` and `stored_homerooms` are the registers as they are
    stored: counting their rows costs little, and other marks put in their place number about as many.
    """

    student: DataFrame
    teacher: DataFrame
    year_group: DataFrame
    school_class: DataFrame
    membership: DataFrame
    class_attendance: DataFrame
    homeroom_attendance: DataFrame
    stored_lessons: DataFrame | None = None
    stored_homerooms: DataFrame | None = None

    def with_marks(self, **marks: DataFrame) -> "AttendanceTables":
        """Same roster, other register tables (for refreshed or streamed marks)."""
        return replace(self, **marks)

    @classmethod
    def names(cls) -> list[str]:
        return [f.name for f in fields(cls) if f.default is MISSING]


def read_tables(spark: SparkSession, tables_dir: str) -> AttendanceTables:
    """Read the seven report tables from `<tables_dir>/<name>.parquet`."""
    tables = {name: read_table(spark, tables_dir, name) for name in AttendanceTables.names()}
    return AttendanceTables(**tables, stored_lessons=tables["class_attendance"], stored_homerooms=tables["homeroom_attendance"])
