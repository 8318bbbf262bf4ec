"""Early warning: how likely a student is to miss many of the lessons still to come.

The first part of the year teaches the model. Its days up to a cutoff are parted in two:
students' absence rates in the first half are set against whether they missed a tenth or
more of their lessons in the second. The logistic curve fitted to that gives each student's
risk from the rate up to the cutoff. Later records play no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHRONIC = 0.1
#: Rates of students with few lessons are drawn towards the school's, as if they had so many more lessons at its rate.
BORROWED_LESSONS = 20


def absence_risk(class_records: DataFrame, start: dt.date, cutoff: dt.date, absent_status: str = "Absent") -> DataFrame:
    """(student_key, risk) for every student with a record from `start` to `cutoff`, both included."""
    middle = start + (cutoff - start) / 2
    known, early = F.col("date").between(F.lit(start), F.lit(cutoff)), F.col("date") <= F.lit(middle)
    absent = F.col("status") == F.lit(absent_status)
    students = class_records.where(known).groupBy("student_key").agg(
        F.count(F.lit(1)).alias("lessons"), F.count_if(absent).alias("missed"),
        F.count_if(early).alias("early_lessons"), F.count_if(early & absent).alias("early_missed"),
    ).checkpoint()
    school = students.agg(F.sum("missed") / F.sum("lessons")).first()[0] or 0.0

    def rate(missed: str, lessons: str) -> Column:
        return (F.col(missed) + BORROWED_LESSONS * school) / (F.col(lessons) + BORROWED_LESSONS)

    late_lessons, late_missed = F.col("lessons") - F.col("early_lessons"), F.col("missed") - F.col("early_missed")
    lessons_learned = students.where((F.col("early_lessons") > 0) & (late_lessons > 0)).select(
        array_to_vector(F.array(rate("early_missed", "early_lessons"))).alias("features"),
        (late_missed >= CHRONIC * late_lessons).cast("double").alias("label"),
    )
    if lessons_learned.isEmpty():  # nobody to learn from: the rate itself is all there is to say
        return students.select("student_key", rate("missed", "lessons").alias("risk"))
    model = LogisticRegression(regParam=1e-6).fit(lessons_learned)
    slope, level = float(model.coefficients[0]), float(model.intercept)
    return students.select("student_key", (1 / (1 + F.exp(-(level + slope * rate("missed", "lessons"))))).alias("risk"))
