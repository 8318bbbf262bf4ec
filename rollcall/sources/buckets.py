"""The lesson register as a bucketed table: stored once by class and student, joined without a shuffle.

Every report on lessons joins the marks with enrolments, on class and student. In a bucketed
table the marks of a class and student lie in one bucket, so removing repeated rows and the
join take the buckets as they are, and only the enrolments, small beside the register, are
shuffled. One shuffle at the load replaces one in every report.

Spark keeps the number of buckets and their columns in its catalog. With a shared metastore
every session can read the table by its name; otherwise `open_register` declares it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.tables import CLASS_ATTENDANCE_SCHEMA

BUCKETED_BY = ["class_id", "student_id"]


def store_register(register: DataFrame, name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write the register's distinct rows as the table `name` in the new folder `path`; returns the table.

    By default there are as many buckets as shuffle partitions, so that the enrolments of a
    join meet them as they come. Each bucket is one file, sorted by date: a report on a week
    skips the row groups of other dates.
    """
    spark = register.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = register.repartition(buckets, *BUCKETED_BY).dropDuplicates()
    dealt.write.bucketBy(buckets, *BUCKETED_BY).sortBy("date").option("path", path).saveAsTable(name)
    return spark.table(name)


def open_register(spark: SparkSession, name: str, path: str, buckets: int) -> DataFrame:
    """Declare a register that an earlier session stored under `path` with so many buckets; returns the table."""
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in CLASS_ATTENDANCE_SCHEMA)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""
        CREATE TABLE {name} ({columns}) USING parquet
        CLUSTERED BY ({", ".join(BUCKETED_BY)}) SORTED BY (date) INTO {buckets} BUCKETS
        LOCATION '{location}'
    """)
    return spark.table(name)
