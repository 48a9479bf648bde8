"""Monthly employee KPIs kept current while the POS feed streams in.

Each batch goes into the stored sales lines (`storeledger.sources.sales_lines`),
which tell the sales periods that it changed. Only those months are computed
again, from lines that Spark reads with the periods as literal filters, and
only their partitions of the result are overwritten. The employees of the last
run are kept as well: when somebody is hired, leaves or changes, the months
with sales under that id are computed again.

A mark says up to which step of the lines' log the result is current. It is
written after the result, so whatever a stopped run left undone is made up for
by the next batch or start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.operators.kpis import employee_monthly
from storeledger.session import path_exists
from storeledger.sources.sales_lines import SalesLines, is_one_of
from storeledger.streaming.feed_stream import FILES_PER_TRIGGER, read_feed_stream, run_to_end

PERIOD = list(schemas.PERIOD)
MONTHLY_DDL = (
    "month_num int, year int, employee_id int, first_name string, last_name string, employment_type string, "
    "position string, department string, hours_worked int, total_sales decimal(20,2), "
    "sales_per_hour decimal(10,2), protection_attach_rate decimal(10,2), membership_attach decimal(10,2), "
    "service_attach_rate decimal(10,2), returns_rate decimal(10,2)"
)


class EmployeeMonths:
    """The employee-month table in `state_dir`, with the sales lines and employees that it is computed from."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.lines = SalesLines(spark, os.path.join(state_dir, "lines"), os.path.join(state_dir, "lines_state"))
        self.result_dir = os.path.join(state_dir, "employee_monthly")
        self.marks_dir = os.path.join(state_dir, "marks")
        self.employee_dir = os.path.join(state_dir, "employees")

    def start(self, base: DataFrame, employees: DataFrame) -> None:
        """Stores the starting lines once and the employees at every start, and brings the result up to date."""
        if not self.lines.is_complete():
            self.lines.replace(base)
        mark = self._mark()
        folder = os.path.join(self.employee_dir, f"start-{mark['start'] + 1 if mark else 1}")
        employees.write.mode("overwrite").parquet(folder)
        changed = None
        if mark:
            old, new = self._employees(mark["start"]), self.spark.read.schema(schemas.CLEAN_EMPLOYEES_DDL).parquet(folder)
            changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select("employee_id").distinct()
        self._bring_up_to_date(mark["start"] + 1 if mark else 1, changed)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in a batch of raw feed lines; the same batch again changes nothing."""
        self.lines.apply(batch)
        self._bring_up_to_date(self._mark()["start"])

    def read(self) -> DataFrame:
        months = self.spark.read.schema(f"{MONTHLY_DDL}, is_row boolean").parquet(self.result_dir)
        return months.where("is_row").select(*[c.strip().split(" ")[0] for c in MONTHLY_DDL.split(", ")])

    def _mark(self):
        if not path_exists(self.spark, self.marks_dir):
            return None
        marks = self.spark.read.schema("start bigint, step bigint").parquet(self.marks_dir)
        return marks.orderBy(F.desc("start"), F.desc("step")).first()

    def _employees(self, start: int) -> DataFrame:
        return self.spark.read.schema(schemas.CLEAN_EMPLOYEES_DDL).parquet(os.path.join(self.employee_dir, f"start-{start}"))

    def _bring_up_to_date(self, start: int, changed_employees: DataFrame | None = None) -> None:
        mark, step = self._mark(), self.lines.latest()["step"]
        if mark is None:
            self._write_months(self.lines.read(), start, None)
        else:
            periods = set(self.lines.touched_periods(mark["step"]))
            if changed_employees is not None:
                sold = self.lines.read().select("employee_id", *PERIOD).join(changed_employees, "employee_id", "left_semi")
                periods |= {tuple(r) for r in sold.select(*PERIOD).distinct().collect()}
            if periods:
                year, month = ([p[i] for p in periods] for i in (0, 1))
                near = self.lines.read().where(is_one_of("year", sorted(set(year), key=str)))
                near = near.where(is_one_of("month_num", sorted(set(month), key=str)))
                self._write_months(near, start, sorted(periods, key=str))
        row = self.spark.createDataFrame([(start, step)], "start bigint, step bigint")
        row.coalesce(1).write.mode("append").parquet(self.marks_dir)

    def _write_months(self, lines: DataFrame, start: int, periods: list[tuple] | None) -> None:
        """Overwrites the months of `periods`, all if None. A month that lost its last line keeps a row that marks it as empty."""
        months = employee_monthly(lines, self._employees(start)).withColumn("is_row", F.lit(True))
        if periods is not None:
            wanted = self.spark.createDataFrame(periods, "year int, month_num int")
            same = months["year"].eqNullSafe(wanted["year"]) & months["month_num"].eqNullSafe(wanted["month_num"])
            months = months.join(F.broadcast(wanted), same, "left_semi").unionByName(
                wanted.withColumn("is_row", F.lit(False)), allowMissingColumns=True)
        (months.write.mode("overwrite").option("partitionOverwriteMode", "static" if periods is None else "dynamic")
         .partitionBy(*PERIOD).parquet(self.result_dir))


def streaming_employee_monthly(base: DataFrame, employees: DataFrame, source: str, state_dir: str,
                               checkpoint_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Employee-month KPIs after all deliveries in `source`, late lines and corrections included.

    `base` are the clean sales lines to start from; later starts don't read them.
    """
    spark = base.sparkSession
    months = EmployeeMonths(spark, state_dir)
    months.start(base, employees)
    stream = read_feed_stream(spark, source, files_per_trigger)
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(months.apply))
    return months.read()
