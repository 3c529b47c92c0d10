"""An outbox for notifying the portal of the organizations whose data a run has loaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erari.functions.numbers import zero_if_null
from erari.sinks.tables import Table

_SCHEMA = """
    run_no int, organization_id bigint, event string, file_names string, stored_rows bigint, clear_cache boolean,
    file_ids array<bigint>
"""


@dataclass(frozen=True)
class AnnouncementOutbox:
    """A job's outbox, with the ``event`` it announces and whether cached pages must then be invalidated."""

    folder: str
    event: str
    clear_cache: bool

    @property
    def table(self) -> Table:
        return Table(f"{self.folder}/announcements", key=["run_no", "organization_id"])

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Return all stored announcements, or an empty DataFrame if the job has not run."""
        return self.table.at(spark, output).read_or(spark.createDataFrame([], _SCHEMA))

    def add(
        self,
        files: DataFrame,
        stored_rows: DataFrame,
        output: str,
        run_no: int | None = None,
    ) -> None:
        """Add an announcement for each organization with loaded ``files``, including its ``stored_rows`` count.

        Call this as a job's last step. It is idempotent: only organizations with at least one unannounced
        file are announced, so reruns and restarts never duplicate or modify an announcement.
        ``run_no`` defaults to the last stored run number plus one.
        """
        outbox = self.table.at(files.sparkSession, output)
        last_run_no = F.lit(0)
        unannounced = files
        if outbox.exists():
            existing = outbox.read()
            unannounced = files.join(
                existing.select(F.explode("file_ids").alias("file_id")),
                "file_id",
                "left_anti",
            )
            last_run_no = zero_if_null(existing.agg(F.max("run_no")).scalar())
        files_by_org = files.groupBy("organization_id").agg(
            F.array_join(F.sort_array(F.collect_list("file_name")), ",").alias(
                "file_names"
            ),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        )
        outbox.replace(
            files_by_org.join(unannounced, "organization_id", "left_semi")
            .join(
                stored_rows.groupBy("organization_id").count(),
                "organization_id",
                "left",
            )
            .select(
                (last_run_no + 1 if run_no is None else F.lit(run_no)).alias("run_no"),
                "organization_id",
                F.lit(self.event).alias("event"),
                "file_names",
                zero_if_null("count").alias("stored_rows"),
                F.lit(self.clear_cache).alias("clear_cache"),
                "file_ids",
            )
        )
