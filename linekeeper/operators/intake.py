"""Ingestion phase of the daily load: turn runs and delivered files into validated rows."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    localtimestamp,
    size,
    sort_array,
    struct,
    when,
)

from linekeeper.functions.paths import is_delta_file
from linekeeper.functions.values import first_matching_label, list_items, total
from linekeeper.operators.delta import MATCH_KEY, match_key_columns
from linekeeper.operators.delta_files import (
    DELTA_FIELDS,
    MAX_MALFORMED_LINES,
    DeltaLines,
    rejected_lines,
    valid_lines,
)
from linekeeper.operators.file_contents import prefilter_files
from linekeeper.operators.inputs import RUN_ORDER, select_file_versions
from linekeeper.operators.joins import join_split, semi_join
from linekeeper.operators.latest import latest_by
from linekeeper.sources.deliveries import read_lines_and_sizes, get_payload_sizes
from linekeeper.sources.scratch import materialise

# Maps each failure outcome to the stage that detects it and the message to log.
FAILURE_REASONS = {
    "no_settings": ("wait", "The run's settings name no file."),
    "missing_input": (
        "wait",
        "An expected file had not arrived by the end of the run date.",
    ),
    "bad_archive": ("unzip", "An archive is damaged or lacks its text file."),
    "bad_key": ("service", "A delta file holds an empty or repeated service key."),
    "too_many_errors": ("service", "A delta file holds too many malformed lines."),
}


def select_files_with_sizes(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return the equivalent of ``Intake.sized_picks``, for jobs that do not need parsed lines."""
    selected = materialise(select_file_versions(runs, files))
    return join_split(
        selected,
        materialise(get_payload_sizes(prefilter_files(files, selected))),
        ["file_id"],
    )


class Intake:
    """Processes a batch of runs through the wait, fetch, unzip and validation stages.

    ``picks`` holds the selected version of each expected file for each ready run, and is computed
    eagerly. All later steps are lazy. A file selected by several runs is read, sized and validated
    in a single pass; the runs then succeed or fail independently.
    """

    def __init__(
        self,
        runs: DataFrame,
        files: DataFrame,
        max_malformed: int = MAX_MALFORMED_LINES,
    ) -> None:
        self._runs = runs
        self._most_malformed = max_malformed
        self.picks = materialise(select_file_versions(runs, files))
        self._files = prefilter_files(files, self.picks)

    @cached_property
    def lines(self) -> DeltaLines:
        """The parsed delta file lines, and the size of every file read."""
        return DeltaLines(
            read_lines_and_sizes(self._files, wanted=is_delta_file("path"))
        )

    @property
    def sized_picks(self) -> DataFrame:
        """The selected files with uncompressed ``text_bytes``; null for an unreadable archive."""
        sizes = self.lines.parsed.filter(col("line_no") == 0).select(
            "file_id", "text_bytes"
        )
        return join_split(self.picks, sizes, ["file_id"])

    @cached_property
    def outcomes(self) -> DataFrame:
        """Each run's outcome (loaded or a failure reason), with staged and rejected row counts."""
        expects_files = col("remote_dir").isNotNull() & (
            size(list_items("remote_files")) > 0
        )
        outcome = first_matching_label(
            {
                "no_settings": ~coalesce(expects_files, lit(False)),
                "missing_input": col("n_ok").isNull(),
                "bad_archive": col("bad_archive"),
                "bad_key": col("bad_key"),
                "too_many_errors": col("worst_file") > self._most_malformed,
            },
            otherwise="loaded",
        )
        is_loaded = col("outcome") == "loaded"
        results = self._runs.join(self._findings(), "run_id", "left").withColumn(
            "outcome", outcome
        )
        return materialise(
            results.select(
                *RUN_ORDER,
                "outcome",
                when(is_loaded, col("n_ok")).otherwise(0).alias("staged_rows"),
                when(is_loaded, col("n_malformed")).otherwise(0).alias("rejected_rows"),
            )
        )

    @property
    def loaded_runs(self) -> DataFrame:
        """The outcomes of the successful runs."""
        return self.outcomes.filter(col("outcome") == "loaded")

    def staged_rows(self, runs: DataFrame) -> DataFrame:
        """Return the valid lines for each of ``runs``, which must all be successful runs."""
        staged = join_split(
            self._ok_lines(), _deduplicate_run_files(self._picks_of(runs)), ["file_id"]
        )
        return staged.select(*RUN_ORDER, "file_no", "file_id", "line_no", *DELTA_FIELDS)

    @property
    def failures(self) -> DataFrame:
        """One failure log entry per failed run."""
        entries = (
            when(
                col("outcome") == outcome,
                struct(lit(stage).alias("stage"), lit(message).alias("message")),
            )
            for outcome, (stage, message) in FAILURE_REASONS.items()
        )
        return (
            self.outcomes.withColumn("entry", coalesce(*entries))
            .dropna(subset="entry")
            .select("run_id", "entry.*", localtimestamp().alias("error_at"))
        )

    def latest_reports(self, runs: DataFrame, *group_by: str) -> DataFrame:
        """Return the latest reported status per service key and ``group_by`` columns of the runs.

        ``reported_as_of`` is the reporting run's sort key. Only a file's last use can supply the
        latest report, so its lines are not duplicated for the other runs that selected it.
        """
        order = ["reported_as_of", "file_no"]
        run_files = self._picks_of(runs).withColumn(
            "reported_as_of", struct(*RUN_ORDER)
        )
        last_use = latest_by(
            run_files.select("file_id", *group_by, *order),
            ["file_id", *group_by],
            order,
        )
        reports = join_split(self._keyed_lines(), last_use, ["file_id"])
        return latest_by(reports.drop("file_id"), [*MATCH_KEY, *group_by], order).drop(
            "file_no"
        )

    def report_counts(self, runs: DataFrame) -> DataFrame:
        """Count how many of the given runs report each service key (``n_runs``).

        Runs that selected the same set of delta files are pre-aggregated before joining the lines.
        """
        file_sets = (
            self._picks_of(runs)
            .groupBy("run_id")
            .agg(sort_array(collect_set("file_id")).alias("file_ids"))
            .groupBy("file_ids")
            .agg(F.min("run_id").alias("bundle"), count("*").alias("n_runs"))
            .select(explode("file_ids").alias("file_id"), "bundle", "n_runs")
        )
        return (
            join_split(self._keyed_lines(), file_sets, ["file_id"])
            .select(*MATCH_KEY, "bundle", "n_runs")
            .distinct()
            .groupBy(*MATCH_KEY)
            .agg(F.sum("n_runs").alias("n_runs"))
        )

    @property
    def quarantine(self) -> DataFrame:
        """The rejected lines and unreadable archives among the selected files."""
        return semi_join(rejected_lines(self.lines.checked), self.picks, ["file_id"])

    def _findings(self) -> DataFrame:
        """Aggregate the file validation results for each ready run."""
        verdict = col("verdict")
        verdicts = self.lines.parsed.select("file_id", verdict).union(
            self.lines.repeated.select("file_id", lit("duplicate_key"))
        )
        file_stats = verdicts.groupBy("file_id").agg(
            count_if(verdict == "ok").alias("n_ok"),
            count_if(verdict == "malformed").alias("n_malformed"),
            bool_or(verdict == "unreadable").alias("bad_archive"),
            bool_or(verdict.isin("null_key", "duplicate_key")).alias("bad_key"),
        )
        return (
            join_split(_deduplicate_run_files(self.picks), file_stats, ["file_id"])
            .groupBy("run_id")
            .agg(
                bool_or("bad_archive").alias("bad_archive"),
                bool_or("bad_key").alias("bad_key"),
                F.max("n_malformed").alias("worst_file"),
                total("n_ok").alias("n_ok"),
                total("n_malformed").alias("n_malformed"),
            )
        )

    def _picks_of(self, runs: DataFrame) -> DataFrame:
        return self.picks.filter(is_delta_file("remote_path")).join(
            runs, "run_id", "left_semi"
        )

    def _ok_lines(self) -> DataFrame:
        # Successful runs have no files with duplicate keys, so the duplicate check can be skipped.
        return valid_lines(self.lines.parsed)

    def _keyed_lines(self) -> DataFrame:
        keyed = self._ok_lines().withColumns(match_key_columns())
        return keyed.select("file_id", *MATCH_KEY, "cod_estado")


def _deduplicate_run_files(run_files: DataFrame) -> DataFrame:
    """Deduplicate to one row per run and file, keeping the highest ``file_no``."""
    return run_files.groupBy(*RUN_ORDER, "file_id").agg(
        F.max("file_no").alias("file_no")
    )
