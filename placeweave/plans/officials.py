"""The officials job: archive lines in, one flat row per official out, as CSV and JSON lines.

Each line is decoded once.  One outer explode turns every line into either
its officials or a single reject row; that outcome is persisted and both
writes, the rejects and the stage counts come from it.  Line counts are
gathered with ``observe`` while the first write runs, so reporting needs no
extra pass over the archive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placeweave import schemas
from placeweave.functions.records import parse_urlencoded_args
from placeweave.operators.officials import explode_officials, official_columns
from placeweave.operators.responses import classify_lines
from placeweave.session import save_table, scratch_path
from placeweave.sinks.files import path_exists, sink_csv, sink_json_lines
from placeweave.sources.files import scan_json_lines
from placeweave.sources.tables import read_table


@dataclass
class OfficialsRun:
    """What one run of the officials job wrote and rejected."""

    csv_rows: int
    json_rows: int
    lines: int
    usable: int
    rejects: DataFrame

    @property
    def rejected(self) -> int:
        return self.lines - self.usable

    def stage_counts(self, spark: SparkSession) -> DataFrame:
        rows = [("lines", self.lines), ("usable", self.usable), ("rejected", self.rejected), ("officials", self.csv_rows)]
        return spark.createDataFrame(rows, "stage string, rows bigint")


def outcome_rows(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Officials and rejects of classified lines in one DataFrame.

    Rows with a non-null ``reason`` are rejects; rows with a non-null ``pos``
    are officials.  Works on batch and streaming input alike.
    """
    keep = keep or []
    exploded = explode_officials(classified, keep=keep, outer=True)
    out = exploded.select(
        *keep,
        "reason",
        "pos",
        *official_columns(F.col("doc"), F.col("pos"), F.col("official")),
    )
    return out.where(F.col("reason").isNotNull() | F.col("pos").isNotNull())


def officials_outcome(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> tuple[DataFrame, Observation]:
    """:func:`outcome_rows` of ``lines``, plus an observation of line counts.

    The observation reports ``lines`` and ``usable`` once an action has run
    over the result.
    """
    keep = keep or []
    obs = Observation()
    classified = classify_lines(lines, value, keep=keep).observe(
        obs, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("usable")
    )
    return outcome_rows(classified, keep), obs


def run_officials_transform(
    lines: DataFrame, csv_out: str, json_out: str, files: int | None = None, value: str = "value"
) -> OfficialsRun:
    """Write the officials of ``lines`` to new folders ``csv_out`` and ``json_out``.

    Contact lists are text in both outputs.  An existing output folder is an
    error, checked before anything is written: the job never deletes a path
    it was given.  Returns the row counts and the unusable lines with their
    reason.
    """
    spark = lines.sparkSession
    taken = [p for p in (csv_out, json_out) if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output already exists: {taken}")
    keep = [c for c in lines.columns if c in ("batch", "fetched_at")]
    outcome, obs = officials_outcome(lines, value, keep=keep)
    outcome = outcome.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        officials = outcome.where(F.col("pos").isNotNull()).select(*schemas.OFFICIALS_COLUMNS)
        csv_rows = sink_csv(officials, csv_out, files=files)
        json_rows = sink_json_lines(officials, json_out, files=files)
        counts = obs.get
        # Rejects are saved to the shared checkpoint folder before the
        # persisted outcome is released, so they outlive this run's cache.
        rejects = save_table(outcome.where(F.col("reason").isNotNull()).select(*keep, "reason"), "rejects")
    finally:
        outcome.unpersist()
    return OfficialsRun(csv_rows, json_rows, int(counts["lines"]), int(counts["usable"]), rejects)


def read_officials_json(spark: SparkSession, path: str) -> DataFrame:
    """Reload officials written as JSON lines with the declared column types."""
    return spark.read.schema(schemas.OFFICIALS).json(path)


def officials_transform(spark: SparkSession, root: str) -> DataFrame:
    """Run the officials job over the whole archive under ``root`` into new output folders.

    Returns the officials as written (read back from the JSON-lines output).
    """
    out = scratch_path(spark, "officials")
    run_officials_transform(read_table(spark, root, "response_archive"), f"{out}/csv", f"{out}/jsonl")
    return read_officials_json(spark, f"{out}/jsonl")


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows at each stage of the officials job, counted while the officials are written."""
    out = scratch_path(spark, "officials")
    run = run_officials_transform(read_table(spark, root, "response_archive"), f"{out}/csv", f"{out}/jsonl")
    return run.stage_counts(spark)


def run_officials_entry(spark: SparkSession, args: str | dict[str, str]) -> DataFrame:
    """The officials job from caller arguments, as a dict or URL-encoded ``key=value`` text.

    Keys: ``repinfoResponsesJsonlPath`` (a file, folder or glob of batch
    folders), ``officialsCsvOutputPath`` and ``officialsJsonlOutputPath``
    (both new folders).  A missing archive location is an error and nothing
    is written.  Returns
    one row per output: ``(output, rows)``.
    """
    params = parse_urlencoded_args(args) if isinstance(args, str) else dict(args)
    try:
        archive = params["repinfoResponsesJsonlPath"]
        csv_out = params["officialsCsvOutputPath"]
        json_out = params["officialsJsonlOutputPath"]
    except KeyError as err:
        raise ValueError(f"missing argument {err.args[0]}") from None
    if not archive:
        raise ValueError("the archive location is empty")
    if not any(ch in archive for ch in "*?[") and not path_exists(spark, archive):
        raise FileNotFoundError(f"archive not found: {archive}")
    run = run_officials_transform(scan_json_lines(spark, archive), csv_out, json_out)
    return spark.createDataFrame([("csv", run.csv_rows), ("jsonl", run.json_rows)], "output string, rows bigint")


def officials_entry(spark: SparkSession, root: str) -> DataFrame:
    """Run the officials job from URL-encoded arguments over the archive as JSON lines.

    The archive table is first published as a JSON-lines batch folder, the
    form in which the extract writes it, then the job reads that folder.
    """
    from placeweave.functions.text import form_encode_text
    from placeweave.sinks.files import sink_archive_batch

    out = scratch_path(spark, "officials-entry")
    archive = f"{out}/archive/extract-all"
    sink_archive_batch(read_table(spark, root, "response_archive"), archive)
    args = "&".join(
        f"{k}={form_encode_text(v)}"
        for k, v in (
            ("repinfoResponsesJsonlPath", f"{out}/archive/*"),
            ("officialsCsvOutputPath", f"{out}/csv"),
            ("officialsJsonlOutputPath", f"{out}/jsonl"),
        )
    )
    return run_officials_entry(spark, args)


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: ``python -m placeweave.plans.officials 'key=value&...'``.

    Exits with status 0 on success and 1 on any error.
    """
    import sys

    from placeweave.session import local_session

    argv = sys.argv[1:] if argv is None else argv
    try:
        spark = local_session()
        result = run_officials_entry(spark, "&".join(argv))
        for row in result.collect():
            print(f"{row['output']}\t{row['rows']}")
        return 0
    except Exception as err:  # report and fail
        print(f"officials job failed: {err}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    raise SystemExit(main())
