"""Budget jobs. Each job writes under ``<output>/budgets`` and is safe to rerun or restart at any point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.budgets import categories, import_files, quality, summaries
from erari.budgets.lines import LINE_KEY, budget_lines
from erari.budgets.rows import (
    BUDGET_FILE_KEY,
    ECONOMIC,
    FUNCTIONAL,
    PHASES,
    PLANNED,
    to_budget_rows,
)
from erari.operators.merge import with_missing_ids
from erari.operators.reshape import prepare_for_skew_join
from erari.periods import BUBBLE_YEARS
from erari.sinks.announcements import AnnouncementOutbox
from erari.sinks.exports import Export
from erari.sinks.quarantine import raise_on_violations
from erari.sinks.tables import Table
from erari.sources.downloads import read_records, filter_yearly_downloads
from erari.sources.inputs import SELECT_ALL, Inputs, Selection
from erari.sources.intake import register_files_to_load
from erari.sources.schemas import BUDGET_COLUMNS, BUDGET_HEADERS, string_columns
from erari.workspace import run_concurrently, materialize

FOLDER = "budgets"
ROWS = Table(
    f"{FOLDER}/rows",
    key=BUDGET_FILE_KEY,
    partition_by=["file_year"],
    schema=f"organization_id bigint, file_year int, record_no int, file_id bigint, {string_columns(BUDGET_COLUMNS)}",
)
LINES = Table(f"{FOLDER}/lines", key=BUDGET_FILE_KEY)
NAMED_LINES = Table(f"{FOLDER}/named_lines", key=BUDGET_FILE_KEY)
TOTALS = Table(f"{FOLDER}/totals", key=BUDGET_FILE_KEY)
CATEGORIES = Table(f"{FOLDER}/categories", key=["category_id"])
NAME_HISTORY = Table(f"{FOLDER}/category_names", key=["organization_id"])
ROW_VIOLATIONS = Table(f"{FOLDER}/row_violations", key=BUDGET_FILE_KEY)
UNLOADABLE_FILES = Table(f"{FOLDER}/unloadable_files", key=BUDGET_FILE_KEY)
NAMELESS_LABELS = Table(f"{FOLDER}/nameless_labels", key=["organization_id"])
OVERFLOWED_LINES = Table(f"{FOLDER}/oversized_lines", key=[*BUDGET_FILE_KEY, "phase"])
NOTIFICATIONS = AnnouncementOutbox(FOLDER, "budgets_updated", clear_cache=True)

BUBBLES_EXPORT = Export(f"{FOLDER}/exports/bubbles", "organization_id bigint")
ANNUAL_DATA_EXPORT = Export(f"{FOLDER}/exports/annual", "file_year int")
PHASE_LINES_EXPORTS = {
    phase: Export(f"{FOLDER}/exports/{phase}", "file_year int, organization_id bigint")
    for phase in PHASES
}
IMPORT_FILES_EXPORT = Export(
    f"{FOLDER}/exports/import_files",
    "organization_id bigint, file_year int, phase string",
)

_OVERFLOWED_LINE_KEY = (*OVERFLOWED_LINES.key, *LINE_KEY)


def refresh_budgets(
    inputs: Inputs,
    output: str,
    selection: Selection = SELECT_ALL,
    bubble_years: Sequence[int] = BUBBLE_YEARS,
    run_no: int | None = None,
) -> DataFrame:
    """Run the full pipeline from downloads to lines, categories, totals and exports. Return all stored lines.

    A well-formed download overwrites all derived data for its organization and year, even if the
    result is empty. Each file is parsed once, and all phases and areas are aggregated together.
    The update notification is queued only after all writes complete.
    """
    spark = inputs.spark
    files, records = ingest_budget_files(inputs, output, selection)
    rows = inputs.corrections.of_sums(to_budget_rows(records))
    lines_table = LINES.at(spark, output)
    organizations = prepare_for_skew_join(files.select("organization_id").distinct())

    def load_lines() -> None:
        lines = lines_table.replace(
            budget_lines(rows, inputs, breakdowns=True), cleared=files
        )
        lines_all_years = lines_table.read().join(
            organizations, "organization_id", "left_semi"
        )
        run_concurrently(
            spark,
            lambda: TOTALS.at(spark, output).replace(
                summaries.totals(lines), cleared=files
            ),
            lambda: _report_overflowed_lines(lines, files, PHASES, output),
            lambda: _write_bubbles(lines_all_years, files, output, bubble_years),
            lambda: _write_annual_data(
                summaries.named_lines(lines, rows, inputs.lookups.categories),
                files,
                output,
            ),
        )

    def load_categories() -> None:
        # Names from later years take precedence, so also read the years that this run does not load.
        rows_all_years = to_budget_rows(ROWS.at(spark, output).read()).join(
            organizations, "organization_id", "left_semi"
        )
        _upsert_categories(rows_all_years, files, inputs, output)

    run_concurrently(
        spark,
        load_lines,
        load_categories,
        lambda: _quarantine_invalid_data(rows, inputs, output, files),
    )
    stored_lines = lines_table.read()
    NOTIFICATIONS.add(files, stored_lines, output, run_no)
    return stored_lines


def ingest_budget_files(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> tuple[DataFrame, DataFrame]:
    """Decode, repair, validate and store the yearly downloads. Return the loaded files and their rows."""
    repairs = inputs.lookups.quote_repairs
    downloads = selection.of(
        filter_yearly_downloads(inputs.table("source_files"), "budget")
    )
    files = register_files_to_load(downloads, f"{output}/{FOLDER}", repairs)
    records = read_records(downloads, files, BUDGET_HEADERS, repairs)
    rows = records.select(*BUDGET_FILE_KEY, "record_no", "file_id", *BUDGET_COLUMNS)
    return files, ROWS.at(inputs.spark, output).replace(rows, cleared=files)


def publish_lines(
    inputs: Inputs, output: str, phase: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Export one phase's lines from ``budget_rows`` as JSON records per organization and year, and return them."""
    rows = selection.of(inputs.table("budget_rows"))
    lines, files = run_concurrently(
        inputs.spark,
        lambda: materialize(
            budget_lines(rows, inputs, [phase], breakdowns=phase == PLANNED)
        ),
        lambda: _quarantine_invalid_data(rows, inputs, output),
    )
    records = lines.drop("phase")
    key_columns = [name for name in LINE_KEY if name in lines.columns]
    run_concurrently(
        inputs.spark,
        lambda: PHASE_LINES_EXPORTS[phase]
        .at(inputs.spark, output)
        .write_records(records, files, key_columns),
        lambda: _report_overflowed_lines(lines, files, [phase], output),
    )
    return records


def publish_import_files(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Export lines from ``budget_rows`` as one JSON array per organization, year and phase, then read all arrays back.

    All three phases of a budget file are replaced together. A phase with no lines produces an empty
    array; a phase with no place or population is skipped and reported. Exports of explicitly
    selected files that no longer have any rows are removed.
    """
    rows = selection.of(inputs.table("budget_rows"))
    export = IMPORT_FILES_EXPORT.at(inputs.spark, output)
    lines, files = run_concurrently(
        inputs.spark,
        lambda: materialize(budget_lines(rows, inputs, breakdowns=True)),
        lambda: _quarantine_invalid_data(rows, inputs, output),
    )
    coverage = quality.check_population_coverage(
        files, inputs.table("places"), inputs.table("populations")
    )
    envelopes = import_files.build_array_envelopes(coverage)
    selected_files = (
        selection.of(export.manifest())
        .select(*BUDGET_FILE_KEY)
        .filter(F.lit(selection != SELECT_ALL))
    )
    run_concurrently(
        inputs.spark,
        lambda: export.write_documents(
            materialize(envelopes),
            import_files.serialize_array_elements(lines),
            files.union(selected_files),
        ),
        lambda: _report_overflowed_lines(lines, files, PHASES, output),
    )
    return import_files.explode_json_arrays(
        export.read_documents(import_files.VALUES_SCHEMA, keys=import_files.KEYS_SCHEMA)
    )


def check_rows(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL, strict: bool = False
) -> DataFrame:
    """Store and return the rule violations in ``budget_rows``. If ``strict``, raise after storing any violations."""
    rows = selection.of(inputs.table("budget_rows"))
    table = ROW_VIOLATIONS.at(inputs.spark, output)
    violations = table.replace(quality.row_violations(rows), cleared=rows)
    if strict:
        raise_on_violations(violations, table.path)
    return violations


def upsert_categories(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Upsert the categories from ``budget_rows`` into the category table, and return each with its action."""
    rows = selection.of(inputs.table("budget_rows"))
    return _upsert_categories(rows, rows, inputs, output)


def update_totals(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Replace the stored totals for the selected files in ``budget_rows``, and return the new totals.

    Totals of explicitly selected files that no longer have any rows are deleted.
    """
    rows = selection.of(inputs.table("budget_rows"))
    table = TOTALS.at(inputs.spark, output)
    files = rows.select(*BUDGET_FILE_KEY)
    if selection != SELECT_ALL and table.exists():
        files = files.unionByName(selection.of(table.read()).select(*BUDGET_FILE_KEY))
    return table.replace(
        summaries.totals(budget_lines(rows, inputs, areas=[ECONOMIC])), cleared=files
    )


def publish_bubbles(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Replace each selected organization's bubble chart dataset, pivoted on the selected years."""
    rows = selection.of(inputs.table("budget_rows"))
    lines = budget_lines(rows, inputs, [PLANNED], [ECONOMIC, FUNCTIONAL])
    return _write_bubbles(lines, rows, output, sorted(selection.years or BUBBLE_YEARS))


def publish_annual_data(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Replace the open dataset for each selected year in ``budget_rows``, and return all published years."""
    rows = selection.of(inputs.table("budget_rows"))
    lines = summaries.named_lines(
        budget_lines(rows, inputs), rows, inputs.lookups.categories
    )
    stored_files = selection.of(
        NAMED_LINES.at(inputs.spark, output).read_or(rows)
    ).select(*BUDGET_FILE_KEY)
    affected_files = stored_files.join(
        rows.select("file_year").distinct(), "file_year", "left_semi"
    )
    _write_annual_data(
        lines, rows.select(*BUDGET_FILE_KEY).unionByName(affected_files), output
    )
    return ANNUAL_DATA_EXPORT.at(inputs.spark, output).read_records(lines.schema)


def _quarantine_invalid_data(
    rows: DataFrame, inputs: Inputs, output: str, files: DataFrame | None = None
) -> DataFrame:
    """Quarantine rows that fail validation and files with no place or population. Return all checked file keys.

    If ``files`` is omitted, it is derived from ``rows`` in the same scan as the violations.
    """
    if files is None:
        findings = materialize(quality.find_violations_and_files(rows))
        violations, files = findings.dropna(subset=["rule"]), findings.filter(
            F.isnull("rule")
        )
    else:
        violations = quality.row_violations(rows)
    spark, files = inputs.spark, files.select(*BUDGET_FILE_KEY)
    coverage = quality.check_population_coverage(
        files, inputs.table("places"), inputs.table("populations")
    )
    run_concurrently(
        spark,
        lambda: ROW_VIOLATIONS.at(spark, output).replace(violations, cleared=files),
        lambda: UNLOADABLE_FILES.at(spark, output).replace(
            coverage.filter(~F.col("executed_loadable")), cleared=files
        ),
    )
    return files


def _report_overflowed_lines(
    lines: DataFrame, files: DataFrame, phases: Sequence[str], output: str
) -> None:
    overflowed_lines = lines.filter(F.isnull("amount")).select(
        *(name for name in lines.columns if name in _OVERFLOWED_LINE_KEY)
    )
    keys_to_clear = files.withColumn("phase", F.explode(F.lit(list(phases))))
    OVERFLOWED_LINES.at(lines.sparkSession, output).replace(
        overflowed_lines, cleared=keys_to_clear
    )


def _upsert_categories(
    rows: DataFrame, files: DataFrame, inputs: Inputs, output: str
) -> DataFrame:
    """Upsert into the category table, seeding it from ``stored_categories`` on the first run."""
    spark = inputs.spark
    table = CATEGORIES.at(spark, output)
    stored_categories = table.read_or(inputs.table("stored_categories"))
    catalogue = categories.build_category_catalogue(
        rows, files, inputs.lookups.categories, inputs.corrections.revenue_programs
    )
    changes, *_ = run_concurrently(
        spark,
        lambda: materialize(
            categories.get_category_changes(catalogue, stored_categories)
        ),
        lambda: table.seed(stored_categories),
        lambda: NAMELESS_LABELS.at(spark, output).replace(
            categories.nameless_labels(rows), cleared=files
        ),
    )
    table.replace(
        with_missing_ids(
            changes, categories.CATEGORY_KEY_COLUMNS, "category_id", stored_categories
        )
    )
    return categories.classify_category_actions(changes, stored_categories)


def _write_bubbles(
    lines: DataFrame, files: DataFrame, output: str, years: Sequence[int]
) -> DataFrame:
    bubbles = materialize(summaries.build_bubbles(lines, years))
    BUBBLES_EXPORT.at(lines.sparkSession, output).write_records(bubbles, cleared=files)
    return bubbles


def _write_annual_data(named_lines: DataFrame, files: DataFrame, output: str) -> None:
    """Store the named lines for ``files``, then export the affected years for all organizations."""
    table = NAMED_LINES.at(named_lines.sparkSession, output)
    table_existed = table.exists()
    lines_to_export = table.replace(named_lines, cleared=files)
    years = files.select("file_year").distinct()
    if table_existed:
        years = materialize(years)
        lines_to_export = (
            table.read()
            .join(years, "file_year", "left_semi")
            .select(*named_lines.columns)
        )
    ANNUAL_DATA_EXPORT.at(table.spark, output).write_records(
        lines_to_export, cleared=years
    )
