"""Investment jobs. Each writes under ``<output>/investments`` and is safe to rerun or restart.

The project table is seeded from the portal's ``stored_projects``. A run updates it in a single load
as its final step, so an interrupted run leaves it unchanged.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.investments import (
    attachments,
    content,
    documents,
    quality,
    sync,
    vocabularies,
)
from erari.investments.content import PROJECT_KEY
from erari.investments.documents import EMPTY_TEMPLATE
from erari.investments.form import Form, source_keys
from erari.investments.vocabularies import TERM_KEY
from erari.operators.merge import with_missing_ids, merge_with_status
from erari.operators.reshape import union_all
from erari.sinks.exports import Export
from erari.sinks.quarantine import raise_on_violations
from erari.sinks.tables import StoredTable, Table
from erari.sources.inputs import SELECT_ALL, Inputs, Selection
from erari.workspace import run_concurrently, materialize

FOLDER = "investments"
DEFAULT_COLLECTION = "investments"

_ORGANIZATION_KEY = ["organization_id"]
PROJECT_IDS = Table(f"{FOLDER}/project_ids", key=_ORGANIZATION_KEY)
PROJECT_CODES = Table(f"{FOLDER}/project_codes", key=_ORGANIZATION_KEY)
EXTRA_DATA = Table(f"{FOLDER}/extra_data", key=_ORGANIZATION_KEY)
INDEX_VIOLATIONS = Table(f"{FOLDER}/index_violations", key=_ORGANIZATION_KEY)
VIOLATIONS = Table(f"{FOLDER}/violations", key=_ORGANIZATION_KEY)
UNKNOWN_KEYS = Table(f"{FOLDER}/unknown_keys", key=_ORGANIZATION_KEY)
UNMAPPED_FIELDS = Table(f"{FOLDER}/unmapped_fields")
VOCABULARIES = Table(f"{FOLDER}/vocabularies", key=TERM_KEY)
ATTACHMENTS = Table(f"{FOLDER}/attachments", key=_ORGANIZATION_KEY)
UPLOAD_RECORDS = Table(f"{FOLDER}/upload_records", key=_ORGANIZATION_KEY)
PENDING_UPLOADS = Table(f"{FOLDER}/unanswered_uploads", key=_ORGANIZATION_KEY)
OUTBOX = Table(f"{FOLDER}/outbox", key=_ORGANIZATION_KEY)
DELETIONS = Table(f"{FOLDER}/deletions", key=_ORGANIZATION_KEY)
SKIPPED_ORGANIZATIONS = Table(f"{FOLDER}/skipped_organizations", key=_ORGANIZATION_KEY)
PROJECTS = Table(f"{FOLDER}/projects", key=["stored_id"])

DOCUMENTS_EXPORT = Export(f"{FOLDER}/documents", "organization_id bigint")
REQUEST_BODIES_EXPORT = Export(f"{FOLDER}/request_bodies", "organization_id bigint")


@dataclass(frozen=True)
class PreparedSource:
    """Parsed and validated source data, with everything needed to build the project documents."""

    form: Form
    entries: DataFrame
    projects: DataFrame
    term_uses: DataFrame
    vocabularies: DataFrame
    attachments: DataFrame
    upload_records: DataFrame

    def documents(
        self, files: DataFrame | None = None, template: str = EMPTY_TEMPLATE
    ) -> DataFrame:
        """Build project documents with locally generated term ids and the URLs in ``files`` (placeholders if omitted)."""
        terms = vocabularies.get_created_terms(self.vocabularies)
        files = (
            documents.with_placeholder_url(self.attachments) if files is None else files
        )
        return documents.build_project_documents(
            self.projects, self.form, self.term_uses, terms, files, template
        )


def refresh_investments(
    inputs: Inputs,
    output: str,
    selection: Selection = SELECT_ALL,
    collection_id: str = DEFAULT_COLLECTION,
    kept_codes: DataFrame | None = None,
) -> DataFrame:
    """Run the full investments pipeline and return the remaining projects, marked created, updated or untouched."""
    prepared, table = run_concurrently(
        inputs.spark,
        lambda: prepare_source(inputs, output, selection, collection_id),
        lambda: _init_project_table(inputs, output),
    )
    stored = table.read()
    (_, changes), deleted = run_concurrently(
        inputs.spark,
        lambda: _write_outbox(prepared, stored, output),
        lambda: _write_deletions(prepared.entries, stored, inputs, output, kept_codes),
    )
    table.replace(_assign_stored_ids(changes, stored, inputs), cleared=deleted)
    remaining = merge_with_status(changes, stored, "stored_id", removed=deleted)
    return remaining.select(
        *sync.PUBLIC_CODE_KEY, "stored_id", "project_id", "title", "status"
    )


def prepare_source(
    inputs: Inputs,
    output: str,
    selection: Selection,
    collection_id: str = DEFAULT_COLLECTION,
) -> PreparedSource:
    """Parse each JSON payload once, report data quality issues, add missing terms and list the attachments."""
    spark = inputs.spark
    form = Form.read(inputs)
    known_keys = inputs.lookups.source_keys
    custom_fields = inputs.table("custom_fields")
    complex_field_keys = source_keys(
        [field for field in form.fields if field not in form.plain_fields]
    )
    entries, downloads = run_concurrently(
        spark,
        lambda: _read_index(inputs, selection),
        lambda: _read_downloads(
            selection.of(inputs.table("investment_details")),
            kept_keys=complex_field_keys,
        ),
    )
    latest = content.get_latest_downloads(downloads.drop("file_texts"))
    files = materialize(
        content.join_detail_files(content.get_listed_projects(entries), latest)
    )
    projects = files.filter(F.isnotnull("content"))

    def resolve_terms() -> DataFrame:
        term_uses = materialize(documents.term_uses(projects, form, custom_fields))
        _add_missing_terms(term_uses, inputs, output)
        return term_uses

    organizations = entries.select(*_ORGANIZATION_KEY).union(
        files.select(*_ORGANIZATION_KEY)
    )
    unmapped = custom_fields.filter(F.col("uid").isin(list(form.unmapped_uids))).select(
        "uid", "field_type"
    )
    unknown_keys = quality.count_unknown_keys(projects, known_keys)
    term_uses, (manifest, uploads), *_ = run_concurrently(
        spark,
        resolve_terms,
        lambda: _write_attachments(
            projects, downloads, organizations, output, collection_id
        ),
        lambda: VIOLATIONS.at(spark, output).replace(
            quality.find_violations(entries, files, form), cleared=organizations
        ),
        lambda: UNKNOWN_KEYS.at(spark, output).replace(
            unknown_keys, cleared=organizations
        ),
        lambda: UNMAPPED_FIELDS.at(spark, output).overwrite(unmapped),
    )
    return PreparedSource(
        form,
        entries,
        projects,
        term_uses,
        VOCABULARIES.at(spark, output).read(),
        manifest,
        uploads,
    )


def transform_projects(
    inputs: Inputs,
    output: str,
    selection: Selection = SELECT_ALL,
    collection_id: str = DEFAULT_COLLECTION,
) -> DataFrame:
    """Write project documents as JSON Lines partitioned by organization, and return the projects."""
    prepared = prepare_source(inputs, output, selection, collection_id)
    project_documents = materialize(
        prepared.documents().drop("listed_at", "is_complete")
    )
    DOCUMENTS_EXPORT.at(inputs.spark, output).write_lines(
        project_documents, F.col("document"), prepared.entries, PROJECT_KEY
    )
    return project_documents


def write_request_bodies(
    inputs: Inputs,
    output: str,
    answers: DataFrame,
    template: str = EMPTY_TEMPLATE,
    selection: Selection = SELECT_ALL,
    collection_id: str = DEFAULT_COLLECTION,
) -> DataFrame:
    """Write and return each project's request ``body``: the template filled with its document and upload responses.

    ``answers`` holds the ``documents.UPLOAD_RESPONSE_FIELDS`` for each ``documents.ATTACHMENT_KEY`` from
    :func:`list_uploads`. Uploads without a URL are reported as pending, and their projects are skipped.
    """
    prepared = prepare_source(inputs, output, selection, collection_id)
    files = materialize(documents.join_upload_responses(prepared.attachments, answers))
    pending_uploads = files.filter(F.isnull("url")).select(
        *documents.ATTACHMENT_KEY, "name"
    )
    complete_documents = prepared.documents(files, template).filter("is_complete")
    bodies, _ = run_concurrently(
        inputs.spark,
        lambda: materialize(
            complete_documents.select(*PROJECT_KEY, F.col("document").alias("body"))
        ),
        lambda: PENDING_UPLOADS.at(inputs.spark, output).replace(
            pending_uploads, cleared=prepared.entries
        ),
    )
    REQUEST_BODIES_EXPORT.at(inputs.spark, output).write_lines(
        bodies, F.col("body"), prepared.entries, PROJECT_KEY
    )
    return bodies


def upsert_projects(
    inputs: Inputs,
    output: str,
    selection: Selection = SELECT_ALL,
    collection_id: str = DEFAULT_COLLECTION,
) -> DataFrame:
    """Write create and update requests, apply them to the project table and return every project's action."""
    prepared, table = run_concurrently(
        inputs.spark,
        lambda: prepare_source(inputs, output, selection, collection_id),
        lambda: _init_project_table(inputs, output),
    )
    stored = table.read()
    actions, changes = _write_outbox(prepared, stored, output)
    table.replace(_assign_stored_ids(changes, stored, inputs))
    return actions.select(*PROJECT_KEY, "external_id", "title", "action", "stored_id")


def delete_projects(
    inputs: Inputs,
    output: str,
    selection: Selection = SELECT_ALL,
    kept_codes: DataFrame | None = None,
) -> DataFrame:
    """Delete and return the projects whose code is neither in the index nor in ``kept_codes``."""
    entries, table = run_concurrently(
        inputs.spark,
        lambda: _read_index(inputs, selection),
        lambda: _init_project_table(inputs, output),
    )
    deleted = _write_deletions(entries, table.read(), inputs, output, kept_codes)
    table.clear(deleted)
    return deleted


def extract_index(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Write the ids to download, the public codes and the extra data, and return the listed projects."""
    spark = inputs.spark
    entries = _read_index(inputs, selection)
    listed_projects = materialize(content.get_listed_projects(entries))
    extra_data = listed_projects.select(
        *PROJECT_KEY, F.to_json("extras").alias("extras")
    )
    run_concurrently(
        spark,
        lambda: PROJECT_IDS.at(spark, output).replace(
            listed_projects.select(*PROJECT_KEY, "file_name"), cleared=entries
        ),
        lambda: PROJECT_CODES.at(spark, output).replace(
            sync.get_listed_codes(entries), cleared=entries
        ),
        lambda: EXTRA_DATA.at(spark, output).replace(extra_data, cleared=entries),
        lambda: INDEX_VIOLATIONS.at(spark, output).replace(
            quality.index_violations(entries), cleared=entries
        ),
    )
    return content.flatten_listed_projects(listed_projects)


def check_source(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL, strict: bool = False
) -> DataFrame:
    """Write and return the source's violations. In ``strict`` mode, raise after writing if there are any."""
    form = Form.read(inputs)
    entries = _read_index(inputs, selection)
    details = selection.of(inputs.table("investment_details"))
    latest = content.get_latest_details(
        details, lambda key: key.isin("codi", *source_keys(form.date_fields))
    )
    detected = quality.find_violations(
        entries,
        content.join_detail_files(content.get_listed_projects(entries), latest),
        form,
    )
    table = VIOLATIONS.at(inputs.spark, output)
    violations = table.replace(
        detected,
        cleared=entries.select(*_ORGANIZATION_KEY).union(
            details.select(*_ORGANIZATION_KEY)
        ),
    )
    if strict:
        raise_on_violations(violations, table.path)
    return violations


def create_terms(inputs: Inputs, output: str) -> DataFrame:
    """Append and return the terms that are used by projects but missing from the vocabularies."""
    form = Form.read(inputs)
    projects = materialize(
        content.load_projects_with_keys(
            inputs, source_keys(form.vocabulary_fields + form.table_fields)
        )
    )
    return _add_missing_terms(
        documents.term_uses(projects, form, inputs.table("custom_fields")),
        inputs,
        output,
    )


def list_uploads(
    inputs: Inputs, output: str, collection_id: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Write an upload record for every attachment, and write and return the manifest of attachments to upload."""
    index = inputs.table("investment_index")
    downloads = _read_downloads(
        inputs.table("investment_details"),
        lambda key: key.isin(*attachments.ATTACHMENT_KEYS),
    )
    listed_projects = content.get_listed_projects(content.explode_index_entries(index))
    projects = content.join_detail_files(
        listed_projects,
        content.get_latest_downloads(downloads.drop("file_texts")),
        "inner",
    )
    return _write_attachments(projects, downloads, index, output, collection_id)[0]


def _read_index(inputs: Inputs, selection: Selection) -> DataFrame:
    return materialize(
        content.explode_index_entries(selection.of(inputs.table("investment_index")))
    )


def _read_downloads(
    details: DataFrame,
    key_predicate: content.KeyPredicate | None = None,
    kept_keys: Collection[str] = (),
) -> DataFrame:
    downloads = content.parse_details(
        content.prune_superseded_downloads(details), key_predicate, kept_keys
    )
    return materialize(attachments.extract_attachments(downloads, kept_keys))


def _init_project_table(inputs: Inputs, output: str) -> StoredTable:
    table = PROJECTS.at(inputs.spark, output)
    table.seed(sync.filter_stored_investments(inputs.table("stored_projects")))
    return table


def _assign_stored_ids(
    changes: DataFrame, stored: DataFrame, inputs: Inputs
) -> DataFrame:
    existing_projects = union_all([stored, inputs.table("stored_projects")])
    return with_missing_ids(
        changes, sync.PUBLIC_CODE_KEY, "stored_id", existing_projects
    )


def _add_missing_terms(term_uses: DataFrame, inputs: Inputs, output: str) -> DataFrame:
    table = VOCABULARIES.at(inputs.spark, output)
    seed = vocabularies.get_form_terms(inputs.table("custom_fields"))
    new_terms = materialize(
        vocabularies.find_new_terms(
            term_uses, seed.unionByName(table.read()) if table.exists() else seed
        )
    )
    table.replace(union_all([seed, vocabularies.to_vocabulary_rows(new_terms)]))
    return new_terms


def _write_attachments(
    projects: DataFrame,
    downloads: DataFrame,
    organizations: DataFrame,
    output: str,
    collection_id: str,
) -> list[DataFrame]:
    """Write the attachment manifest and the upload records, and return both as stored."""
    spark = projects.sparkSession
    manifest = attachments.manifest(projects, collection_id)
    records = attachments.upload_records(downloads, collection_id)
    return run_concurrently(
        spark,
        lambda: ATTACHMENTS.at(spark, output).replace(manifest, cleared=organizations),
        lambda: UPLOAD_RECORDS.at(spark, output).replace(
            records, cleared=organizations
        ),
    )


def _write_outbox(
    prepared: PreparedSource, stored: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write the outbox and return every project's action, plus the creates and updates as project table rows."""
    actions = sync.classify_upsert_actions(materialize(prepared.documents()), stored)
    requests = sync.build_outbox(actions).select(
        *PROJECT_KEY, "external_id", "title", "action", "stored_id", "document"
    )
    return actions, OUTBOX.at(stored.sparkSession, output).replace(
        requests, cleared=prepared.entries
    ).drop("action")


def _write_deletions(
    entries: DataFrame,
    stored: DataFrame,
    inputs: Inputs,
    output: str,
    kept_codes: DataFrame | None = None,
) -> DataFrame:
    # Include deleted projects that the portal still lists, so a rerun repeats the request instead of deleting another duplicate.
    pending_deletions = sync.filter_stored_investments(
        inputs.table("stored_projects")
    ).join(stored, "stored_id", "left_anti")
    to_delete = sync.deletions(
        entries,
        sync.get_listed_codes(entries, kept_codes),
        union_all([stored, pending_deletions]),
    )
    skipped = (
        sync.check_index_readability(entries)
        .filter(~F.col("readable"))
        .select(*_ORGANIZATION_KEY)
    )
    return run_concurrently(
        inputs.spark,
        lambda: DELETIONS.at(inputs.spark, output).replace(to_delete, cleared=entries),
        lambda: SKIPPED_ORGANIZATIONS.at(inputs.spark, output).replace(
            skipped, cleared=entries
        ),
    )[0]
