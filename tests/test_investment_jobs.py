import hashlib
import json

import pytest
from pyspark.sql import functions as F

from erari.investments import content, jobs, quality, queries
from erari.sinks.quarantine import DataQualityError
from erari.sources.inputs import Inputs, Selection
from erari.streaming.queries import investment_upsert
from tests.building import (
    CUSTOM_FIELDS,
    truncate_document,
    detail_file,
    index_document,
    write_inputs,
)
from tests.comparing import (
    assert_same_rows,
    to_sorted_tuples,
    read_published_records,
    records,
)


@pytest.fixture
def inputs(inputs_of):
    photo = {
        "id": 4,
        "codi": "PNG",
        "nom": "Foto",
        "filename": "a.png",
        "content": "QU\r\nJD",
    }
    return inputs_of(
        investment_index=[
            index_document(
                {"id": 1, "codi": "A", "tipus": None},
                {"id": 2, "codi": "B"},
                {"id": 3, "codi": "C"},
            ),
            truncate_document(index_document({"id": 1, "codi": "X"}, organization=2)),
        ],
        investment_details=[
            detail_file(
                "1-new.json",
                {
                    "codi": "A",
                    "nom_projecte": "Pont",
                    "tipus": "Via",
                    "imagenes": [photo],
                },
            ),
            detail_file(
                "2-new.json",
                {"codi": "B", "tipus": "Parc", "estat": "Aturat", "nou": 1},
            ),
            truncate_document(detail_file("3-new.json", {"codi": "C"})),
        ],
        stored_projects=[
            *(
                {"organization_id": 1, "external_id": code, "title": "Vell"}
                for code in ("A", "C", "GONE", "GONE")
            ),
            {"organization_id": 2, "external_id": "GONE"},
            {
                "stored_id": 900,
                "organization_id": 1,
                "plan_name": "action_1",
                "external_id": "B",
            },
        ],
    )


def test_restarted_or_repeated_refresh_matches_uninterrupted_run(
    spark, inputs, tmp_path, stop_before
):
    baseline_output = str(tmp_path / "unbroken")
    restarted_output = str(tmp_path / "restarted")
    jobs.refresh_investments(inputs, baseline_output)
    for failure_point in (jobs.ATTACHMENTS, jobs.DELETIONS):
        with stop_before(failure_point):
            jobs.refresh_investments(inputs, restarted_output)
    for _ in range(2):
        jobs.refresh_investments(inputs, restarted_output)
        for table in (jobs.PROJECTS, jobs.VOCABULARIES, jobs.ATTACHMENTS):
            assert_same_rows(
                table.at(spark, restarted_output).read(),
                records(table.at(spark, baseline_output).read()),
            )


def test_refresh_stores_documents_and_reports_skipped_data(spark, inputs, output):
    def read_rows(table, *columns):
        return to_sorted_tuples(table.at(spark, output).read(), *columns)

    jobs.refresh_investments(inputs, output, collection_id="12")
    projects = {
        external_id: (stored_id, document)
        for stored_id, external_id, document in read_rows(
            jobs.PROJECTS, "stored_id", "external_id", "document"
        )
    }
    assert json.loads(projects["A"][1])["data"]["attributes"]["tipus"] is None
    assert projects["B"][0] > 900
    assert projects["C"] == (2, None)
    assert read_rows(jobs.OUTBOX, "external_id", "action") == [
        ("A", "update"),
        ("B", "create"),
    ]
    assert read_rows(jobs.DELETIONS, "stored_id", "copies") == [(4, 2)]
    assert read_rows(jobs.SKIPPED_ORGANIZATIONS, "organization_id") == [(2,)]
    assert read_rows(jobs.VIOLATIONS, "rule", "subject") == [
        ("unreadable_detail", "3"),
        ("unreadable_index", "2"),
    ]
    assert read_rows(jobs.UNKNOWN_KEYS, "json_key") == [("codi",), ("nou",)]
    assert read_rows(jobs.UNMAPPED_FIELDS, "uid") == [("sense-origen",)]
    uploads = read_rows(
        jobs.UPLOAD_RECORDS, "file_name", "collection_id", "description", "file_text"
    )
    assert uploads == [("a.png", "12", '{"id":4,"code":"PNG"}', "QUJD")]


def test_terms_are_created_once(inputs, output):
    assert to_sorted_tuples(
        jobs.create_terms(inputs, output), "vocabulary_id", "term_key"
    ) == [("7", "Aturat")]
    assert jobs.create_terms(inputs, output).isEmpty()


def test_matched_term_without_id_is_null_and_does_not_block_project(inputs, output):
    prepared = jobs.prepare_source(inputs, output, Selection())
    ((document, is_complete),) = to_sorted_tuples(
        prepared.documents().filter("external_id = 'B'"), "document", "is_complete"
    )
    assert is_complete and json.loads(document)["data"]["attributes"]["tipus"] is None
    assert to_sorted_tuples(
        prepared.vocabularies.dropna(subset=["term_key"]), "term_key"
    ) == [("Aturat",)]


def test_repeated_upsert_creates_no_new_projects(inputs, output):
    assert to_sorted_tuples(jobs.upsert_projects(inputs, output), "action") == [
        ("create",),
        ("update",),
    ]
    assert to_sorted_tuples(jobs.upsert_projects(inputs, output), "action") == [
        ("update",),
        ("update",),
    ]


def test_deletion_skips_retained_codes_and_other_organizations(spark, inputs, output):
    retained_codes_df = spark.createDataFrame(
        [(1, "GONE")], "organization_id bigint, external_id string"
    )
    assert jobs.delete_projects(inputs, output, kept_codes=retained_codes_df).isEmpty()
    assert jobs.delete_projects(inputs, output, Selection(organizations=[2])).isEmpty()
    jobs.delete_projects(inputs, output)
    assert to_sorted_tuples(jobs.PROJECTS.at(spark, output).read(), "stored_id") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_index_tables_distinguish_missing_keys_from_null_values(spark, inputs, output):
    jobs.extract_index(inputs, output)
    extras = to_sorted_tuples(
        jobs.EXTRA_DATA.at(spark, output).read(), "project_id", "extras"
    )
    assert extras == [("1", '{"tipus":null}'), ("2", "{}"), ("3", "{}")]
    assert to_sorted_tuples(
        jobs.PROJECT_CODES.at(spark, output).read(), "external_id"
    ) == [("A",), ("B",), ("C",)]
    assert to_sorted_tuples(
        jobs.INDEX_VIOLATIONS.at(spark, output).read(), "organization_id"
    ) == [(2,)]


def test_each_project_is_written_as_one_json_line(inputs, output):
    jobs.transform_projects(inputs, output)
    exported_attributes = [
        document["data"]["attributes"]
        for document in read_published_records(jobs.DOCUMENTS_EXPORT, output)
    ]
    assert to_sorted_tuples(exported_attributes, "external_id") == [("A",), ("B",)]


def test_strict_source_check_raises_on_violations(inputs, output):
    with pytest.raises(DataQualityError, match="2 violations"):
        jobs.check_source(inputs, output, strict=True)


def test_single_organization_run_preserves_unknown_keys_of_other_organizations(
    spark, inputs_of, output
):
    inputs = inputs_of(
        investment_index=[
            index_document({"id": 1}, organization=org_id) for org_id in (1, 2)
        ],
        investment_details=[
            detail_file(
                "1-new.json", {"codi": "A", f"of_{org_id}": 1}, organization=org_id
            )
            for org_id in (1, 2)
        ],
    )
    for org_id in (1, 2):
        jobs.prepare_source(inputs, output, Selection(organizations=[org_id]))
    report_df = quality.unknown_keys(jobs.UNKNOWN_KEYS.at(spark, output).read())
    assert to_sorted_tuples(report_df, "json_key", "organizations") == [
        ("codi", 2),
        ("of_1", 1),
        ("of_2", 1),
    ]


def test_valid_json_is_parsed_regardless_of_session_config_or_string_length(
    spark, tmp_path, output
):
    session = spark.newSession()
    payload = "QUJD" * 6_250_000
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    duplicate_key_json = '{"items":[{"detallobrainv":[{"codi":"first","codi":"B"}]}]}'
    details = [
        detail_file("1-new.json", {"codi": "A", "imagenes": [{"content": payload}]}),
        detail_file("2-new.json", {}) | {"raw_json": duplicate_key_json},
        detail_file("3-new.json", {}) | {"raw_json": duplicate_key_json + " junk"},
        truncate_document(detail_file("4-new.json", {})),
    ]
    index = [index_document(*({"id": project_id} for project_id in (1, 2, 3, 4)))]
    folder = write_inputs(
        tmp_path / "input", investment_index=index, investment_details=details
    )
    assert to_sorted_tuples(
        jobs.transform_projects(Inputs(session, folder), output), "external_id"
    ) == [("A",), ("B",)]
    manifest = to_sorted_tuples(
        jobs.ATTACHMENTS.at(session, output).read(), "file_chars", "file_sha256"
    )
    assert manifest == [(len(payload), hashlib.sha256(payload.encode()).hexdigest())]
    assert to_sorted_tuples(investment_upsert(session, folder), "external_id") == [
        ("A",),
        ("B",),
    ]


def test_extracting_attachments_from_large_downloads_preserves_results(
    spark, odd, result_of, monkeypatch
):
    queries_under_test = (
        queries.attachment_manifest,
        queries.violations,
        queries.projects_transform,
    )
    expected = {query: result_of(query, odd) for query in queries_under_test}
    monkeypatch.setattr(content, "_LARGEST_WHOLE_DOWNLOAD", 0)
    for query, rows in expected.items():
        assert_same_rows(query(spark, odd), rows)


def test_document_is_independent_of_attachment_size(spark, inputs_of, output):
    tasks = [
        {"content": "hello"},
        {"documents": [{"content": "0"}], "note": '"content": "quoted"'},
    ]
    inline_images = [{"content": "U0hPV04="}]
    fake_placeholders = [{"content": {"lifted": 0}}, {"content": 0}, {"content": "1"}]
    payloads = {"1": "QUJD", "2": "QUJD" * 8_500_000}
    details = [
        detail_file(
            f"{project_id}-new.json",
            {
                "tasques": tasks,
                "imagenes": inline_images,
                "documents": [*fake_placeholders, {"KEY": payload}],
            },
        )
        for project_id, payload in payloads.items()
    ]
    inputs = inputs_of(
        investment_index=[index_document({"id": 1}, {"id": 2})],
        investment_details=[
            detail | {"raw_json": detail["raw_json"].replace("KEY", "c\\u006Fntent")}
            for detail in details
        ],
        custom_fields=[
            *CUSTOM_FIELDS,
            {"uid": "imagenes", "field_type": "plugin", "plugin_type": "slides"},
        ],
    )
    for project_id, document in to_sorted_tuples(
        jobs.transform_projects(inputs, output), "project_id", "document"
    ):
        attributes = json.loads(document)["data"]["attributes"]
        digests = [
            f"sha256:{hashlib.sha256(payload.encode()).hexdigest()}"
            for payload in ("1", payloads.pop(project_id))
        ]
        assert (attributes["tasques"], attributes["imagenes"]) == (tasks, inline_images)
        assert [file["url"] for file in attributes["documents"]] == digests
    assert not payloads


def test_project_with_missing_upload_url_stays_pending(spark, inputs, output):
    blank_columns = {
        "url": F.lit(" "),
        "human_readable_url": F.lit(None),
        "file_size": F.lit(None),
    }
    failed_uploads_df = jobs.list_uploads(inputs, output).withColumns(blank_columns)
    template = (
        '{"meta": [1, "}"], "data": {"attributes": {"wkt": {"old": 1}, "extra": null}}}'
    )
    ((project_id, body),) = to_sorted_tuples(
        jobs.write_request_bodies(inputs, output, failed_uploads_df, template),
        "project_id",
        "body",
    )
    attributes = json.loads(body)["data"]["attributes"]
    assert (
        project_id,
        json.loads(body)["meta"],
        attributes["wkt"],
        attributes["extra"],
    ) == ("2", [1, "}"], None, None)
    assert to_sorted_tuples(
        jobs.PENDING_UPLOADS.at(spark, output).read(), "project_id", "name"
    ) == [("1", "Foto")]
