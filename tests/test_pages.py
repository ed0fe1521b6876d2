"""Tests for reading and auditing result pages. The malformed response bodies are synthetic."""

import json

from offerscope.collection import archive, audit, fields
from offerscope.sources import pages
from tests.builders import day, offer, make_response, raw_offers, result_pages
from tests.compare import sorted_rows

VALID_BODY = '{"resultats": [{"id": "a"}]}'


def parsed(spark, rows):
    return pages.parse_pages(result_pages(spark, rows))


def test_parse_pages_classifies_outcomes(spark):
    cases = [
        (VALID_BODY, 206, "ok", 1),
        (f"\n {VALID_BODY}\r\n", 200, "ok", 1),
        (
            '{"r\\u0065sultats": [{"id": "a", "id": "b"}], "seal": "x", "broken": 1}',
            200,
            "ok",
            1,
        ),
        ('{"resultats": [null, 1, "x", [{"id": "a"}]]}', 200, "ok", 0),
        (VALID_BODY, 400, "failed", 0),
        (VALID_BODY, None, "failed", 0),
        (None, 204, "empty", 0),
        (" \n\xa0", 200, "empty", 0),
        ("{}", 200, "empty", 0),
        ('{"resultats": null}', 200, "empty", 0),
        ('{"resultats": []}', 200, "empty", 0),
        ('{"Resultats": [{"id": "a"}]}', 200, "empty", 0),
        (VALID_BODY[:-1], 200, "malformed", 0),
        (VALID_BODY + " trailing", 200, "malformed", 0),
        (VALID_BODY + VALID_BODY, 200, "malformed", 0),
        (f"{VALID_BODY},{VALID_BODY}", 200, "malformed", 0),
        (VALID_BODY + "]}", 200, "malformed", 0),
        (f"[{VALID_BODY}]", 200, "malformed", 0),
        (VALID_BODY.replace('"', "'"), 200, "malformed", 0),
        ('{"resultats": {"id": "a"}}', 200, "malformed", 0),
        ('{"resultats": ""}', 200, "malformed", 0),
        ('{"resultats": 3}', 200, "malformed", 0),
        *(
            (VALID_BODY.replace('"a"', token), 200, "malformed", 0)
            for token in ("NaN", "-Infinity", "+INF")
        ),
        ("null", 200, "malformed", 0),
        ('""', 200, "malformed", 0),
        ("<html></html>", 200, "malformed", 0),
    ]
    result = parsed(
        spark, [make_response(body, status) for body, status, *_ in cases]
    ).select("page_id", "body", "http_status", "outcome", "records")
    assert [row[1:] for row in sorted_rows(result)] == cases


def test_extracts_only_json_objects_and_preserves_positions(spark):
    elements = [
        None,
        {"id": "a"},
        json.dumps({"id": "encoded twice"}),
        3,
        {},
        {"id": "{b"},
    ]
    records = pages.extract_page_records(
        result_pages(spark, [make_response(elements), make_response([7, {"id": "c"}])])
    )
    assert sorted_rows(records.select("page_id", "pos", "id")) == [
        (1, 1, "a"),
        (1, 4, None),
        (1, 5, "{b"),
        (2, 1, "c"),
    ]


def test_type_mismatch_nulls_only_affected_field(spark):
    record = {
        "entreprise": "Acme",
        "salaire": [{"libelle": "x"}],
        "lieuTravail": {
            "latitude": {"deg": 48},
            "longitude": 2,
            "libelle": "75 - Paris",
        },
        "id": "007",
        "intitule": 'é "🚀" \\\n',
    }
    records = pages.extract_page_records(result_pages(spark, [make_response([record])]))
    row = records.select(*pages.flat_fields()).first().asDict()
    assert {name: value for name, value in row.items() if value is not None} == {
        "id": "007",
        "intitule": 'é "🚀" \\\n',
        "place_label": "75 - Paris",
        "longitude": 2.0,
    }


def test_reads_directory_of_json_files_as_pages(spark, tmp_path):
    bodies = {
        "001.json": "\ufeff"
        + json.dumps({"resultats": [{"id": "é"}, {"id": "b"}]}, indent=2),
        "002.json": VALID_BODY[:9],
        "003.json": "{}",
        "later/001 é%.json": VALID_BODY,
        "later/002.json": "",
        "notes.txt": VALID_BODY,
    }
    (tmp_path / "later").mkdir()
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8")
    pages_df = pages.read_page_files(spark, str(tmp_path))
    assert sorted_rows(
        pages.extract_page_records(pages_df).select("page_id", "pos", "id")
    ) == [
        (1, 0, "é"),
        (1, 1, "b"),
        (4, 0, "a"),
    ]
    assert sorted_rows(pages.parse_pages(pages_df).select("page_id", "outcome")) == [
        (1, "ok"),
        (2, "malformed"),
        (3, "empty"),
        (4, "ok"),
        (5, "empty"),
    ]


def test_audit_counts_new_ids_and_quarantines_bad_pages(spark, tmp_path):
    responses = [
        make_response([{"id": "x"}], 500),
        make_response([{"id": "a"}, {"id": "a"}, {}]),
        make_response("<html>"),
        make_response([{"id": "x"}, {"id": "a"}, {"id": None}]),
    ]
    quarantine_path = str(tmp_path / "quarantine")
    assert sorted_rows(
        audit.audit_pages(result_pages(spark, responses), quarantine_path)
    ) == [
        (1, 1, "failed", 0, 0),
        (2, 1, "ok", 3, 2),
        (3, 1, "malformed", 0, 0),
        (4, 1, "ok", 3, 1),
    ]
    assert sorted_rows(
        spark.read.parquet(quarantine_path).select("page_id", "outcome", "body")
    ) == [
        (1, "failed", responses[0]["body"]),
        (3, "malformed", "<html>"),
    ]


def test_computes_resume_offset_per_search(spark):
    responses = [
        *(
            make_response([{}], search_id=1, range_start=start)
            for start in range(0, 3000, 150)
        ),
        make_response([{}, {}], search_id=2),
        make_response([{}], search_id=2),
        make_response(None, 503, search_id=2, range_start=150),
        make_response([], search_id=2, range_start=150),
        make_response([{}], search_id=3),
        make_response([{}], search_id=3, range_start=75),
        make_response([{}], search_id=3, range_start=300),
        make_response([], search_id=3, range_start=450),
        make_response("oops", search_id=4, range_start=9000),
    ]
    assert sorted_rows(audit.compute_resume_offsets(parsed(spark, responses))) == [
        (1, "capped", None, 20, 0),
        (2, "complete", 150, 2, 1),
        (3, "resume", 150, 1, 0),
        (4, "resume", 0, 0, 1),
    ]


def test_profile_fields_traverses_nested_values(spark):
    records = [{"a": [[1, 2.5, None], {"b": True}], "": "x"}, {"a": "x"}, {}, {"a": []}]
    assert sorted_rows(
        fields.profile_fields(parsed(spark, [make_response(records)]))
    ) == [
        ("", "string", 1, 0.25),
        ("a", "array", 2, 0.5),
        ("a", "string", 1, 0.25),
        ("a[]", "array", 1, 0.25),
        ("a[]", "object", 1, 0.25),
        ("a[].b", "boolean", 1, 0.25),
        ("a[][]", "null", 1, 0.25),
        ("a[][]", "number", 1, 0.25),
    ]


def test_profile_fields_handles_deep_nesting_huge_numbers_and_duplicate_keys(spark):
    nested_json = '{"a": ' * 9 + "1e400" + "}" * 9
    body = '{"resultats": [%s, {"a.a": {}, "a": 1, "a": {"a": {}}}, 7]}' % nested_json
    profile = fields.profile_fields(
        parsed(spark, [make_response(body), make_response("<html>")])
    )
    assert [row[:3] for row in sorted_rows(profile)] == [
        *(
            (".".join("a" * depth), "object", 2 if depth < 3 else 1)
            for depth in range(1, 9)
        ),
        (".".join("a" * 9), "number", 1),
    ]


def test_wide_table_stores_arbitrary_keys_in_other_fields(spark, tmp_path):
    other_fields = {
        "ID": "b",
        "pos": "7",
        "page_id": "[1]",
        **{f"k{n}": "x" for n in range(1000)},
    }
    records = [
        {**other_fields, "id": "a", "pos": 7, "page_id": [1], "salaire": {"note": 1}}
    ]
    wide_df = fields.with_all_fields(
        pages.explode_records(parsed(spark, [make_response(records)]))
    )
    wide_df.write.parquet(str(tmp_path / "wide"))
    row = spark.read.parquet(str(tmp_path / "wide")).first()
    assert (row.pos, row.id, row.salaire, row.other_fields) == (
        0,
        "a",
        '{"note":1}',
        other_fields,
    )


def test_new_rows_continue_archive_sequence_in_order(spark):
    existing_df = raw_offers(spark, [offer("old", seq=500)])
    responses = [
        make_response([{"id": "third"}], hour=24, page_id=2**62),
        make_response([{"id": "first"}, {"id": "second"}], page_id=-4),
    ]
    combined_df = existing_df.union(
        archive.build_archive_rows(existing_df, result_pages(spark, responses))
    )
    assert sorted_rows(combined_df.select("seq", "id", "collected_at")) == [
        (500, "old", day(0)),
        (501, "first", day(0)),
        (502, "second", day(0)),
        (503, "third", day(1)),
    ]
