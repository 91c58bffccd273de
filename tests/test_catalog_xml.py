"""Tests for selecting, validating and parsing catalog XML. Corrupt documents and archives are synthetic."""

import json

import pytest

from flawmill.operators.catalog import details
from flawmill.operators.catalog.snapshots import snapshot_records, validate_snapshots
from tests.samples import catalog, make_fetch, weakness
from tests.support import (
    make_df,
    python_workers_per_task,
    collect_rows,
    collect_sorted_tuples,
)


def parse(spark, xml: str) -> dict[str, dict]:
    records = collect_rows(
        snapshot_records(make_df(spark, "catalog_fetches", [make_fetch(1, "a", xml)]))
    )
    return {record["weakness_id"]: record for record in records}


def test_preserves_text_order_in_mixed_content(spark):
    text = " Un<b>safe</b>ly\u00a0\u2003used<!-- note -->: <![CDATA[<i>x</i>]]> &lt;b&gt; &#x41;\n"
    [record] = parse(
        spark, catalog(weakness("007", text=text, title=" Padded "))
    ).values()
    assert record["description"] == "Un safe ly used: <i>x</i> <b> A"
    assert (record["weakness_id"], record["title"]) == ("007", " Padded ")


def test_serializes_nested_lists_as_json(spark):
    record = parse(
        spark,
        catalog("""<Weakness ID="1">
          <Alternate_Terms><Alternate_Term><Term>입력 "a\\b"</Term></Alternate_Term></Alternate_Terms>
          <Potential_Mitigations>
            <Mitigation Mitigation_ID="M"><Phase>First</Phase><Phase>Second</Phase></Mitigation>
          </Potential_Mitigations>
          <Potential_Mitigations><Mitigation/></Potential_Mitigations>
          <Demonstrative_Examples><Demonstrative_Example>
            <Example_Code>a();<br/>b();</Example_Code><Example_Code> </Example_Code><Example_Code>c();</Example_Code>
          </Demonstrative_Example></Demonstrative_Examples>
          <Mapping_Notes><Usage>Allowed</Usage><Reasons><Reason Type="T"/></Reasons></Mapping_Notes><Mapping_Notes/>
        </Weakness>"""),
    )["1"]
    assert (
        record["alternative_terms"] == r'[{"term": "입력 \"a\\b\"", "description": ""}]'
    )
    assert [
        (m["mitigation_id"], m["phase"])
        for m in json.loads(record["potential_mitigations"])
    ] == [
        ("M", "First"),
        ("", ""),
    ]
    assert (
        json.loads(record["demonstrative_examples"])[0]["example_code"]
        == "a(); b();\nc();"
    )
    assert record["vulnerability_mapping_notes"] == (
        '{"usage": "Allowed", "rationale": "", "comments": "", "reasons": [{"type": "T", "value": ""}]}'
    )


def test_latest_modification_prefers_valid_dates(spark):
    cases = {
        "2024-10-01": ["2024-9-30", "2024-10-1"],
        "2024-01-05": ["2024-1-5", "2024-02-30", "2025", "2025-01-01T00", "soon"],
        "soon": ["2024/03/01", "soon", "0000-01-01"],
        "": [],
    }
    format_entry = (
        "<Modification><Modification_Date>{}</Modification_Date></Modification>".format
    )
    xml = catalog(
        *(
            f'<Weakness ID="{k}"><Content_History>{"".join(map(format_entry, v))}</Content_History></Weakness>'
            for k, v in cases.items()
        )
    )
    assert {
        key: record["content_history_last_modified"]
        for key, record in parse(spark, xml).items()
    } == {k: k for k in cases}


@pytest.mark.parametrize("read", [snapshot_records, validate_snapshots])
def test_unzip_and_parse_use_one_python_worker_per_task(spark, read):
    assert (
        python_workers_per_task(
            read(make_df(spark, "catalog_fetches", [make_fetch(1, "a")]))
        )
        == 1
    )


def make_bronze_df(spark, column: str, values: list):
    return make_df(
        spark,
        "weakness_bronze",
        [
            {"catalog_id": i, "weakness_id": "1", column: v}
            for i, v in enumerate(values)
        ],
    )


def test_explodes_only_valid_json_arrays(spark):
    skipped_values = [
        None,
        "",
        "[]",
        '{"term": "a"}',
        '[{"term": "a"}',
        '[{"term": "a"}] x',
        "[{'term': 'a'}]",
    ]
    skipped_values += [
        '[{"term":"a"}]],"z":[1',
        '[{"term":"a"}]],"z":[[]',
        '[]],"":[[{"term":"a"}]',
        '[{"term":"a"}]]}}',
    ]
    bronze_df = make_bronze_df(
        spark,
        "alternative_terms",
        [
            '[{"term": "a\\nb", "description": ""}, {"Term": "c"}, null, 3]',
            *skipped_values,
        ],
    )
    assert collect_sorted_tuples(
        details.explode_alternate_terms(bronze_df),
        "catalog_id",
        "pos",
        "term",
        "description",
    ) == [
        (0, 0, "a\nb", ""),
        (0, 1, None, None),
        (0, 2, None, None),
        (0, 3, None, None),
    ]


def test_mapping_notes_without_reasons_keep_one_row(spark):
    notes = [
        '{"usage": "", "reasons": [{"type": "A"}, {"type": "A"}]}',
        '{"usage": "u"}',
        '{"reasons": []}',
    ]
    skipped_values = [
        None,
        "{}",
        '{"usage": null, "reasons": null}',
        '{"Usage": "u"}',
        '[{"usage": "u"}]',
        '{"usage": "u"',
    ]
    skipped_values += ['{"usage": "u"}],"z":[{}']
    notes_df = details.explode_mapping_notes(
        make_bronze_df(spark, "vulnerability_mapping_notes", notes + skipped_values)
    )
    assert collect_sorted_tuples(
        notes_df, "catalog_id", "reason_no", "usage", "reason_type"
    ) == [
        (0, 1, "", "A"),
        (0, 2, "", "A"),
        (1, 0, "u", None),
        (2, 0, None, None),
    ]


def test_duplicate_keys_and_type_mismatches_do_not_drop_items(spark):
    json_arrays = [
        '[{"term":"a","k":1,"k":2},{"term":"b"}]',
        '[{"term":"a","k":1,"k":2},"{\\"term\\":\\"b\\"}"]',
    ]
    terms_df = details.explode_alternate_terms(
        make_bronze_df(spark, "alternative_terms", json_arrays)
    )
    assert collect_sorted_tuples(terms_df, "catalog_id", "pos", "term") == [
        (0, 0, "a"),
        (0, 1, "b"),
        (1, 0, "a"),
        (1, 1, None),
    ]
    notes = ['{"reasons": [7, {"type": "A", "k": 1, "k": 2}]}', '{"reasons": "none"}']
    reasons_df = details.explode_mapping_notes(
        make_bronze_df(spark, "vulnerability_mapping_notes", notes)
    )
    assert collect_sorted_tuples(
        reasons_df, "catalog_id", "reason_no", "reason_type"
    ) == [(0, 1, None), (0, 2, "A"), (1, 0, None)]
