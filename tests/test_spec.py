import pytest

from stowline.spec import EVENTS, SpecError, parse_spec, read_spec, read_specs

SPEC = {
    "schema": "shop",
    "table_name": "orders_delta",
    "load_prefix": "orders",
    "delimiter": ";",
    "filter_key": "placed_at",
    "delta_params": {"master_table": "orders", "delta_key": "code"},
    "columns": [
        {"name": "code", "type": "varchar", "length": 12},
        {"name": "note", "type": "VARCHAR"},
        {"name": "price", "type": "numeric", "length": "8, 2"},
        {"name": "placed_at", "type": "timestamp"},
    ],
}


def test_parse_spec_extracts_tables_columns_and_load_options():
    spec = parse_spec(SPEC)
    assert (spec.table, spec.final_table, spec.key) == (
        "shop.orders_delta",
        "shop.orders",
        "code",
    )
    assert (spec.folder, spec.delimiter, spec.filter_key) == (
        "orders",
        ";",
        "placed_at",
    )
    assert (
        spec.schema.simpleString()
        == "struct<code:string,note:string,price:decimal(8,2),placed_at:timestamp_ntz>"
    )
    assert [field.limit for field in spec.fields] == [12, None, None, None]


def test_events_spec_uses_received_at_as_upsert_key():
    assert (EVENTS.table, EVENTS.master) == (
        "staging.raw_events_delta",
        "staging.raw_events",
    )
    assert EVENTS.key == EVENTS.filter_key == "received_at"


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"schema": None}, "'schema' is required"),
        ({"table_name": None}, "'table_name' is required"),
        ({"columns": []}, "'columns' is required"),
        ({"columns": [{"name": "code"}]}, "'type' is required"),
        (
            {"columns": [{"name": "code", "type": "geometry"}]},
            "unknown type 'geometry'",
        ),
        ({"columns": [{"name": "code", "type": "numeric(50,2)"}]}, "unknown type"),
        ({"columns": [{"name": "code", "type": "integer(4)"}]}, "unknown type"),
        ({"columns": [{"name": "load_id", "type": "text"}]}, "reserved"),
        (
            {"columns": SPEC["columns"] + [{"name": "CODE", "type": "text"}]},
            "declared twice",
        ),
        ({"table_name": "orders; --"}, "must be a letter"),
        ({"filter_key": "code"}, "filter_key"),
        ({"delta_params": {"master_table": "orders"}}, "'delta_key' is required"),
        (
            {"delta_params": {"master_table": "orders", "delta_key": "other"}},
            "no declared column",
        ),
        (
            {"delta_params": {"master_table": "orders_delta", "delta_key": "code"}},
            "must differ",
        ),
        ({"delimiter": '"'}, "delimiter"),
    ],
)
def test_parse_spec_rejects_invalid_spec(change, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_spec({**SPEC, **change})


def test_spec_errors_include_file_name(tmp_path):
    (tmp_path / "list.yaml").write_text("- 1")
    with pytest.raises(SpecError, match="list.yaml"):
        read_specs(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_spec(tmp_path / "absent.yaml")
