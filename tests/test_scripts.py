import pytest

from stowline.plans.scripts import ScriptError, run_script
from tests.support import at, bag, list_files_recursively, values

SETUP_SQL = """
    CREATE SCHEMA IF NOT EXISTS shop;
    CREATE TABLE shop.items (k integer, v varchar(8), price numeric(6, 2), t timestamp); -- a comment; with a seam
    INSERT INTO shop.items VALUES (1, 'a;b', 1.5, '2024-03-10 02:30:00.000001'), (2, ' where ', 2, NULL);
    insert into shop.items (v, k) values ('c', NULL);
"""


@pytest.fixture
def items(warehouse):
    run_script(warehouse, SETUP_SQL)
    return warehouse.table("shop.items")


def test_insert_casts_values_and_preserves_string_literals(items):
    expected = [
        (1, "a;b", 1.5, at("2024-03-10 02:30:00.000001")),
        (2, " where ", 2, None),
        (None, "c", None, None),
    ]
    assert bag(items.read()) == bag(expected)


def test_statements_see_changes_from_earlier_statements(warehouse, items):
    script = [
        "CREATE TABLE shop.copy AS SELECT * FROM shop.items WHERE items.k = 1",
        "SELECT count(*) AS n FROM shop.items",
        "DELETE FROM shop.items i WHERE i.k IN (SELECT k FROM shop.copy WHERE v <> 'shop.items')",
        "UPDATE shop.items SET k = length(v), v = concat(k, ',', '{x}') WHERE shop.items.k > 0",
        "CREATE TABLE IF NOT EXISTS shop.copy (LIKE shop.items); TRUNCATE shop.copy; DROP TABLE IF EXISTS shop.absent",
        "INSERT INTO {shop.copy} (SELECT * FROM shop.items WHERE k IS NULL)",
    ]
    (count_df,) = run_script(warehouse, script)
    assert values(count_df, "n") == [3]
    assert bag(items.read(), "k", "v") == bag([(7, "2,{x}"), (None, "c")])
    assert values(warehouse.table("shop.copy").read(), "v") == ["c"]


def test_table_can_be_dropped_and_recreated(warehouse, items):
    run_script(
        warehouse,
        "DROP TABLE shop.items; CREATE TABLE shop.items (n bigint); INSERT INTO shop.items SELECT 4",
    )
    run_script(warehouse, "INSERT OVERWRITE shop.items SELECT n + 1 FROM shop.items")
    assert bag(items.read()) == bag([(5,)])


def test_failed_script_reports_statement_number_and_rolls_back(warehouse, items):
    failing_statements = [
        "INSERT INTO shop.items SELECT * FROM shop.absent",
        "INSERT INTO shop.items (k) VALUES ('seven')",
        "UPDATE shop.items SET v = 'far too long'",
        "UPDATE shop.items SET colour = 'red'",
        "CREATE TABLE shop.items (k integer)",
        "GRANT ALL ON shop.items TO everyone",
    ]
    files_before = list_files_recursively(f"{warehouse.root}/shop")
    for statement in failing_statements:
        with pytest.raises(ScriptError, match="statement 3"):
            run_script(
                warehouse,
                [
                    "DELETE FROM shop.items WHERE k = 1",
                    "CREATE TABLE shop.new (k int)",
                    statement,
                ],
            )
        assert list_files_recursively(f"{warehouse.root}/shop") == files_before
