from itemlake.sources.sql_dump import export_dump, read_dump
from tests.builders import items, values


def test_export_writes_one_escaped_line_per_item_and_reports_stripped_nul_bytes(
    spark, tmp_path
):
    edge_case_item = {
        "id": 1,
        "author": "",
        "text": "a\\N\tb\r\n\0é ",
        "kids": [3, None, 3],
        "deleted": False,
        "dead": True,
    }
    assert values(
        export_dump(
            items(spark, edge_case_item, {"id": -2, "kids": []}), str(tmp_path)
        ),
        "id",
    ) == [1]
    expected_fields = [
        "1",
        r"\N",
        "",
        r"\N",
        r"a\\N\tb\r\n" + "é ",
        *[r"\N"] * 5,
        "[3,null,3]",
        "f",
        "t",
    ]
    assert values(read_dump(spark, str(tmp_path))) == [
        (-2, "-2" + "\t\\N" * 12),
        (1, "\t".join(expected_fields)),
    ]


def test_export_overwrites_previous_dump(spark, tmp_path):
    for item_id in (1, 2):
        export_dump(items(spark, {"id": item_id}), str(tmp_path))
    data_files = [
        line.split("'")[1]
        for line in (tmp_path / "load.sql").read_text().splitlines()
        if "copy" in line
    ]
    assert (
        "".join((tmp_path / name).read_text() for name in data_files)
        == "2" + "\t\\N" * 12 + "\n"
    )
    assert values(read_dump(spark, str(tmp_path)), "id") == [2]
    assert (tmp_path / "items.sql").read_text() == (
        'CREATE TABLE items (id BIGINT NOT NULL PRIMARY KEY, "type" TEXT, "by" TEXT, "time" BIGINT, "text" TEXT, '
        '"url" TEXT, "title" TEXT, "score" INTEGER, "descendants" INTEGER, "parent" BIGINT, "kids" JSONB, '
        '"deleted" BOOLEAN, "dead" BOOLEAN);\n'
    )
