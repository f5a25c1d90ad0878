"""Export items as PostgreSQL COPY files, without a database connection::

    items.sql       the table DDL
    load.sql        a psql script, run from this directory, that creates the table and loads the data files
    data-5f3a9c1e/  the data files, one item per line

Each export writes a new data directory and then replaces ``load.sql``, so an interrupted export leaves the previous
one intact.
"""

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from itemlake.operators.normalize import to_sql_rows
from itemlake.schemas import FLAG, SQL_ITEM_SCHEMA, TEXT
from itemlake.sources.files import SharedPath
from itemlake.sources.jdbc import table_definition

# Escape sequences for the COPY text format. NUL is stripped because PostgreSQL cannot store it.
ESCAPES = {"\0": "", "\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
NULL = r"\N"


def export_dump(items: DataFrame, dump_dir: str) -> DataFrame:
    """Replace the export in ``dump_dir`` with ``items`` and return the ids of rows that had NUL characters stripped."""
    spark = items.sparkSession
    df = to_sql_rows(items)
    data_dir = f"data-{uuid4().hex[:8]}"
    df.select(F.concat_ws("\t", *map(_format_copy_field, SQL_ITEM_SCHEMA))).write.text(
        f"{dump_dir}/{data_dir}", lineSep="\n"
    )
    file_names = [
        path.rsplit("/", 1)[1]
        for path in SharedPath(spark, f"{dump_dir}/{data_dir}/part-*").matches()
    ]
    script = [
        f"-- The items are in {data_dir}.",
        "SET client_encoding = 'UTF8';",
        r"\i items.sql",
    ]
    script += [rf"\copy items FROM '{data_dir}/{name}'" for name in file_names]
    SharedPath(spark, f"{dump_dir}/items.sql").replace_text(
        table_definition("items", "postgresql", "by") + ";\n"
    )
    SharedPath(spark, f"{dump_dir}/load.sql").replace_text("\n".join(script) + "\n")
    combined_text = F.concat_ws(
        "", *(column.name for column in SQL_ITEM_SCHEMA if column.dataType == TEXT)
    )
    return df.filter(combined_text.contains("\0")).select("id")


def read_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Return the ``id`` and raw ``line`` of every item in the current export."""
    data_dir = re.search(
        r"data-\w+", SharedPath(spark, f"{dump_dir}/load.sql").read_text()
    )[0]
    lines = spark.read.text(f"{dump_dir}/{data_dir}", lineSep="\n").toDF("line")
    return lines.select(
        F.substring_index("line", "\t", 1).cast("long").alias("id"), "line"
    )


def _format_copy_field(column: StructField) -> Column:
    text = F.col(column.name).cast("string")
    if column.dataType == FLAG:
        text = F.substring(text, 1, 1)
    elif column.dataType == TEXT:
        for character, replacement in ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(replacement))
    return F.coalesce(text, F.lit(NULL))
