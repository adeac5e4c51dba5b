"""Preview warehouse scripts: run each stage's SELECT over the input tables and show its first rows.

A script creates stages one after the other, and later ones read earlier ones. Each script
gets a session of its own, whose temporary views stand for its stages, so scripts may use
the same stage names. Statements are only cut apart here; Spark parses and runs them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREVIEW_ROWS = 10
PREVIEW = "script string, statement int, stage string, row int, content string"

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_TOKEN = re.compile(rf"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|{_COMMENT}|;""", re.DOTALL)
_LEADING_COMMENTS = re.compile(rf"(?:\s|{_COMMENT})*", re.DOTALL)
_CREATE = re.compile(r"CREATE\s+TABLE\s+(\S+)\s+AS\b(.*)", re.DOTALL | re.IGNORECASE)
_DROP = re.compile(r"DROP\s+TABLE\s+(?:IF\s+EXISTS\s+)?(\S+)", re.IGNORECASE)
_SELECT = re.compile(r"(?:SELECT|WITH)\b", re.IGNORECASE)


def statements(script: str) -> list[str]:
    """The script cut at semicolons outside quotes and comments; parts of comments alone are left out."""
    ends = [m.start() for m in _TOKEN.finditer(script) if m[0] == ";"]
    parts = [script[a:b] for a, b in zip([0, *(end + 1 for end in ends)], [*ends, len(script)], strict=True)]
    return [part for part in (_LEADING_COMMENTS.sub("", p, count=1) for p in parts) if part]


def preview_script(spark: SparkSession, tables: dict[str, DataFrame], name: str, script: str, rows: int = PREVIEW_ROWS) -> Iterator[tuple]:
    """(script, statement, stage, row, content) of each SELECT's first ``rows`` rows, content as JSON.

    Statements count from 1. DROP forgets an earlier stage; UPDATE and other statements are
    passed over, so a later stage sees the rows as they were created.
    """
    session = spark.newSession()
    for table, df in tables.items():
        session.read.schema(df.schema).parquet(*df.inputFiles()).createOrReplaceTempView(table)
    for number, statement in enumerate(statements(script), 1):
        created, dropped = _CREATE.match(statement), _DROP.match(statement)
        if dropped:
            session.catalog.dropTempView(dropped[1])
        if not created and not _SELECT.match(statement):
            continue
        stage, select = created.groups() if created else (None, statement)
        found = session.sql(select)
        if stage:
            found.createOrReplaceTempView(stage)
        content = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        for row, (text,) in enumerate(found.limit(rows).select(content).collect(), 1):
            yield name, number, stage, row, text


def preview_scripts(scripts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The previews of all ``scripts`` (name, script) over the named tables."""
    spark = scripts.sparkSession
    found = [row for name, script in scripts.orderBy("name").toLocalIterator() for row in preview_script(spark, tables, name, script)]
    return spark.createDataFrame(found, PREVIEW)
