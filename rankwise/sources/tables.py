"""Reading input tables by name, with schema validation on entry."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """An input table's columns or types differ from its declaration."""


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged when its columns and types equal the declaration of ``name``.

    Column names are compared exactly and in order; nullability is not compared.
    """
    declared = SCHEMAS[name]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(
            f"table {name!r} does not match its declared schema: "
            f"missing or retyped {missing}, unexpected {extra}"
        )
    return df


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``; validate it when asked."""
    df = spark.read.parquet(table_path(base_dir, name))
    return validate_schema(df, name) if validate else df


class TableSet:
    """Named input tables under one folder, read lazily and validated once each."""

    def __init__(self, spark: SparkSession, base_dir: str, validate: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name, self.validate)
        return self._frames[name]

    def override(self, name: str, df: DataFrame) -> None:
        """Use ``df`` as table ``name`` (for example rows received so far by a stream)."""
        self._frames[name] = df

    def state(self, names: Iterable[str]) -> str:
        """A short name for the tables' files as they are now: equal while paths, sizes and change times are."""
        file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = [self[name].select(F.xxhash64(file).alias("file")).distinct() for name in names]
        state = reduce(DataFrame.unionByName, files).agg(F.coalesce(F.bit_xor("file"), F.lit(0))).first()[0]
        return f"{state & 0xFFFFFFFFFFFFFFFF:016x}"

    def check(self, names: Iterable[str]) -> None:
        """Validate every named table now, so a bad input fails before any write."""
        for name in names:
            self[name]
