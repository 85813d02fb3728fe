"""Declarative column mappings that turn landing datasets into typed silver tables.

A mapping is a small table with one row per silver column:
``table_name, column_name, data_type, new_column_name, ordinal_position, is_pk``.
``column_name`` is the landing (source) name, ``new_column_name`` the silver name,
``data_type`` a SQL type (``int``, ``decimal``, ``decimal(p,s)``, ``varchar(n)``,
``date``, ``string`` ...) and ``is_pk`` marks key columns.

The mapping lives on the driver: it is metadata, a few rows per table, never data.
"""

from __future__ import annotations

import csv
import io
import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The retail-banking mapping: 55 columns over 8 silver tables, in the order
# the landing data declares them. Bare ``decimal`` means decimal(10,0).
BANKING_MAPPING_CSV = """\
table_name,column_name,data_type,new_column_name,ordinal_position,is_pk
orders,order_id,int,order_id,1,TRUE
orders,account_id,int,account_id,2,FALSE
orders,bank_to,varchar(1023),bank_to,3,FALSE
orders,account_to,int,account_to,4,FALSE
orders,amount,decimal,amount,5,FALSE
orders,k_symbol,varchar(1023),k_symbol,6,FALSE
cards,card_id,int,card_id,1,TRUE
cards,disp_id,int,disp_id,2,FALSE
cards,type,varchar(1023),type,3,FALSE
cards,issued,varchar(1023),issued,4,FALSE
loans,loan_id,int,loan_id,1,TRUE
loans,account_id,int,account_id,2,FALSE
loans,date,int,date,3,FALSE
loans,amount,int,amount,4,FALSE
loans,duration,int,duration,5,FALSE
loans,payments,decimal,payments,6,FALSE
loans,status,varchar(1023),status,7,FALSE
transactions,trans_id,int,trans_id,1,TRUE
transactions,account_id,int,account_id,2,FALSE
transactions,date,date,date,3,FALSE
transactions,type,varchar(1023),type,4,FALSE
transactions,operation,varchar(1023),operation,5,FALSE
transactions,amount,decimal,amount,6,FALSE
transactions,balance,decimal,balance,7,FALSE
transactions,k_symbol,varchar(1023),k_symbol,8,FALSE
transactions,bank,varchar(1023),bank,9,FALSE
transactions,account,decimal,account,10,FALSE
districts,A1,int,district_id,1,TRUE
districts,A2,varchar(1023),district_name,2,FALSE
districts,A3,varchar(1023),region,3,FALSE
districts,A4,int,total_population,4,FALSE
districts,A5,int,small_municipalities,5,FALSE
districts,A6,int,medium_municipalities,6,FALSE
districts,A7,int,large_municipalities,7,FALSE
districts,A8,int,metropolitan_municipalities,8,FALSE
districts,A9,int,total_cities,9,FALSE
districts,A10,decimal,urbanization_rate,10,FALSE
districts,A11,int,average_income,11,FALSE
districts,A12,varchar(1023),unemployment_rate_1995,12,FALSE
districts,A13,decimal,unemployment_rate_1996,13,FALSE
districts,A14,int,entrepreneurship_rate,14,FALSE
districts,A15,varchar(1023),crime_rate_1995,15,FALSE
districts,A16,int,crime_rate_1996,16,FALSE
disps,disp_id,int,disp_id,1,TRUE
disps,client_id,int,client_id,2,FALSE
disps,account_id,int,account_id,3,FALSE
disps,type,varchar(1023),type,4,FALSE
accounts,account_id,int,account_id,1,TRUE
accounts,district_id,int,district_id,2,FALSE
accounts,frequency,varchar(1023),frequency,3,FALSE
accounts,date,int,date,4,FALSE
clients,client_id,int,client_id,1,TRUE
clients,district_id,int,district_id,2,FALSE
clients,gender,varchar(7),gender,3,FALSE
clients,dob,varchar(15),dob,4,FALSE
"""

# Landing datasets whose name differs from the silver table they feed.
BANKING_LANDING_ALIASES = {
    "bank_clients": "clients",
    "payment_orders": "orders",
    "account_updates": "accounts",
    "loan_updates": "loans",
}


class MappingError(ValueError):
    """The mapping itself is inconsistent, or a dataset does not fit it."""


_DECIMAL = re.compile(r"^decimal(?:\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?$")
_VARCHAR = re.compile(r"^(?:varchar|char)\s*\(\s*(\d+)\s*\)$")
_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "string": T.StringType(),
    "text": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """One silver column: where it comes from and what it must look like."""

    source: str
    target: str
    data_type: T.DataType
    position: int
    is_key: bool = False
    max_length: int | None = None

    @property
    def sql_type(self) -> str:
        if self.max_length is not None:
            return f"varchar({self.max_length})"
        return self.data_type.simpleString()


@dataclass(frozen=True)
class TableSpec:
    """The columns of one silver table, in ordinal order."""

    name: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    @property
    def source_columns(self) -> list[str]:
        return [c.source for c in self.columns]

    @property
    def target_columns(self) -> list[str]:
        return [c.target for c in self.columns]

    @property
    def key_columns(self) -> list[str]:
        """Silver names of the key columns."""
        return [c.target for c in self.columns if c.is_key]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.target, c.data_type, True) for c in self.columns])

    def column(self, target: str) -> ColumnSpec:
        for c in self.columns:
            if c.target == target:
                return c
        raise KeyError(f"{self.name} has no column {target}")


def parse_type(text: str) -> tuple[T.DataType, int | None]:
    """Parse a mapping type into a Spark type and an optional text length limit."""
    t = text.strip().lower()
    if t in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[t], None
    m = _DECIMAL.match(t)
    if m:
        precision = int(m.group(1)) if m.group(1) else 10
        scale = int(m.group(2)) if m.group(2) else 0
        if not 0 < precision <= 38 or not 0 <= scale <= precision:
            raise MappingError(f"bad decimal type {text!r}")
        return T.DecimalType(precision, scale), None
    m = _VARCHAR.match(t)
    if m:
        n = int(m.group(1))
        if n <= 0:
            raise MappingError(f"bad text length in {text!r}")
        return T.StringType(), n
    raise MappingError(f"unsupported type {text!r}")


class Mapping:
    """All table specs of one mapping, plus landing-name aliases."""

    def __init__(self, tables: dict[str, TableSpec], aliases: dict[str, str] | None = None):
        self.tables = dict(tables)
        self.aliases = dict(aliases or {})
        for alias, table in self.aliases.items():
            if table not in self.tables:
                raise MappingError(f"alias {alias} points at unknown table {table}")

    @classmethod
    def from_csv(cls, text: str, aliases: dict[str, str] | None = None) -> Mapping:
        rows: dict[str, list[ColumnSpec]] = {}
        reader = csv.DictReader(io.StringIO(text))
        required = {"table_name", "column_name", "data_type", "new_column_name", "ordinal_position", "is_pk"}
        missing = required - set(reader.fieldnames or [])
        if missing:
            raise MappingError(f"mapping lacks columns {sorted(missing)}")
        for r in reader:
            dtype, length = parse_type(r["data_type"])
            rows.setdefault(r["table_name"].strip(), []).append(
                ColumnSpec(
                    source=r["column_name"].strip(),
                    target=(r["new_column_name"] or r["column_name"]).strip(),
                    data_type=dtype,
                    position=int(r["ordinal_position"]),
                    is_key=r["is_pk"].strip().lower() in ("true", "1", "yes", "y"),
                    max_length=length,
                )
            )
        tables = {}
        for name, cols in rows.items():
            cols = sorted(cols, key=lambda c: c.position)
            for attr in ("position", "source", "target"):
                values = [getattr(c, attr) for c in cols]
                if len(set(values)) != len(values):
                    raise MappingError(f"table {name} repeats a {attr}")
            tables[name] = TableSpec(name, tuple(cols))
        return cls(tables, aliases)

    def table_for(self, dataset: str) -> str:
        """Silver table fed by a landing dataset name."""
        name = self.aliases.get(dataset, dataset)
        if name not in self.tables:
            raise MappingError(f"no mapping for dataset {dataset!r}")
        return name

    def spec(self, dataset: str) -> TableSpec:
        return self.tables[self.table_for(dataset)]

    def __contains__(self, dataset: str) -> bool:
        return self.aliases.get(dataset, dataset) in self.tables


def banking_mapping() -> Mapping:
    """The mapping of the retail-banking example."""
    return Mapping.from_csv(BANKING_MAPPING_CSV, BANKING_LANDING_ALIASES)
