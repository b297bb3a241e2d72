"""The table configuration that drives loading: columns, types, constraints and keys."""

import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

TRANSACTIONS = "bank_transactions"
USERS = "users"
FRAUDSTERS = "fraudsters"
CURRENCIES = "currency_details"
COUNTRIES = "countries"

NAME_PATTERN = "[a-z][a-z0-9_]*"

SPARK_TYPES = {
    "char": "string",
    "varchar": "string",
    "uuid": "string",
    "int": "int",
    "bigint": "bigint",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
}


def _validate_name(name: str) -> None:
    if not re.fullmatch(NAME_PATTERN, name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )


@dataclass(frozen=True)
class ColumnSpec:
    """A column with its declared type. ``length`` limits char and varchar, in code points."""

    name: str
    type: str
    length: int | None = None
    required: bool = False

    def __post_init__(self):
        _validate_name(self.name)
        if self.type not in SPARK_TYPES:
            raise ValueError(f"column {self.name} has the unknown type {self.type!r}")
        if (self.length is None) == (self.type in ("char", "varchar")):
            raise ValueError(
                f"column {self.name}: char and varchar take a length, and only they"
            )

    @property
    def spark_type(self) -> str:
        """The Spark SQL type used to store the column."""
        return SPARK_TYPES[self.type]


@dataclass(frozen=True)
class TableSpec:
    """A table definition with ordered columns and an optional primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: str | None = None

    def __post_init__(self):
        _validate_name(self.name)
        if self.key and not any(
            c.name == self.key and c.required for c in self.columns
        ):
            raise ValueError(
                f"the key of {self.name} must be one of its required columns"
            )

    @property
    def names(self) -> list[str]:
        """The column names in declared order."""
        return [column.name for column in self.columns]

    @property
    def required_names(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [column.name for column in self.columns if column.required]

    @property
    def stored_columns(self) -> list[ColumnSpec]:
        """The columns in storage order: the primary key, then the rest in declared order."""
        return sorted(self.columns, key=lambda column: column.name != self.key)

    @property
    def stored_names(self) -> list[str]:
        """The column names in storage order."""
        return [column.name for column in self.stored_columns]

    @property
    def schema(self) -> str:
        """The storage schema as a Spark DDL string."""
        return ", ".join(
            f"`{column.name}` {column.spark_type}" for column in self.stored_columns
        )


TableSpecs = Mapping[str, TableSpec]


def read_table_specs(path: str | None = None) -> TableSpecs:
    """Read table specs from a TOML file, defaulting to the five payment service tables."""
    source = (
        Path(path) if path else resources.files(__package__).joinpath("tables.toml")
    )
    return {
        name: TableSpec(
            name,
            tuple(
                ColumnSpec(column, **options)
                for column, options in table["columns"].items()
            ),
            table.get("key"),
        )
        for name, table in tomllib.loads(source.read_text(encoding="utf-8")).items()
    }


TABLE_SPECS = read_table_specs()


def only(name: str) -> TableSpecs:
    """Return the specs limited to one table, for jobs that ignore other tables' deliveries."""
    return {name: TABLE_SPECS[name]}
