"""Batch job settings, loaded from an INI file."""

import configparser
from dataclasses import dataclass, field
from typing import Self

from entrymart.sources.inputs import InputLocations


@dataclass(frozen=True)
class WarehouseSettings:
    """Warehouse load target: a Spark catalog database, or a JDBC schema if ``jdbc_url`` is set."""

    database: str = "immigration"
    location: str | None = None
    jdbc_url: str | None = field(default=None, repr=False)


@dataclass(frozen=True)
class Settings:
    """Input locations, output locations and the retry policy for daily runs."""

    inputs: InputLocations
    star: str
    published: str
    runs: str
    warehouse: WarehouseSettings = WarehouseSettings()
    retries: int = 3
    retry_delay_seconds: float = 300.0

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load the required [inputs] and [outputs] sections and the optional [warehouse] and [daily] sections."""
        parser = configparser.ConfigParser(interpolation=None)
        with open(path, encoding="utf-8") as file:
            parser.read_file(file)
        sections = {name: dict(parser[name]) for name in parser.sections()}
        converters = {"retries": int, "retry_delay_seconds": float}
        try:
            return cls(
                inputs=InputLocations(**sections["inputs"]),
                warehouse=WarehouseSettings(**sections.get("warehouse", {})),
                **sections["outputs"],
                **{
                    name: converters[name](value)
                    for name, value in sections.get("daily", {}).items()
                },
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ValueError(
                f"{path} has a missing, unknown or unreadable setting: {error}"
            ) from error
