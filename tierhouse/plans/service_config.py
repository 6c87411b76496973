"""The configuration of a REST service and its endpoints; `service.toml` is both default and example."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib import resources

from pyspark.sql import DataFrame

from tierhouse.functions.columns import ColumnTypes
from tierhouse.operators.filters import apply_filters
from tierhouse.operators.normalize import map_columns
from tierhouse.plans.extraction import TimeFields
from tierhouse.quality.actions import QualityGate
from tierhouse.quality.report import ReportSettings
from tierhouse.quality.rules import Rule
from tierhouse.sources.rest import RestService, Route


@dataclass(frozen=True)
class Endpoint:
    """Ingestion settings for one REST endpoint.

    Attributes:
        name: the endpoint's name in call logs and source tags.
        route: the request settings used to call the endpoint.
        target_table: the bronze table to write to.
        column_mapping: `{canonical column: source field}`. Set per endpoint because each one names its key `id`.
        field_types: declared types that override inference; incompatible values become null.
        filters: the record filters for a filtered load; see `apply_filters`.
        rules: the data quality rules, which refer to canonical column names.
        append: whether to write each day's records to a separate partition instead of overwriting the table.
        times: overrides for which fields are parsed as timestamps, and in which formats.
    """

    name: str
    route: Route
    target_table: str
    column_mapping: Mapping[str, str] = field(default_factory=dict)
    field_types: ColumnTypes = field(default_factory=dict)
    filters: Mapping[str, object] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    append: bool = False
    times: TimeFields = TimeFields()

    def canonical(self, records: DataFrame) -> DataFrame:
        return map_columns(records, self.column_mapping)

    def filtered(self, records: DataFrame) -> DataFrame:
        return apply_filters(records, self.filters)


@dataclass(frozen=True)
class ServiceConfig:
    service: RestService
    endpoints: Mapping[str, Endpoint]
    gate: QualityGate = field(default_factory=QualityGate)
    report: ReportSettings = field(default_factory=ReportSettings)

    @property
    def routes(self) -> dict[str, Route]:
        return {name: endpoint.route for name, endpoint in self.endpoints.items()}

    @classmethod
    def default(cls) -> ServiceConfig:
        return cls.from_toml(
            resources.files(__package__).joinpath("service.toml").read_text()
        )

    @classmethod
    def from_toml(cls, text: str) -> ServiceConfig:
        """Parse a TOML configuration. Only the endpoint names are required.

        The config names the environment variable that holds the token, never the token itself. An endpoint's
        route and table default to its name, and its `times` default to the service-level settings.
        """
        settings = tomllib.loads(text)
        if unknown := settings.keys() - {
            "service",
            "endpoints",
            "times",
            "on_failure",
            "report",
        }:
            raise ValueError(f"unknown settings {sorted(unknown)}")
        connection = {"base_url": ""} | settings.get("service", {})
        token_env_var = connection.pop("token_variable", None)
        service = RestService(
            **connection, token=token_env_var and os.environ.get(token_env_var)
        )
        times = settings.get("times", {})
        endpoints = {
            name: _parse_endpoint(name, options, times)
            for name, options in settings["endpoints"].items()
        }
        gate = QualityGate(**settings.get("on_failure", {}))
        return cls(
            service, endpoints, gate, ReportSettings(**settings.get("report", {}))
        )


def _parse_endpoint(name: str, settings: dict, time_defaults: dict) -> Endpoint:
    parsed = {
        "route": Route(**{"path": f"/{name}"} | settings.get("route", {})),
        "rules": tuple(Rule(**rule) for rule in settings.get("rules", ())),
        "times": TimeFields(**time_defaults | settings.get("times", {})),
    }
    return Endpoint(name, **{"target_table": name} | settings | parsed)
