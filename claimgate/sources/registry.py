"""Contract registries, backed by a schema registry service or a Parquet table of its entries."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from dataclasses import replace
from functools import cached_property
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from claimgate.contracts.claims import SUBJECT
from claimgate.contracts.compatibility import (
    DEFAULT_COMPATIBILITY_LEVEL,
    find_conflicts,
    is_record_schema,
    require_compatible,
)
from claimgate.contracts.schema import Contract, ContractError
from claimgate.sources import schemas
from claimgate.storage import Location, append_parquet, collect_settings, read_parquet

_TIMEOUT_SECONDS = 30


class Registry(ABC):
    """Versioned contracts by subject. By default, a new version must be backward compatible with the previous one."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @property
    @abstractmethod
    def contracts(self) -> list[Contract]:
        """The contracts of all subjects."""

    @abstractmethod
    def _registered(self, subject: str) -> list[Contract]:
        """Return the subject's versions, oldest first, or an empty list if the subject is unknown."""

    def versions(self, subject: str = SUBJECT) -> list[Contract]:
        """Return the subject's versions, oldest first. Raises `ContractError` if the subject is unknown."""
        contracts = self._registered(subject)
        if not contracts:
            raise ContractError(f"subject {subject} is not registered")
        return contracts

    def latest(self, subject: str = SUBJECT) -> Contract:
        return self.versions(subject)[-1]

    def version(self, version_number: int, subject: str = SUBJECT) -> Contract:
        for contract in self.versions(subject):
            if contract.version == version_number:
                return contract
        raise ContractError(f"subject {subject} has no version {version_number}")

    def check(
        self, schema_text: str, subject: str = SUBJECT, level: str | None = None
    ) -> Contract:
        """Validate a schema and return its registered version, or a draft of the next version with no schema ID.

        Raises if a new schema is incompatible with the subject's versions at `level` (backward by default).
        """
        if not is_record_schema(self.spark, schema_text):
            raise ContractError("the text is not an Avro record schema")
        existing_versions = self._registered(subject)
        for contract in existing_versions:
            if json.loads(contract.schema_text) == json.loads(schema_text):
                return contract
        draft = Contract(
            subject,
            existing_versions[-1].version + 1 if existing_versions else 1,
            None,
            schema_text,
        )
        require_compatible(
            draft, existing_versions, level or DEFAULT_COMPATIBILITY_LEVEL
        )
        if not draft.fields:
            raise ContractError("a contract needs at least one field")
        return draft

    def accepted(
        self, all_versions: bool = False, subject: str = SUBJECT
    ) -> list[Contract]:
        """Return the versions a job should pin, oldest first.

        By default this is only the latest. With `all_versions`, it includes every earlier version the latest can read.
        """
        *earlier, latest = self.versions(subject)
        return [
            *(
                old
                for old in earlier
                if all_versions and not find_conflicts(latest.schema_text, old)
            ),
            latest,
        ]


class TableRegistry(Registry):
    """A Parquet-backed registry with one row per subject and version, holding a schema registry JSON response."""

    def __init__(self, spark: SparkSession, location: str | Location):
        super().__init__(spark)
        self.location = Location(spark, location)

    @cached_property
    def contracts(self) -> list[Contract]:
        rows = collect_settings(
            read_parquet(self.location, schemas.REGISTRY), "registry entries"
        )
        entries = (
            (row.subject, row.schema_version, json.loads(row.entry))
            for row in sorted(rows)
        )
        return [
            Contract(subject, version, entry["id"], entry["schema"])
            for subject, version, entry in entries
        ]

    def _registered(self, subject: str) -> list[Contract]:
        return [contract for contract in self.contracts if contract.subject == subject]

    def register(
        self, schema_text: str, subject: str = SUBJECT, level: str | None = None
    ) -> Contract:
        """Register a schema that passes `check` as the subject's next version, unless it is already registered."""
        draft = self.check(schema_text, subject, level)
        if draft.schema_id is not None:
            return draft
        added = replace(
            draft,
            schema_id=max(
                (contract.schema_id for contract in self.contracts), default=0
            )
            + 1,
        )
        entry = {
            "subject": added.subject,
            "version": added.version,
            "id": added.schema_id,
            "schema": added.schema_text,
        }
        values = map(F.lit, (added.subject, added.version, json.dumps(entry)))
        entry_df = (
            self.spark.range(1, numPartitions=1)
            .select(*values)
            .toDF(*schemas.REGISTRY.names)
        )
        append_parquet(entry_df, self.location)
        self.contracts.append(added)
        return added


class ServiceRegistry(Registry):
    """A read-only client for a schema registry service. Use the service's own tools to register versions."""

    def __init__(self, spark: SparkSession, url: str):
        super().__init__(spark)
        self.url = url.rstrip("/")

    def _ask(self, *path_segments: object):
        url = "/".join(
            [self.url, *(quote(str(segment), safe="") for segment in path_segments)]
        )
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return json.load(response)

    @property
    def contracts(self) -> list[Contract]:
        return [
            contract
            for subject in self._ask("subjects")
            for contract in self._registered(subject)
        ]

    def _registered(self, subject: str) -> list[Contract]:
        try:
            version_numbers = self._ask("subjects", subject, "versions")
        except HTTPError as error:
            if error.code != 404:
                raise
            return []
        entries = (
            self._ask("subjects", subject, "versions", version)
            for version in sorted(version_numbers)
        )
        return [
            Contract(subject, entry["version"], entry["id"], entry["schema"])
            for entry in entries
        ]
