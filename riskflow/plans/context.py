"""One ingest over a set of input tables, with its stages built once.

``IngestJob`` wires the stages together: collected raw records are landed
before any cleaning, then standardised (landed, since valid and rejected
records branch from it), deduplicated (the clean table is landed too, since
every report branches from it), scored and profiled.  Properties are built lazily and
cached on the object, so a job that needs several stages shares them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from riskflow.operators.dedup import deduplicate
from riskflow.operators.profiles import build_profiles, merge_name_case
from riskflow.operators.quality import rejected_records, standardize_records, valid_records
from riskflow.operators.scoring import as_of_date, score_events
from riskflow.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from riskflow.session import input_fingerprint, land, land_once
from riskflow.sources.collect import collect_records
from riskflow.sources.tables import TABLE_NAMES, InputTables, load_tables


class IngestJob:
    """All runs of the input tables ingested together as one batch."""

    def __init__(self, spark: SparkSession, tables: InputTables, as_of: str = DEFAULT_AS_OF,
                 rules: Rules = DEFAULT_RULES, fingerprint: str | None = None):
        self.spark = spark
        self.tables = tables
        self.as_of: Column = as_of_date(as_of)
        self.rules = rules
        # Identity of the input files; when known, landed stages are reused
        # across jobs over the same inputs instead of being recomputed.
        self.fingerprint = fingerprint

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **kw) -> "IngestJob":
        paths = [f"{root.rstrip('/')}/{n}.parquet" for n in TABLE_NAMES]
        rules = kw.get("rules", DEFAULT_RULES)
        fingerprint = input_fingerprint(spark, paths, repr(rules))
        return cls(spark, load_tables(spark, root), fingerprint=fingerprint, **kw)

    def landed(self, build, name: str) -> DataFrame:
        """The table that ``build`` makes, written once for these inputs."""
        if self.fingerprint is None:
            return land(build(), name)
        return land_once(build, self.spark, name, self.fingerprint)

    @cached_property
    def raw(self) -> DataFrame:
        """Every collected raw record (landed)."""
        return self.landed(lambda: collect_records(self.tables), "raw_records")

    @cached_property
    def standardized(self) -> DataFrame:
        """Raw values, standardised values and rejection reason of every record (landed).

        Valid and rejected records branch from here.  Landing it also keeps
        the optimizer from pushing the validity filter below the projection,
        which would evaluate every regular expression twice.
        """
        return self.landed(lambda: standardize_records(self.raw, self.rules.convert_offsets),
                          "standardized_records")

    @cached_property
    def valid(self) -> DataFrame:
        return valid_records(self.standardized)

    @cached_property
    def rejects(self) -> DataFrame:
        return rejected_records(self.standardized)

    @cached_property
    def kept(self) -> DataFrame:
        """The deduplicated clean events (landed)."""
        return self.landed(lambda: deduplicate(self.valid), "clean_events")

    @cached_property
    def scored(self) -> DataFrame:
        scored = score_events(self.kept, self.as_of, self.rules.scoring)
        return merge_name_case(scored) if self.rules.merge_name_case else scored

    @cached_property
    def profiles(self) -> DataFrame:
        return build_profiles(self.scored, self.rules.scoring)
