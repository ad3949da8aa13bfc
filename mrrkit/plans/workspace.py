"""One run's view of the sources: staged tables and shared intermediates.

A :class:`Workspace` binds a source location, one ``as_of`` and the yearly
matching rule, so every output of a run sees the same parameters.  With a
``database``, the raw tables are its named tables instead of files.  Nothing
is read until an action runs; each accessor returns a lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mrrkit.functions.periods import DEFAULT_AS_OF, SUBSCRIPTION_YEAR, as_date
from mrrkit.operators import ledgers, movements
from mrrkit.operators.partitions import partitions_for
from mrrkit.operators.staging import stage
from mrrkit.sources.raw import read_source, read_table
from mrrkit.sources.schemas import RAW_TABLES
from mrrkit.sources.sinks import default_output_root


class Workspace:
    def __init__(
        self,
        spark: SparkSession,
        location: str,
        as_of: dt.date | str = DEFAULT_AS_OF,
        yearly_match: str = SUBSCRIPTION_YEAR,
        output_root: str | None = None,
        job: str = "tables",
        database: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.as_of = as_date(as_of)
        self.yearly_match = yearly_match
        self._output_root = output_root
        self.job = job
        self.database = database
        self.parts: int | None = None
        self._memo: dict[str, DataFrame] = {}

    def _once(self, key: str, build) -> DataFrame:
        """Build a relation once per workspace; later uses share the same plan."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def sized(self) -> Workspace:
        """Count the tables' rows and live months, and deal the ledgers over as many partitions as those need.

        To be called before a ledger is built.
        """
        self.parts = partitions_for(*self.all_raw().values(), self.spine())
        return self

    @property
    def output_root(self) -> str:
        if self._output_root is None:
            self._output_root = default_output_root(
                self.spark, f"{self.job}/{self.as_of}-{self.yearly_match}", self.location)
        return self._output_root

    def output_path(self, name: str) -> str:
        return f"{self.output_root.rstrip('/')}/{name}"

    # raw and staged tables ------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if self.database is not None:
            return self._once(f"raw:{name}", lambda: read_table(self.spark, self.database, name))
        return self._once(f"raw:{name}", lambda: read_source(self.spark, self.location, name))

    def staged(self, name: str) -> DataFrame:
        return self._once(f"staged:{name}", lambda: stage(self.raw(name), name))

    def all_raw(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in RAW_TABLES}

    def all_staged(self) -> dict[str, DataFrame]:
        return {name: self.staged(name) for name in RAW_TABLES}

    # intermediates ----------------------------------------------------------
    def enriched(self) -> DataFrame:
        return self._once("enriched", lambda: ledgers.enrich_subscriptions(
            self.staged("subscriptions"), self.staged("plans")))

    def spine(self) -> DataFrame:
        return self._once("spine", lambda: ledgers.month_spine(self.enriched(), self.as_of))

    def billed(self, invoices: DataFrame | None = None) -> DataFrame:
        if invoices is not None:
            return ledgers.billed_from_spine(self.spine(), invoices, self.yearly_match, self.parts)
        return self._once("billed", lambda: ledgers.billed_from_spine(
            self.spine(), self.staged("invoices"), self.yearly_match, self.parts))

    def collected(
        self, invoices: DataFrame | None = None, payments: DataFrame | None = None
    ) -> DataFrame:
        if invoices is not None or payments is not None:
            inv = self.staged("invoices") if invoices is None else invoices
            pay = self.staged("payments") if payments is None else payments
            return ledgers.collected_from_spine(self.spine(), inv, pay, self.yearly_match, self.parts)
        return self._once("collected", lambda: ledgers.collected_from_spine(
            self.spine(), self.staged("invoices"), self.staged("payments"), self.yearly_match, self.parts))

    def billed_months(self) -> DataFrame:
        return self._once("billed_months", lambda: ledgers.billed_months(
            self.spine(), self.staged("invoices"), self.yearly_match, self.parts))

    def collected_months(
        self, invoices: DataFrame | None = None, payments: DataFrame | None = None
    ) -> DataFrame:
        inv = self.staged("invoices") if invoices is None else invoices
        pay = self.staged("payments") if payments is None else payments
        return ledgers.collected_months(self.spine(), inv, pay, self.yearly_match, self.parts)

    def events(self) -> DataFrame:
        return self._once("events", lambda: movements.movement_events(self.enriched()))

    def relations(self) -> dict[str, DataFrame]:
        """Staged views plus the derived relations the data checks look at."""
        rel = self.all_staged()
        rel["enrich_subscriptions"] = self.enriched()
        rel["movement_events"] = self.events()
        rel["billed_ledger"] = self.billed()
        rel["collected_ledger"] = self.collected()
        return rel

    def counted_relations(self) -> dict[str, DataFrame]:
        """The relations with each ledger as one row per subscription and month and its number of ledger rows."""
        rel = self.relations()
        rel["billed_ledger"] = self.billed_months()
        rel["collected_ledger"] = self.collected_months()
        return rel
