"""The models by name, over one data folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketloom.plans.models.census import deduplicate_panel, stage_census
from marketloom.plans.models.dimensions import Dimensions, read_dimension
from marketloom.plans.models.growth import with_features, with_growth
from marketloom.plans.models.lending import lender_totals, build_lending_panel
from marketloom.plans.models.loans import filter_by_approval_range, stage_loans
from marketloom.plans.models.mart import build_mart, build_mart_from_scores
from marketloom.plans.models.scores import with_growth_scores
from marketloom.sources.scratch import materialize
from marketloom.sources.tables import read_table
from marketloom.sources.warehouse import Warehouse


def latest_period(frame: DataFrame) -> int | None:
    """The greatest ``period_id``; none without rows."""
    return frame.agg(F.max("period_id")).first()[0]


def filter_by_period(frame: DataFrame, period_id: int | None) -> DataFrame:
    """One quarter of a model. As a constant, the filter prunes stored partitions and passes below peer windows."""
    return frame.where(col("period_id") == period_id)


def _layer(build: Callable[[Layers], DataFrame]) -> cached_property:
    def stored_or_built(layers: Layers) -> DataFrame:
        name = build.__name__
        return layers.warehouse.read(name) if name in layers.stored else build(layers)

    return cached_property(stored_or_built)


class Layers:
    """Each model as a DataFrame.

    Where ``data_dir`` is a warehouse that a refresh has filled, a model is read from its stored
    table. Otherwise it is a lazy plan over the layers below, down to the input tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = Warehouse(spark, data_dir)
        self.stored = set(self.warehouse.tables())

    @_layer
    def ref_state(self) -> DataFrame:
        return read_dimension(self.spark, self.data_dir, "ref_state")

    @_layer
    def ref_sector(self) -> DataFrame:
        return read_dimension(self.spark, self.data_dir, "ref_sector")

    @cached_property
    def dimensions(self) -> Dimensions:
        return Dimensions.of(self.ref_state, self.ref_sector)

    @_layer
    def qcew_raw(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "qcew_raw")

    @_layer
    def loans_raw(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "loans_raw")

    @_layer
    def qcew_staged(self) -> DataFrame:
        return stage_census(self.qcew_raw, self.dimensions)

    @_layer
    def loans_staged(self) -> DataFrame:
        return stage_loans(self.loans_raw, self.dimensions)

    @_layer
    def market_panel(self) -> DataFrame:
        return deduplicate_panel(self.qcew_staged, self.dimensions)

    @_layer
    def growth_panel(self) -> DataFrame:
        return with_growth(self.market_panel)

    @_layer
    def growth_scores(self) -> DataFrame:
        return with_growth_scores(with_features(self.growth_panel))

    @_layer
    def lender_totals(self) -> DataFrame:
        return lender_totals(self.loans_staged)

    @_layer
    def lending_panel(self) -> DataFrame:
        return build_lending_panel(self.lender_totals, self.dimensions)

    @_layer
    def opportunity_mart(self) -> DataFrame:
        if "growth_scores" in self.stored:
            return build_mart_from_scores(self.growth_scores, self.lending_panel)
        return build_mart(self.growth_panel, self.lending_panel, whole=False)

    @cached_property
    def latest_panel_period(self) -> int | None:
        """The last quarter of the market panel, found without settling it."""
        return latest_period(
            self._nearest("market_panel").where("qcew_industry_code IS NOT NULL")
        )

    @cached_property
    def latest_scored_period(self) -> int | None:
        """The last quarter of the growth models and the mart, found without scoring anything."""
        markets = self._nearest(
            "opportunity_mart", "growth_scores", "growth_panel", "market_panel"
        )
        return latest_period(markets.where("sector_code IS NOT NULL"))

    @cached_property
    def latest_mart(self) -> DataFrame:
        """The mart's last quarter. Unless it is stored, only that quarter's loans are read and its peers ranked."""
        period = self.latest_scored_period
        if period is None or self.stored & {
            "opportunity_mart",
            "growth_scores",
            "lending_panel",
        }:
            return filter_by_period(self.opportunity_mart, period)
        lending = build_lending_panel(
            lender_totals(filter_by_approval_range(self.loans_staged, period, period)),
            self.dimensions,
        )
        return filter_by_period(
            build_mart(self.growth_panel, lending, whole=False), period
        )

    def sharing(self, *names: str) -> Layers:
        """Compute these models now, once, so that all that are built on them share the work. Returns ``self``."""
        for name in names:
            if name not in self.stored:
                setattr(self, name, materialize(getattr(self, name)))
                self.stored.add(name)
        return self

    def scannable(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Some columns of a model as a table, for callers that read them several times."""
        model = getattr(self, name).selectExpr(*columns)
        return model if name in self.stored else materialize(model)

    def _nearest(self, *names: str) -> DataFrame:
        """The first of these models that can be scanned, else the staged census that they come from."""
        return getattr(
            self, next((name for name in names if name in self.stored), "qcew_staged")
        )
