"""Refresh pipeline steps. Each reads only persisted upstream output, so any layer can be rerun independently."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from marketloom.grain import MARKET_QUARTER_KEYS, PEER_WINDOW
from marketloom.operators.reshaping import apply_with_passthrough
from marketloom.plans.ingest.census_slices import SliceFilter, prepare_census
from marketloom.plans.ingest.counties import build_lookup, read_gazetteer
from marketloom.plans.ingest.loan_exports import LoanFilter, prepare_loans
from marketloom.plans.ingest.raw_loads import (
    CENSUS_LOAD,
    LOADS,
    LOAN_LOAD,
    RawLoadConfig,
    reload_table,
)
from marketloom.plans.ingest.seeding import seed_dimension
from marketloom.plans.models.census import deduplicate_panel, stage_census
from marketloom.plans.models.dimensions import (
    DIMENSION_KEYS,
    Dimensions,
    read_dimension,
)
from marketloom.plans.models.growth import FEATURES, with_features, with_growth
from marketloom.plans.models.lending import lender_totals, build_lending_panel
from marketloom.plans.models.loans import stage_loans
from marketloom.plans.models.mart import build_mart_from_scores
from marketloom.plans.models.scores import with_growth_scores
from marketloom.plans.quality.status import STATUS_TABLE, run_all_checks, record_status
from marketloom.plans.quality.suites import CoverageThresholds
from marketloom.plans.refresh.runs import Run, RunOptions, Step, run_steps, utc_now
from marketloom.sources.lines import (
    FilesWithHeaders,
    filter_data_lines,
    read_files_with_headers,
    read_lines,
)
from marketloom.sources.tables import read_table
from marketloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshPipeline:
    """Pipeline that refreshes ``warehouse`` from the landed source files in ``data_dir``.

    With ``from_raw_tables``, it starts from the ``qcew_raw`` and ``loans_raw`` tables in ``data_dir``
    and skips the extract and upload layers.
    """

    warehouse: Warehouse
    data_dir: str
    census: SliceFilter = SliceFilter()
    loans: LoanFilter = LoanFilter()
    coverage: CoverageThresholds = CoverageThresholds()
    from_raw_tables: bool = False

    def run(self, options: RunOptions = RunOptions()) -> Run:
        """Run the pipeline and report any failed steps in the result.

        Data quality check failures are recorded as data and do not fail a step.
        """
        run_id = uuid4().hex
        return run_steps(run_id, self._plan(run_id, utc_now()), self.warehouse, options)

    def _plan(self, run_id: str, loaded_at: datetime) -> list[Step]:
        if self.from_raw_tables:
            ingest_steps = [
                Step("raw", config.table, partial(self._copy_raw, config))
                for config in LOADS
            ]
        else:
            ingest_steps = [
                Step(
                    "extract",
                    CENSUS_LOAD.delivery,
                    partial(self._prepare_census, loaded_at),
                ),
                Step(
                    "extract",
                    LOAN_LOAD.delivery,
                    partial(self._prepare_loans, loaded_at),
                ),
                # Extract writes directly to the load folder, so upload only confirms that the export is complete.
                *(
                    Step(
                        "upload",
                        config.file_name,
                        partial(self._delivered_rows, config),
                    )
                    for config in LOADS
                ),
                *(
                    Step("raw", config.table, partial(self._load_raw, config))
                    for config in LOADS
                ),
            ]
        return [
            *(
                Step("admin", name, partial(self._seed, name))
                for name in DIMENSION_KEYS
            ),
            *ingest_steps,
            Step("staging", "qcew_staged", self._stage_census),
            Step("staging", "loans_staged", self._stage_loans),
            Step("intermediate", "growth_panel", self._growth_panel),
            Step("intermediate", "growth_scores", self._growth_scores, phase=1),
            Step("intermediate", "lending_panel", self._lending_panel, phase=1),
            Step("marts", "opportunity_mart", self._mart),
            Step("dq", STATUS_TABLE, partial(self._check, run_id)),
        ]

    def _dimensions(self) -> Dimensions:
        return Dimensions.of(
            self.warehouse.read("ref_state"), self.warehouse.read("ref_sector")
        )

    def _landed(self, table: str, file_condition: str = "true") -> FilesWithHeaders:
        return read_files_with_headers(
            self.warehouse.spark, self.data_dir, table, file_condition
        )

    def _seed(self, name: str) -> DataFrame:
        return seed_dimension(
            read_dimension(self.warehouse.spark, self.data_dir, name),
            name,
            self.warehouse,
        )

    def _prepare_census(self, loaded_at: datetime) -> int:
        slices = self._landed("qcew_slice_lines", self.census.file_condition())
        prepare_census(slices, self.warehouse, self.census, loaded_at)
        return self._delivered_rows(CENSUS_LOAD)

    def _prepare_loans(self, loaded_at: datetime) -> int:
        lookup = self.warehouse.replace(
            "county_lookup",
            build_lookup(read_gazetteer(self._landed("gazetteer_lines"))),
        )
        exports = self._landed("loan_source_lines")
        prepare_loans(
            exports, lookup, self._dimensions(), self.warehouse, self.loans, loaded_at
        )
        return self._delivered_rows(LOAN_LOAD)

    def _delivered_rows(self, config: RawLoadConfig) -> int:
        return self.warehouse.notes(config.delivery)["rows"]

    def _load_raw(self, config: RawLoadConfig) -> DataFrame:
        lines = read_lines(
            self.warehouse.spark, self.warehouse.export_folder(config.delivery)
        )
        return reload_table(filter_data_lines(lines), config, self.warehouse)

    def _copy_raw(self, config: RawLoadConfig) -> DataFrame:
        return self.warehouse.replace(
            config.table, read_table(self.warehouse.spark, self.data_dir, config.table)
        )

    def _stage_census(self) -> DataFrame:
        return self.warehouse.replace(
            "qcew_staged",
            stage_census(self.warehouse.read("qcew_raw"), self._dimensions()),
        )

    def _stage_loans(self) -> DataFrame:
        return self.warehouse.replace(
            "loans_staged",
            stage_loans(self.warehouse.read("loans_raw"), self._dimensions()),
        )

    def _growth_panel(self) -> DataFrame:
        panel = deduplicate_panel(
            self.warehouse.read("qcew_staged"), self._dimensions()
        )
        return self.warehouse.replace("growth_panel", with_growth(panel))

    def _growth_scores(self) -> DataFrame:
        features = with_features(self.warehouse.read("growth_panel"))
        scores = apply_with_passthrough(
            features,
            (*PEER_WINDOW.keys, *FEATURES),
            with_growth_scores,
            key=MARKET_QUARTER_KEYS,
        )
        return self.warehouse.replace("growth_scores", scores)

    def _lending_panel(self) -> DataFrame:
        totals = lender_totals(self.warehouse.read("loans_staged"))
        return self.warehouse.replace(
            "lending_panel", build_lending_panel(totals, self._dimensions())
        )

    def _mart(self) -> DataFrame:
        mart = build_mart_from_scores(
            self.warehouse.read("growth_scores"), self.warehouse.read("lending_panel")
        )
        return self.warehouse.replace(
            "opportunity_mart", mart, partition_by="period_id"
        )

    def _check(self, run_id: str) -> DataFrame:
        models = map(
            self.warehouse.read, ("growth_scores", "lending_panel", "opportunity_mart")
        )
        return record_status(
            run_all_checks(*models, self.coverage), self.warehouse, run_id
        )
