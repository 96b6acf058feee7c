"""Registry of reports that run by name against a stored star schema. Use this to run them at scale."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from entrymart.analytics import (
    airports,
    carriers,
    cities,
    flows,
    linkage,
    stays,
    summaries,
    travelers,
    trends,
)
from entrymart.learning import destination, forecast, nowcast, segments, stay_length
from entrymart.plans.calendar import date_dimension
from entrymart.plans.fact import rejected_records, widen_fact
from entrymart.quality import audits, codes, gate, places, profiles
from entrymart.sources.inputs import Inputs
from entrymart.warehouse.store import StarStore

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "flow_by_destination": flows.monthly_flow_by_state,
    "top_city_by_month": flows.top_city_by_month,
    "top_ports": flows.top_ports,
    "top_origins_per_state": flows.top_origins_per_state,
    "port_to_state_flows": flows.port_to_state,
    "approx_heavy_routes": flows.heavy_routes,
    "flow_raking": flows.raked_routes,
    "travelers_by_gender": travelers.by_gender,
    "travelers_by_visa": travelers.by_visa,
    "top_origin_countries": travelers.origin_ranking,
    "travel_mode_mix": travelers.mode_mix,
    "age_gender_profile": travelers.age_and_gender,
    "traveler_linkage": linkage.link_travelers,
    "traveler_return_cohorts": linkage.return_cohorts,
    "port_daily_trend": trends.port_daily_trend,
    "destination_surge_days": trends.surge_days,
    "origin_monthly_growth": trends.origin_monthly_growth,
    "origin_season_segments": segments.season_segments,
    "arrivals_nowcast": nowcast.nowcast_arrivals,
    "port_arrival_forecast": forecast.backtest_arrivals,
    "stay_length_model": stay_length.backtest_stay_lengths,
    "destination_state_model": destination.backtest_destinations,
    "visitors_present": stays.visitors_present,
    "stay_length_by_visa": stays.stay_lengths,
    "approx_stay_quantiles": stays.estimate_stay_quantiles,
    "stay_survival": stays.stay_survival,
    "overstay_rates": stays.overstay_rates,
    "repeat_entry_gaps": stays.repeat_entries,
    "airline_share_by_port": carriers.airline_concentration,
    "busiest_flights": carriers.busiest_flights,
    "arrivals_per_resident": cities.arrivals_per_resident,
    "demographic_correlations": cities.demographic_correlations,
    "state_visitor_load": cities.state_visitor_load,
    "city_race_shares": cities.race_shares,
    "airports_by_location": airports.airports_by_location,
    "port_airport_coverage": airports.port_coverage,
    "nearest_large_airport": airports.nearest_large_airport,
    "arrivals_cube": summaries.arrivals_cube,
    "fact_wide_export": widen_fact,
    "dim_date": date_dimension,
    "quality_gate": gate.quality_report,
    "quality_distinct_codes": codes.distinct_codes,
    "quality_orphan_codes": codes.orphan_codes,
    "quality_duplicate_keys": codes.duplicate_keys,
    "orphan_code_repairs": codes.code_repairs,
    "monthly_code_drift": codes.monthly_code_drift,
    "load_reconciliation": audits.reconcile_load,
    "fact_plausibility_audit": audits.audit_plausibility,
    "record_version_conflicts": audits.version_conflicts,
    "overlapping_stays": audits.overlapping_stays,
    "filing_delay_profile": audits.filing_delays,
    "port_city_gaps": places.ports_without_city,
    "airport_coordinate_faults": places.coordinate_faults,
    "immigration_column_profile": profiles.column_profile,
    "warehouse_width_violations": profiles.width_violations,
}


def run_report(
    name: str, store: StarStore, inputs: Inputs, day: date, where: str = "true"
) -> DataFrame:
    """Run a report, injecting its input tables by parameter name.

    ``day`` is the report date or, for a model, the first day of the holdout period.
    ``where`` is a SQL predicate on the fact table. Filtering on year, month or port enables partition pruning.
    """
    providers: dict[str, Callable[[], object]] = {
        "fact": lambda: store.fact.read().filter(where),
        "dims": store.dims,
        "tables": store.tables,
        "airports": lambda: store.read("dim_airport"),
        "cities": lambda: inputs.cities,
        "records": lambda: inputs.records,
        "rejected": lambda: rejected_records(inputs.records, store.dims()),
        "report_date": lambda: day,
        "held_out_from": lambda: day,
        "first_day": lambda: day,
    }
    parameters = inspect.signature(REPORTS[name]).parameters
    if where != "true" and "fact" not in parameters:
        raise ValueError(
            f"The report {name} takes no condition, as it doesn't start from the fact"
        )
    return REPORTS[name](
        **{
            parameter: providers[parameter]()
            for parameter in parameters
            if parameter in providers
        }
    )
